"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
BLANK_TEXTS = [None, "", " \n\t "]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    bucket count digest end is_trusted kept key lines n_tokens n_words node part passages pattern piece position
    score shard shingle size start template window word words
""".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from `rows`, adding columns whose names collide with the operators' internal ones."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in arrow_schema.names
        }
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], repeated: Iterable[int] = ()
) -> DataFrame:
    """Create documents with sequential IDs from 0, adding a duplicate row for each ID in `repeated`."""
    rows = list(enumerate(texts))
    return table(
        spark, rows + [rows[doc_id] for doc_id in repeated], "doc_id long, text string"
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> Mapping:
    return {row[key]: row for row in df.collect()}


def edit_distance(left: list, right: list) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        row = [i]
        for j, right_item in enumerate(right, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (left_item != right_item),
                )
            )
        previous_row = row
    return previous_row[-1]
