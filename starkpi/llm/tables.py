"""Read corpus tables, each stored as a `<name>.parquet` file or directory, and locate tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starkpi.sources.parquet import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `doc_id` of each document marked as good quality and not flagged as toxic in `labels`."""
    labels = read(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)
