"""Column expressions for text processing and tokenization. All of them run in the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode_outer,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from starkpi.session import get_parallelism

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def spread(documents: DataFrame) -> DataFrame:
    """Repartition by `doc_id` if the input fits in a single file split. Larger inputs are not shuffled."""
    spark = documents.sparkSession
    input_bytes = int(
        documents._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_partitions = min(get_parallelism(spark), spark.sparkContext.defaultParallelism)
    return (
        documents.repartition(num_partitions, "doc_id")
        if input_bytes <= max_partition_bytes
        else documents
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return an array of all matches of `pattern`, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def with_non_inlined_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns` in a way that prevents Catalyst from inlining their expressions.

    A plain projection may be inlined into a downstream lambda or filter, which would recompute an array
    once for each of its elements.
    """
    return df.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )


def explode_words(df: DataFrame) -> DataFrame:
    """Explode the `words` array into `word` and its 0-based `position`. An empty array yields one row of nulls.

    The outer explode stops Catalyst from inferring a non-empty filter, which would tokenize each text twice.
    """
    return df.select("*", posexplode_outer("words").alias("position", "word"))


def ngram_hash(n: int) -> Column:
    """Hash the n-gram starting at each `explode_words` row. N-grams are truncated at the end of the text."""
    next_words = [get("words", col("position") + offset) for offset in range(1, n)]
    return xxhash64(lit(n), "word", *next_words)
