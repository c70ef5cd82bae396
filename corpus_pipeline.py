"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Each stage reads the previous stage's output. All stages except the last preserve the `documents` schema, and
empty input produces empty output. Identical rows are treated consistently: all are kept or all are dropped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starkpi.llm import decontamination, near_duplicates, quality, repeated_passages
from starkpi.llm.jobs import COUNTING_TOKENIZER
from starkpi.llm.packing import pack_sequences
from starkpi.llm.tables import read, resolve_tokenizer_path, load_trusted_documents
from starkpi.llm.token_counts import count_tokens
from starkpi.operators.materialize import scratch_tables, stage_with_cleanup
from starkpi.session import build_session
from starkpi.sources.parquet import table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or dissimilar to the trusted documents."""
    return quality.drop_rejected(
        docs, quality.evaluate_quality(docs, load_trusted_documents(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_duplicates(
        docs, near_duplicates.cluster_near_duplicates(docs)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each long passage, and update `n_chars` for modified texts."""
    passages = repeated_passages.find_repeated_passages(docs)
    return repeated_passages.remove_passages(docs, passages, length="n_chars")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    occurrences = decontamination.find_occurrences(
        docs, read(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, occurrences)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences. Documents without tokens are returned with no sequence."""
    return pack_sequences(
        count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    If `output` is set, each stage is written there under its name; that path must not already exist. Otherwise
    only the final result is retained, in the checkpoint directory, until the application exits.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read(spark, sf_dir, "documents")
        *upstream_stages, (name, stage_fn) = stages
        if output is None:
            return stage_with_cleanup(
                lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
            )
        with scratch_tables():
            stage_fn(spark, run_stages(upstream_stages), sf_dir).write.parquet(
                table_path(output, name)
            )
        return read(spark, output, name)

    return run_stages(STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="the folder for each stage's table")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data, arguments.output)
