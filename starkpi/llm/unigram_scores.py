"""Word-level unigram baseline for language model evaluation, using the exact corpus vocabulary.

A bounded table of the most frequent words is broadcast to avoid join skew. Only occurrences of the
remaining words are shuffled and joined to their counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    octet_length,
    size,
)

from starkpi.llm.subwords import (
    MAX_BATCH_TEXT_BYTES,
    tokenize_batch,
    dictionary_encode_words,
)
from starkpi.llm.text import spread, select_texts
from starkpi.llm.workers import map_batches
from starkpi.operators.materialize import stage

SMOOTHING = 0.1

_FREQUENT_WORD_BYTES = 32


def compute_unigram_scores(
    documents: DataFrame, train_df: DataFrame, max_frequent_words: int = 1 << 19
) -> DataFrame:
    """Return `n_tokens`, `n_known` (tokens seen in `train_df`), `train_tokens` and `base_score` per `doc_id`.

    Tokens are the lowercased words plus an end-of-text token, so a null or empty text has one token. The score is
    the sum of log10((c + 0.1) / (N + 0.1 (V + 1))) over the tokens, where c is the token's count in `train_df`,
    N is the total training token count and V is the vocabulary size. Rows with the same `doc_id` are summed.
    `max_frequent_words` only affects performance.
    """

    def count_words(batch: pa.RecordBatch) -> list:
        vocabulary, word_ids, _ = dictionary_encode_words(batch["text"])
        return [vocabulary, np.bincount(word_ids)]

    partial_counts = map_batches(
        spread(select_texts(train_df)),
        count_words,
        "word string, count long",
        ("text", MAX_BATCH_TEXT_BYTES),
    )
    word_counts = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    total_tokens, vocab_size = (
        word_counts.agg(F.sum("count"), count("*")).fillna(0).first()
    )
    frequent_broadcast = documents.sparkSession.sparkContext.broadcast(
        _get_most_frequent_words(word_counts, max_frequent_words)
    )

    def score_frequent_words(batch: pa.RecordBatch) -> list:
        (words, offsets), lookup = (
            tokenize_batch(batch["text"]),
            frequent_broadcast.value,
        )
        indices = (
            pc.index_in(words, lookup["word"].cast(words.type))
            .fill_null(len(lookup))
            .to_numpy()
        )
        log_counts = np.append(np.log10(lookup["count"].to_numpy() + SMOOTHING), 0.0)
        rare_positions = np.flatnonzero(indices == len(lookup))
        rare_offsets = np.searchsorted(rare_positions, offsets).astype(np.int32)
        rare_words = pa.ListArray.from_arrays(rare_offsets, words.take(rare_positions))
        return [
            batch["doc_id"],
            np.diff(offsets),
            np.add.reduceat(log_counts.take(indices), offsets[:-1]),
            rare_words,
        ]

    schema = "doc_id long, n_tokens long, logs double, rare array<string>"
    scored_df = stage(
        map_batches(
            spread(select_texts(documents)),
            score_frequent_words,
            schema,
            ("text", MAX_BATCH_TEXT_BYTES),
        )
    )
    frequent_scores = scored_df.select(
        "doc_id", "n_tokens", (col("n_tokens") - size("rare")).alias("n_known"), "logs"
    )
    rare_scores = (
        scored_df.select("doc_id", explode("rare").alias("word"))
        .join(word_counts, "word", "left")
        .select(
            "doc_id",
            lit(0),
            col("count").isNotNull().cast("long"),
            log10(coalesce("count", lit(0)) + SMOOTHING),
        )
    )
    doc_totals = (
        frequent_scores.union(rare_scores)
        .groupBy("doc_id")
        .agg(*[F.sum(c).alias(c) for c in frequent_scores.columns[1:]])
    )
    base_score = col("logs") - col("n_tokens") * math.log10(
        total_tokens + SMOOTHING * (vocab_size + 1)
    )
    train_tokens = lit(total_tokens).cast("long").alias("train_tokens")
    return doc_totals.select(
        "doc_id", "n_tokens", "n_known", train_tokens, base_score.alias("base_score")
    )


def _get_most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` of the most frequent short words with their counts, in whole log2(count) buckets."""
    short_words = word_counts.filter(
        octet_length("word") <= _FREQUENT_WORD_BYTES
    ).withColumn("bits", length(F.bin("count")))
    selected_buckets = []
    for bucket, num_words in sorted(
        short_words.groupBy("bits").agg(count("*")).collect(), reverse=True
    ):
        if (limit := limit - num_words) >= 0:
            selected_buckets.append(bucket)
    return (
        short_words.filter(col("bits").isin(selected_buckets))
        .drop("bits")
        .toArrow()
        .combine_chunks()
    )
