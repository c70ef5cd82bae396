"""Train a causal self-attention model on a full corpus and score documents with it.

An epoch is one pass over all training tokens, split into several rounds. In each round, every task starts
from the broadcast weights and trains on its partition, then Spark averages the resulting weights (local
SGD; Stich, ICLR 2019). Tasks are stateless between rounds, so failed tasks can be retried safely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode, xxhash64

from starkpi.llm.attention import Adam, Architecture, AttentionModel, Vocabulary
from starkpi.llm.subwords import ID_TYPE, MAX_BATCH_TEXT_BYTES, subwords_of
from starkpi.llm.text import spread, select_texts
from starkpi.llm.workers import map_batches, rebatch_by_bytes
from starkpi.operators.materialize import stage

_MAX_BATCH_ID_BYTES = 4 << 20
_WINDOWS_PER_STEP = 256
_WINDOWS_SCORED_AT_ONCE = 1024
# Small inputs use smaller mini-batches so that training still takes about this many optimizer steps.
_MIN_STEPS = 64


@dataclass(frozen=True)
class LanguageModel:
    sizes: Architecture
    vocabulary: Vocabulary
    weights: np.ndarray

    @property
    def end_id(self) -> int:
        return len(self.vocabulary.log_share) - 1

    def network(self) -> AttentionModel:
        return AttentionModel(self.sizes, self.vocabulary, self.weights)


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Tokenize each row into `doc_id` and packed subword `ids`, and stage the result in shared storage.

    Words are lowercased and an end token is appended; null or empty text yields only the end token.
    `rank_file` is a `tiktoken` vocabulary file, read on the driver.
    """
    ranks_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            subwords_of(ranks_broadcast.value).encode(batch["text"]),
        ]

    return stage(
        map_batches(
            spread(select_texts(documents)),
            encode_batch,
            "doc_id long, ids binary",
            ("text", MAX_BATCH_TEXT_BYTES),
        )
    )


def train_language_model(
    encoded: DataFrame,
    rank_file: str,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    rounds: int = 3,
    learning_rate: float = 0.01,
) -> LanguageModel:
    """Fit a model to all rows of `encoded`, decaying `learning_rate` linearly across rounds.

    Empty input yields a uniform distribution over tokens. Weights are reproducible for a given partitioning,
    but vary slightly if the partitioning changes.
    """
    begins_word = subwords_of(Path(rank_file).read_bytes()).begins_word
    vocabulary = Vocabulary.from_counts(
        _count_token_frequencies(encoded, len(begins_word)), begins_word, architecture
    )
    model = LanguageModel(architecture, vocabulary, architecture.initial_weights())
    for global_round in range(epochs * rounds):
        epoch, round_index = divmod(global_round, rounds)
        shard = encoded.filter(
            pmod(xxhash64("doc_id", lit(epoch)), lit(rounds)) == round_index
        )
        model = _train_round(
            model, shard, learning_rate * (1 - global_round / (epochs * rounds))
        )
    return model


def score_documents(
    encoded: DataFrame, model: LanguageModel, overlap: int = 4
) -> DataFrame:
    """Return `doc_id`, `n_subwords` and `score` (log10 probability of the full text) for each row of `encoded`.

    Consecutive windows overlap by `overlap` tokens. These serve only as context, so each token is scored exactly
    once regardless of text length. Context never crosses documents, and identical texts get identical scores.
    """
    if not 0 <= overlap < model.sizes.window:
        raise ValueError("the overlap must be less than the window")
    model_broadcast = encoded.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> list:
        network = model_broadcast.value.network()
        windows = ContextWindows(batch["ids"], model_broadcast.value, overlap)
        window_log_probs = []
        for start in range(0, len(windows), _WINDOWS_SCORED_AT_ONCE):
            inputs, targets, target_mask = windows[
                start : start + _WINDOWS_SCORED_AT_ONCE
            ]
            window_log_probs.append(
                np.einsum(
                    "wt,wt->w", network.log_probabilities(inputs, targets), target_mask
                )
            )
        return [
            batch["doc_id"],
            windows.lengths,
            np.bincount(windows.document, np.concatenate(window_log_probs))
            / math.log(10),
        ]

    return map_batches(
        encoded,
        score_batch,
        "doc_id long, n_subwords long, score double",
        ("ids", _MAX_BATCH_ID_BYTES),
    )


class ContextWindows:
    """Context windows over a batch of documents. Each document is left-padded with end tokens as its initial context."""

    def __init__(self, documents: pa.Array, model: LanguageModel, overlap: int) -> None:
        window_size = model.sizes.window
        packed_ids = documents.to_pylist()
        self._stride = window_size - overlap
        self.lengths = np.array([len(ids) for ids in packed_ids]) // ID_TYPE.itemsize
        window_counts = -(-self.lengths // self._stride)
        self.document = np.repeat(np.arange(len(packed_ids)), window_counts)
        token_offsets = (
            np.arange(window_counts.sum())
            - (np.cumsum(window_counts) - window_counts)[self.document]
        ) * self._stride
        self._remaining = self.lengths[self.document] - token_offsets

        end_token = np.array(model.end_id, ID_TYPE).tobytes()
        padded_lengths = self.lengths + overlap + 1
        token_stream = np.frombuffer(
            (end_token * (overlap + 1)).join(
                [b"", *packed_ids, end_token * window_size]
            ),
            ID_TYPE,
        )
        self._rows = sliding_window_view(token_stream, window_size + 1)
        self._starts = (np.cumsum(padded_lengths) - padded_lengths)[
            self.document
        ] + token_offsets

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(
        self, indices: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs and targets of the selected windows, and a mask of the targets within their document."""
        rows = self._rows[self._starts[indices]].astype(np.intp)
        return (
            rows[:, :-1],
            rows[:, -self._stride :],
            np.arange(self._stride) < self._remaining[indices, None],
        )


def _count_token_frequencies(encoded: DataFrame, vocabulary_size: int) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> list:
        batch_counts = np.bincount(
            np.frombuffer(b"".join(batch["ids"].to_pylist()), ID_TYPE)
        )
        return [np.flatnonzero(batch_counts), batch_counts[batch_counts > 0]]

    partial_counts = map_batches(
        encoded.select("ids"),
        count_batch,
        "id long, count long",
        ("ids", 4 * _MAX_BATCH_ID_BYTES),
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _train_round(
    model: LanguageModel, encoded: DataFrame, learning_rate: float
) -> LanguageModel:
    model_broadcast = encoded.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model_broadcast.value.network()
        n_tokens = 0
        optimizer = Adam(network.weights, learning_rate)
        rng = np.random.default_rng(0)
        for batch in rebatch_by_bytes(batches, "ids", _MAX_BATCH_ID_BYTES):
            windows = ContextWindows(batch["ids"], model_broadcast.value, overlap=0)
            n_steps = max(
                math.ceil(len(windows) / _WINDOWS_PER_STEP),
                min(_MIN_STEPS, len(windows) // 8),
            )
            for indices in np.array_split(rng.permutation(len(windows)), n_steps):
                optimizer.step(network.gradient(*windows[indices]))
            n_tokens += int(windows.lengths.sum())
        if n_tokens:
            yield pa.RecordBatch.from_pydict(
                {"tokens": [n_tokens], "weights": [network.weights]}
            )

    partition_weights = encoded.select("ids").mapInArrow(
        train_partition, "tokens long, weights array<float>"
    )
    by_index = partition_weights.select(
        "tokens", posexplode("weights").alias("place", "weight")
    ).groupBy("place")
    means = by_index.agg(
        (F.sum(col("weight") * col("tokens")) / F.sum("tokens")).alias("mean")
    ).toArrow()
    model_broadcast.unpersist()
    weights = model.weights.copy()
    weights[means["place"].to_numpy()] = means["mean"].to_numpy()
    return replace(model, weights=weights)
