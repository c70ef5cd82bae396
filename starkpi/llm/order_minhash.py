"""Order MinHash text sketches (Marçais et al., Bioinformatics 2019) and exact pairwise verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starkpi.llm.alignment import banded_edit_distance
from starkpi.llm.workers import signed_digest, hash_words

_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_AT_ONCE = 1 << 16
EPSILON = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity thresholds and sketch parameters for near-duplicate detection.

    Words are whitespace-delimited and case-insensitive. A shingle is `shingle_words` consecutive words (or the
    whole text, if shorter), labelled with its number of previous occurrences. Near-duplicates have a shingle
    Jaccard similarity of at least `min_jaccard` and an edit similarity of at least `min_edit_similarity`,
    where edit similarity is 1 - (word edit distance / length of the longer text).

    Each of the `tables` LSH keys combines the `sampled` shingles with the lowest hashes, in text order. With the
    defaults, the false negative rate is about one in a million for same-order texts exactly at the threshold.
    """

    shingle_words: int = 5
    sampled: int = 3
    tables: int = 20
    min_jaccard: float = 0.8
    min_edit_similarity: float = 0.8

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sampled, self.tables) < 1:
            raise ValueError(
                "the shingle length, sample size and number of tables must be positive"
            )
        if not (0 < self.min_jaccard <= 1 and 0 <= self.min_edit_similarity <= 1):
            raise ValueError("similarities lie between 0 and 1")

    @staticmethod
    def words(text: str) -> np.ndarray:
        return hash_words(text.lower().split())

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return the shingle hashes in text order. Occurrence labels make every shingle distinct."""
        num_shingles = max(len(words) - self.shingle_words + 1, 1)
        hashes = np.zeros(num_shingles, np.uint64)
        for offset in range(min(self.shingle_words, len(words))):
            hashes = (
                hashes * _SPLITMIX_INCREMENT + words[offset : offset + num_shingles]
            )
        sorted_hashes = np.sort(hashes)
        if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
            occurrence = np.arange(num_shingles) - np.searchsorted(
                sorted_hashes, sorted_hashes
            )
            hashes[np.argsort(hashes, kind="stable")] += occurrence.astype(np.uint64)
        return _splitmix64_finalize(hashes)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH key per hash table."""
        min_indices = np.empty((self.tables, 0), np.intp)
        for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
            block_indices = start + self._lowest(
                shingles[None, start : start + _SHINGLES_AT_ONCE]
            )
            min_indices = np.concatenate([min_indices, block_indices], axis=1)
        if min_indices.shape[1] > self.sampled:
            min_indices = np.take_along_axis(
                min_indices, self._lowest(shingles[min_indices]), axis=1
            )
        keys = self._multipliers[:, 0]
        for sample in shingles[np.sort(min_indices, axis=1)].T:
            keys = keys * _SPLITMIX_INCREMENT + sample
        return keys.view(np.int64)

    def are_near_copies(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two texts, given as word hashes, meet both similarity thresholds."""
        left_shingles = self.shingles(left)
        right_shingles = self.shingles(right)
        overlap = len(np.intersect1d(left_shingles, right_shingles, assume_unique=True))
        if (
            overlap
            < self.min_jaccard * (len(left_shingles) + len(right_shingles) - overlap)
            - EPSILON
        ):
            return False
        max_edits = math.floor(
            (1 - self.min_edit_similarity) * max(len(left), len(right)) + EPSILON
        )
        return (
            banded_edit_distance(left.tolist(), right.tolist(), max_edits) is not None
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One multiplier per table. Each is odd, so multiplying by it permutes the hash space."""
        return np.array(
            [[signed_digest(b"", table) | 1] for table in range(self.tables)], np.int64
        ).view(np.uint64)

    def _lowest(self, shingles: np.ndarray) -> np.ndarray:
        """Return, for each table, the column indices of the `sampled` smallest hashes under its permutation."""
        permuted = shingles * self._multipliers
        table_indices = np.arange(self.tables)
        min_indices = []
        for _ in range(min(self.sampled, permuted.shape[1])):
            min_indices.append(permuted.argmin(axis=1))
            permuted[table_indices, min_indices[-1]] = np.iinfo(np.uint64).max
        return np.stack(min_indices, axis=1)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
