"""Content-defined chunking of a text using a word-level gear rolling hash (Xia et al., USENIX ATC 2016)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starkpi.llm.workers import signed_digest

# Each word shifts the 64-bit hash by this many bits, so the hash depends only on the last four words.
_SHIFT = 16
HASH_WINDOW_WORDS = 64 // _SHIFT


@dataclass(frozen=True)
class GearChunker:
    """Places a chunk boundary after each word whose gear hash is the minimum of a `max_words` sliding window.

    Boundaries depend only on nearby words, never on earlier boundaries, so an insertion affects chunking
    only locally. Chunks have at most `max_words` words, and about half as many on average.
    """

    max_words: int

    @classmethod
    def for_passages(cls, min_words: int) -> GearChunker:
        """Create a chunker such that copies of a `min_words`-word passage share about a third of it as whole chunks."""
        if min_words < 2 * HASH_WINDOW_WORDS:
            raise ValueError(f"a passage has at least {2 * HASH_WINDOW_WORDS} words")
        return cls((min_words - HASH_WINDOW_WORDS + 2) // 3)

    @property
    def margin(self) -> int:
        """Maximum number of words at either end of a repeated passage that fall outside its shared chunks."""
        return self.max_words + HASH_WINDOW_WORDS - 1

    def shared_words(self, passage_words: int) -> int:
        """Return the minimum number of consecutive words that are chunked identically in all copies of a passage."""
        return passage_words - self.margin - (self.max_words - 1)

    def bounds(self, words: np.ndarray) -> np.ndarray:
        """Return the chunk boundary offsets, including 0 and `len(words)`."""
        gear_hashes = words.copy()
        for lag in range(1, HASH_WINDOW_WORDS):
            gear_hashes[lag:] += words[:-lag] << np.uint64(lag * _SHIFT)
        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[[0, -1]] = True
        if len(words) >= self.max_words:
            min_offsets = sliding_window_view(gear_hashes, self.max_words).argmin(
                axis=1
            )
            is_boundary[min_offsets + np.arange(1, len(min_offsets) + 1)] = True
        return np.flatnonzero(is_boundary)

    @staticmethod
    def digests(words: np.ndarray, bounds: np.ndarray) -> list[int]:
        """Return a digest of each chunk, including the preceding hash window to help distinguish short chunks."""
        content = words.tobytes()
        starts = (
            np.maximum(bounds[:-1] - HASH_WINDOW_WORDS, 0) * words.itemsize
        ).tolist()
        return [
            signed_digest(content[start:end])
            for start, end in zip(starts, (bounds[1:] * words.itemsize).tolist())
        ]
