"""Batch tokenization of texts into words and subword IDs."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
ID_TYPE = np.dtype("<u2")
MAX_BATCH_TEXT_BYTES = 16 << 20

# Each word is encoded with a leading space. Very long words are split into pieces to keep BPE merging linear.
_PIECE_PATTERN = r" ?[^ ]{1,48}| "
# With no special tokens defined, `tiktoken` stops at every byte to look for one. This one never occurs in a word.
_UNUSED_SPECIAL_TOKEN = "\n"


def tokenize_batch(batch: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and the start offset of each text.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with `END_TOKEN`.
    """
    batch = pc.ascii_trim_whitespace(pc.ascii_lower(batch))
    end_token = pa.scalar(END_TOKEN, batch.type)
    space = pa.scalar(" ", batch.type)
    batch = pc.binary_join_element_wise(
        batch, end_token, pc.if_else(pc.equal(batch, end_token), end_token, space)
    )
    tokens = pc.ascii_split_whitespace(batch)
    return tokens.flatten(), tokens.offsets.to_numpy()


def dictionary_encode_words(batch: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the dictionary index of each token occurrence, and each text's start offset."""
    words, text_offsets = tokenize_batch(batch)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), text_offsets


class SubwordTokenizer:
    """A byte-level BPE tokenizer built from the contents of a `tiktoken` rank file, plus an end-of-text ID."""

    def __init__(self, source: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, source.splitlines())
        }
        self.end_id = max(ranks.values()) + 1
        if self.end_id > np.iinfo(ID_TYPE).max:
            raise ValueError("the vocabulary must have fewer than 65,536 tokens")
        special_tokens = {_UNUSED_SPECIAL_TOKEN: self.end_id}
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PIECE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._lengths, self.begins_word = np.zeros(self.end_id + 1, np.int64), np.ones(
            self.end_id + 1, bool
        )
        self._lengths[list(ranks.values())] = list(map(len, ranks))
        self.begins_word[list(ranks.values())] = [
            token.startswith(b" ") for token in ranks
        ]

    def encode(self, batch: pa.Array) -> list[bytes]:
        """Return each text's token IDs, packed as `ID_TYPE`. Each distinct word is encoded only once per batch."""
        distinct_words, word_indices, text_offsets = dictionary_encode_words(batch)
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(distinct_words)], distinct_words),
            pa.scalar(" ", distinct_words.type),
        )
        ids = self._encoding.encode_to_numpy(
            " " + joined[0].as_py(), disallowed_special=()
        ).astype(ID_TYPE)
        word_bytes = pc.binary_length(distinct_words).to_numpy()
        word_ends = (
            np.searchsorted(np.cumsum(self._lengths[ids]), np.cumsum(word_bytes + 1))
            + 1
        )
        ids[word_ends[word_bytes == 0] - 1] = self.end_id

        offsets = pa.py_buffer(
            np.append(0, word_ends).astype(np.int64) * ID_TYPE.itemsize
        )
        ids_by_word = pa.Array.from_buffers(
            pa.large_binary(), len(distinct_words), [None, offsets, pa.py_buffer(ids)]
        )
        ids_by_text = pa.ListArray.from_arrays(
            text_offsets, ids_by_word.take(word_indices)
        )
        return pc.binary_join(ids_by_text, pa.scalar(b"", ids_by_word.type)).to_pylist()


@lru_cache(maxsize=1)
def subwords_of(source: bytes) -> SubwordTokenizer:
    """Return the tokenizer for `source`, cached so that the vocabulary is parsed once per process."""
    return SubwordTokenizer(source)
