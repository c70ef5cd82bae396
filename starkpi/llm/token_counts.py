"""Exact token counts from a tokenizer compiled to a transducer. Counting materializes no tokens and needs no shuffle."""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starkpi.llm.text import spread, select_texts
from starkpi.llm.transducer import CHUNK_SIZE, Transducer
from starkpi.llm.word_bpe import START_STATE, WordBpe, check_supported
from starkpi.llm.workers import map_batches

_MAX_BATCH_BYTES = 1 << 20


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, the UTF-8 text length `n_bytes`, and `n_tokens` for each input row.

    `tokenizer_file` is read on the driver and must be a `tokenizers` file for a BPE model with an end-of-word
    suffix; other models raise an error. Counts match that library's without adding special tokens, and a
    special token that appears in the text counts as one token. Null, empty and whitespace-only texts have
    zero tokens. Texts are never truncated, and duplicate rows are counted separately.
    """
    source = Path(tokenizer_file).read_text(encoding="utf-8")
    check_supported(json.loads(source))
    source_broadcast = documents.sparkSession.sparkContext.broadcast(source)

    def count_batch(batch: pa.RecordBatch) -> list:
        token_counts = _get_token_counter(source_broadcast.value).count(
            batch["text"].to_pylist()
        )
        return [
            batch["doc_id"],
            pc.binary_length(batch["text"]).to_numpy(),
            token_counts,
        ]

    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_batches(
        spread(select_texts(documents)), count_batch, schema, ("text", _MAX_BATCH_BYTES)
    )


class TokenCounter:
    """Counts tokens for a batch of texts in a single transducer run."""

    def __init__(self, source: str) -> None:
        self._tokenizer = WordBpe(source)
        self._transducer = Transducer(START_STATE, self._tokenizer.step)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text.

        Each text is padded to a chunk boundary with at least one space, which ends its last word and adds no tokens.
        """
        symbols = [self._tokenizer.symbols(text) for text in texts]
        chunk_counts = [len(text) // CHUNK_SIZE + 1 for text in symbols]
        stream = "".join(
            text.ljust(num_chunks * CHUNK_SIZE)
            for text, num_chunks in zip(symbols, chunk_counts)
        )
        code_points = np.frombuffer(stream.encode("utf-32-le", "surrogatepass"), "<i4")
        cumulative_counts = self._transducer.running_counts(
            code_points.reshape(-1, CHUNK_SIZE)
        )
        return np.diff(cumulative_counts[np.cumsum(chunk_counts) - 1], prepend=0)


@lru_cache(maxsize=1)
def _get_token_counter(source: str) -> TokenCounter:
    """Return a counter cached per Python worker, so later tasks reuse its compiled transitions."""
    return TokenCounter(source)
