"""Deduplicate passages across a corpus using the digests of content-defined chunks.

Only digests are shuffled. A chunk is a duplicate if its digest occurred earlier, and consecutive duplicates
form a run. Passages rarely align with chunk boundaries, so each run is then extended word by word while it
matches the first occurrence of its boundary chunks, or an earlier part of the same document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    get,
    inline,
    lag,
    lit,
    posexplode,
    struct,
    substr,
    substring,
    transform,
    when,
)

from starkpi.llm.gear_chunks import GearChunker
from starkpi.llm.storage import store
from starkpi.llm.text import spread, select_texts
from starkpi.llm.workers import map_batches, hash_words
from starkpi.operators.joins import join_dimensions
from starkpi.operators.materialize import stage, stage_with_cleanup

_WORD_PATTERN = re.compile(r"\S+")
_PASSAGES_TYPE = "array<struct<start:int, end:int, n_words:int>>"
_BOUNDARY_COLUMNS = ["run_start", "run_end", "start", "end", "before", "after"]


def find_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Return `doc_id` and the ordered `passages` for each document that contains repeated text.

    A passage is at least `min_words` consecutive words that all repeat text from a lower `doc_id` or from earlier
    in the same document, so the first occurrence is never listed. It has `n_words` and the 0-based, half-open
    character range `start` to `end`. Words must match exactly; whitespace is ignored. Null and empty texts have no
    passages, texts are never truncated, and duplicate input rows do not count as repeats of each other.

    Repeats within a document are exact to the word. Boundaries of cross-document passages are matched against the
    first occurrence of their chunks. If that occurrence is only a fragment of the passage, up to `GearChunker.margin`
    words can be missed at each end, so a passage close to the minimum length may go undetected.
    """
    chunker = GearChunker.for_passages(min_words)

    def build() -> DataFrame:
        corpus = select_texts(documents)
        chunks = _chunk_documents(spread(corpus), chunker)
        digest_stats = chunks.groupBy("digest").agg(
            F.min("doc_id").alias("owner"), count("*").alias("copies")
        )
        shared_chunks = join_dimensions(
            chunks,
            {"digest": stage(digest_stats.filter(col("copies") > 1).drop("copies"))},
            "inner",
        )
        duplicate_chunks = shared_chunks.filter(
            (col("owner") < col("doc_id")) | col("again")
        )
        boundaries = stage(
            _find_run_boundaries(duplicate_chunks, chunker.shared_words(min_words))
        )

        affected_docs = store(boundaries.select("doc_id").distinct()).select_from(
            corpus, "doc_id"
        )
        boundaries = join_dimensions(
            boundaries,
            {
                "digest": stage(
                    _get_first_occurrence_context(corpus, boundaries, chunker)
                )
            },
            "inner",
        )
        boundaries_by_doc = boundaries.groupBy("doc_id").agg(
            collect_list(struct(*_BOUNDARY_COLUMNS)).alias("edges")
        )
        return _extract_passages(
            affected_docs.join(boundaries_by_doc, "doc_id"), min_words
        ).distinct()

    return stage_with_cleanup(build)


def remove_passages(
    documents: DataFrame,
    passages: DataFrame,
    length: str | None = None,
    listed_as: str | None = None,
) -> DataFrame:
    """Remove the given passages from `text`, preserving all rows and columns of `documents`.

    Whitespace on both sides of a passage is preserved. All other texts, including nulls, are unchanged.
    If `length` names a column, it is updated with the new character count for modified texts. If `listed_as`
    is set, the passages are written to that column, replacing any existing column of the same name.
    """
    joined = documents.alias("document").join(
        store(passages).side.alias("repeats"), "doc_id", "left"
    )
    columns = {name: col(f"document.`{name}`") for name in documents.columns}
    spans = col("repeats.passages")
    cleaned_text = _remove_spans(columns["text"], spans)
    for name, value in [("text", cleaned_text), (length, F.length(cleaned_text))]:
        if name in columns:
            columns[name] = when(spans.isNull(), columns[name]).otherwise(
                value.cast(documents.schema[name].dataType)
            )
    if listed_as:
        columns[listed_as] = coalesce(spans, array())
    return joined.select(*[value.alias(name) for name, value in columns.items()])


def _remove_spans(text: Column, spans: Column) -> Column:
    def text_before(span: Column, index: Column) -> Column:
        previous_end = coalesce(get(spans, index - 1).end, lit(0))
        return substring(text, previous_end + 1, span.start - previous_end)

    return concat(
        array_join(transform(spans, text_before), ""),
        substr(text, element_at(spans, -1).end + 1),
    )


def _chunk_documents(corpus: DataFrame, chunker: GearChunker) -> DataFrame:
    """Return each chunk's word range, its digest, and whether it occurred earlier in the same document (`again`)."""

    def chunk_batch(batch: pa.RecordBatch) -> list:
        all_bounds = []
        all_digests = []
        all_repeat_flags = []
        for text in batch["text"]:
            words = hash_words(text.as_py().split())
            bounds = chunker.bounds(words)
            digests = np.array(chunker.digests(words, bounds), np.int64)
            is_repeat = np.ones(len(digests), bool)
            is_repeat[np.unique(digests, return_index=True)[1]] = False
            all_bounds.append(bounds.astype(np.int32))
            all_digests.append(digests)
            all_repeat_flags.append(is_repeat)
        return [batch["doc_id"], all_bounds, all_digests, all_repeat_flags]

    schema = "doc_id long, bounds array<int>, digests array<long>, again array<boolean>"
    chunked = stage(map_batches(corpus, chunk_batch, schema))
    index = col("index")
    return chunked.select("*", posexplode("digests").alias("index", "digest")).select(
        "doc_id",
        "digest",
        get("bounds", index).alias("start"),
        get("bounds", index + 1).alias("end"),
        get("again", index).alias("again"),
    )


def _find_run_boundaries(duplicate_chunks: DataFrame, min_run_words: int) -> DataFrame:
    """Return the first and last chunk of each run of duplicates that is long enough to seed a passage."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    is_run_start = coalesce(lag("end").over(doc_window) < col("start"), lit(True))
    run_chunks = duplicate_chunks.withColumn("begins", when(is_run_start, col("start")))
    run_chunks = run_chunks.withColumn("run_start", F.max("begins").over(doc_window))
    chunk = struct("start", "end", "digest", "owner")
    runs = run_chunks.groupBy("doc_id", "run_start").agg(
        F.max("end").alias("run_end"),
        array(F.min(chunk), F.max(chunk)).alias("outermost"),
    )
    long_runs = runs.filter(col("run_end") - col("run_start") >= min_run_words)
    return long_runs.select("doc_id", "run_start", "run_end", inline("outermost"))


def _get_first_occurrence_context(
    corpus: DataFrame, boundaries: DataFrame, chunker: GearChunker
) -> DataFrame:
    """Return the word hashes `before` and `after` the first occurrence of each digest in `boundaries`."""
    digests_by_doc = store(
        boundaries.groupBy(col("owner").alias("doc_id")).agg(
            collect_set("digest").alias("digests")
        )
    )

    def extract_context(batch: pa.RecordBatch) -> list:
        digests, before, after = [], [], []
        for text, requested_digests in zip(batch["text"], batch["digests"]):
            words = hash_words(text.as_py().split())
            bounds = chunker.bounds(words)
            first_chunk = {
                digest: index
                for index, digest in reversed(
                    list(enumerate(chunker.digests(words, bounds)))
                )
            }
            for digest in requested_digests.as_py():
                if (index := first_chunk.get(digest)) is not None:
                    start, end = bounds[index : index + 2]
                    digests.append(digest)
                    before.append(
                        words[max(start - chunker.margin, 0) : start].tobytes()
                    )
                    after.append(words[end : end + chunker.margin].tobytes())
        return [digests, before, after]

    return map_batches(
        corpus.join(digests_by_doc.side, "doc_id"),
        extract_context,
        "digest long, before binary, after binary",
    )


def _extract_passages(affected_docs: DataFrame, min_words: int) -> DataFrame:
    def extract_spans(batch: pa.RecordBatch) -> list:
        passages = []
        for value, boundaries in zip(batch["text"], batch["edges"]):
            text = value.as_py()
            hashes = hash_words(text.split())
            runs = [
                *_extend_runs(hashes, boundaries.as_py()),
                *_find_intra_document_repeats(hashes, min_words),
            ]
            long_runs = _merge_ranges(
                (start, end) for start, end in runs if end - start >= min_words
            )
            words = list(_WORD_PATTERN.finditer(text)) if long_runs else []
            passages.append(
                [
                    (words[start].start(), words[end - 1].end(), end - start)
                    for start, end in long_runs
                ]
            )
        return [batch["doc_id"], passages]

    return map_batches(
        affected_docs, extract_spans, f"doc_id long, passages {_PASSAGES_TYPE}"
    ).filter(F.size("passages") > 0)


def _extend_runs(
    words: np.ndarray, boundaries: Iterable[Mapping]
) -> Iterable[tuple[int, int]]:
    """Return each run's word range, extended in both directions while it matches the first occurrences."""
    extended: dict[int, tuple[int, int]] = {}
    for boundary in boundaries:
        before, after = (
            np.frombuffer(boundary[side], np.uint64) for side in ("before", "after")
        )
        start, end = extended.get(
            boundary["run_start"], (boundary["run_start"], boundary["run_end"])
        )
        extended[boundary["run_start"]] = (
            min(
                start,
                boundary["start"]
                - _common_prefix_length(words[: boundary["start"]][::-1], before[::-1]),
            ),
            max(
                end,
                boundary["end"]
                + _common_prefix_length(words[boundary["end"] :], after),
            ),
        )
    return extended.values()


def _find_intra_document_repeats(words: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Return the word ranges covered by `size`-word windows that occurred earlier in the same text.

    This handles back-to-back repeats, where a chunk's first occurrence may not be the one that aligns with it.
    """
    if len(words) <= size:
        return []
    window_hashes = sliding_window_view(words, size) @ _position_weights(size)
    is_repeat = np.ones(len(window_hashes), bool)
    is_repeat[np.unique(window_hashes, return_index=True)[1]] = False
    runs = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False)).reshape(
        -1, 2
    )
    return [(start, end + size - 1) for start, end in runs.tolist()]


@cache
def _position_weights(size: int) -> np.ndarray:
    """Return an odd multiplier for each window position, so that window hashes depend on word order."""
    return hash_words([str(position) for position in range(size)]) | np.uint64(1)


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:size] != right[:size])
    return int(mismatches[0]) if len(mismatches) else size
