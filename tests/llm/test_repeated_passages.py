from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starkpi.llm import jobs
from starkpi.llm.gear_chunks import GearChunker
from starkpi.llm.repeated_passages import find_repeated_passages, remove_passages
from starkpi.llm.tables import read
from starkpi.llm.workers import hash_words
from tests.llm.corpora import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    words,
)

pytestmark = pytest.mark.side_by_side

CHUNKER = GearChunker.for_passages(50)


def get_chunk_sizes(tokens):
    hashes = hash_words(tokens)
    bounds = CHUNKER.bounds(hashes)
    return dict(zip(CHUNKER.digests(hashes, bounds), np.diff(bounds)))


def brute_force_deduplicate(texts, window_size=50):
    """Return each text's words, excluding those covered by a duplicate of an earlier sliding window."""
    seen, deduped = set(), []
    for text in texts:
        tokens, duplicate_positions = (text or "").split(), set()
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            duplicate_positions.update(
                range(start, start + window_size) if window in seen else ()
            )
            seen.add(window)
        deduped.append(
            [word for pos, word in enumerate(tokens) if pos not in duplicate_positions]
        )
    return deduped


def test_insertion_changes_only_nearby_chunks():
    text = words(3000, "text")
    before = get_chunk_sizes(text)
    after = get_chunk_sizes([*text[:100], "inserted", *text[100:]])
    assert len(set(before.values())) > 10 and max(before.values()) <= CHUNKER.max_words
    assert (
        sum(size for digest, size in before.items() if digest not in after)
        <= 2 * CHUNKER.margin
    )


def test_duplicate_passages_share_chunks_regardless_of_context():
    for seed in range(500):
        chunks_a, chunks_b = (
            get_chunk_sizes(
                words(30, (seed, side)) + words(50, seed) + words(30, (side, seed))
            )
            for side in "ab"
        )
        assert sum(
            size for digest, size in chunks_a.items() if digest in chunks_b
        ) >= CHUNKER.shared_words(50)


def test_matches_brute_force(spark, either_join):
    rng = random.Random(1)
    passages = [generate_text(size, size) for size in (20, 49, 50, 51, 64, 300)]
    texts = [
        *BLANK_TEXTS,
        generate_text(90, "copied"),
        generate_text(90, "copied"),
        f"{generate_text(70, 'own')} and {generate_text(70, 'own')}",
    ]
    for n in range(90):
        passage = (
            passages[-1]
            if n % 3 == 0
            else rng.choice(passages).replace(" ", rng.choice([" ", "\n", "  "]))
        )
        prefix, suffix = (
            [f"{word}{n}" for word in words(rng.choice([0, 3, 40]), side)]
            for side in "az"
        )
        texts.append(" ".join([*prefix, passage, *suffix]))
    texts.append(f"{generate_text(60_000, 'long')} {passages[3]}")
    corpus_df = documents(spark, texts, repeated=[3, 4])
    deduped_df = remove_passages(corpus_df, find_repeated_passages(corpus_df))
    assert deduped_df.columns == corpus_df.columns

    actual = deduped_df.collect()
    expected = brute_force_deduplicate(texts)
    assert len(actual) == len(texts) + 2
    for row in actual:
        assert (row.text or "").split() == expected[row.doc_id]
        assert (
            row.text == texts[row.doc_id]
            or expected[row.doc_id] != texts[row.doc_id].split()
        )
        assert row.passages == "extra"


def test_removal_uses_character_offsets_and_updates_length(spark):
    passage = generate_text(60, "passage")
    corpus_df = documents(spark, [passage, f"😀 é\n{passage}\tß {passage}"]).withColumn(
        "n_chars", lit(-1)
    )
    result = collect_by_id(
        remove_passages(
            corpus_df,
            find_repeated_passages(corpus_df),
            length="n_chars",
            listed_as="passages",
        )
    )
    assert (result[0].text, result[0].n_chars, result[0].passages) == (passage, -1, [])
    assert (result[1].text, result[1].n_chars) == ("😀 é\n\tß ", 7)
    assert result[1].passages == [
        (4, 4 + len(passage), 60),
        (7 + len(passage), 7 + 2 * len(passage), 60),
    ]


def test_single_repeated_word_is_truncated_but_not_emptied(spark):
    corpus_df = documents(spark, ["la " * 50_000])
    assert (
        0
        < len(
            remove_passages(corpus_df, find_repeated_passages(corpus_df))
            .first()
            .text.split()
        )
        < 50
    )


def test_periodic_repeats_match_brute_force(spark):
    cases = [
        (period, period + extra)
        for period in (1, 2, 3, 7, 16, 23, 60)
        for extra in (50, 51, 77, 200)
    ]
    periodic_runs = {
        case: (words(case[0], case) * case[1])[: case[1]] for case in cases
    }
    texts = [
        " ".join([*words(9, (case, "a")), *run, *words(9, (case, "z"))])
        for case, run in periodic_runs.items()
    ]
    corpus_df = documents(spark, texts)
    result = collect_by_id(
        remove_passages(corpus_df, find_repeated_passages(corpus_df))
    )
    assert [
        result[doc_id].text.split() for doc_id in range(len(texts))
    ] == brute_force_deduplicate(texts)


def test_empty_table(spark):
    corpus_df = documents(spark, [])
    assert remove_passages(corpus_df, find_repeated_passages(corpus_df)).collect() == []


def test_rejects_too_small_min_words(spark):
    with pytest.raises(ValueError, match="at least"):
        find_repeated_passages(documents(spark, []), min_words=3)


def test_sample_corpus_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    originals = read(spark, data_dir, "documents").orderBy("doc_id").collect()
    result = collect_by_id(jobs.deduplicated_texts(spark, data_dir))
    for original, expected_words in zip(
        originals, brute_force_deduplicate(row.text for row in originals)
    ):
        row = result[original.doc_id]
        original_words = original.text.split()
        remaining_words = row.text.split()
        assert row.n_removed_words == len(original_words) - len(remaining_words)
        assert row.has_repeats == (expected_words != original_words)
        assert remaining_words == expected_words
