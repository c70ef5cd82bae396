from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starkpi.llm import alignment, near_duplicates, order_minhash
from starkpi.llm.alignment import banded_edit_distance
from starkpi.llm.near_duplicates import drop_duplicates, cluster_near_duplicates
from starkpi.llm.order_minhash import OrderMinHash
from tests.llm.corpora import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    edit_distance,
    generate_text,
    words,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side

MIN_HASHER = OrderMinHash()


def apply_random_edits(original, n_edits, rng):
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = [f"new{rng.random()}"] * rng.randrange(2)
    return edited


def keys(tokens, hasher=MIN_HASHER):
    return hasher.keys(hasher.shingles(hasher.words(" ".join(tokens))))


def brute_force_clusters(texts):
    """Find connected components of near duplicates using exact pairwise Jaccard similarity and edit distance."""
    doc_tokens = [(text or "").lower().split() for text in texts]
    shingles = [
        Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
        for tokens in doc_tokens
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and 5 * (shingles[a] & shingles[b]).total()
            >= 4 * (shingles[a] | shingles[b]).total()
        ):
            if 5 * edit_distance(doc_tokens[a], doc_tokens[b]) <= max(
                len(doc_tokens[a]), len(doc_tokens[b])
            ):
                min_label, max_label = sorted([labels[a], labels[b]])
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [(doc_id, label, label != doc_id) for doc_id, label in enumerate(labels)]


@pytest.mark.parametrize("strip", [1, 4, 256])
def test_banded_edit_distance_matches_full_edit_distance(monkeypatch, strip):
    monkeypatch.setattr(alignment, "_MIN_STRIP", strip)
    rng = random.Random(strip)
    for _ in range(400):
        left = rng.choices("abc", k=rng.randrange(50))
        right = apply_random_edits(left[rng.randrange(6) :], rng.randrange(20), rng)
        max_distance = rng.randrange(16)
        distance = edit_distance(left, right)
        assert banded_edit_distance(left, right, max_distance) == (
            distance if distance <= max_distance else None
        )


def test_minhash_is_sensitive_to_order_and_repetition():
    hasher = OrderMinHash(tables=400)
    segments = [words(200, seed) for seed in range(6)]
    text = sum(segments, [])
    reordered = sum(reversed(segments), [])

    def collision_rate(left, right):
        return np.mean(keys(left, hasher) == keys(right, hasher))

    assert collision_rate(text, apply_random_edits(text, 5, random.Random(1))) > 0.8
    assert collision_rate(text, reordered) < 0.1
    assert collision_rate(segments[0] * 2, segments[0] * 6) < 0.1
    assert not hasher.are_near_copies(
        hasher.words(" ".join(text)), hasher.words(" ".join(reordered))
    )


def test_texts_at_similarity_threshold_share_lsh_key():
    assert all(
        (keys(text) == keys(text[:84])).any()
        for text in (words(104, seed) for seed in range(500))
    )


def test_lsh_keys_are_independent_of_shingle_batch_size(monkeypatch):
    expected = keys(words(1005, "long"))
    monkeypatch.setattr(order_minhash, "_SHINGLES_AT_ONCE", 100)
    assert (keys(words(1005, "long")) == expected).all()


def test_matches_brute_force(spark, either_join):
    rng = random.Random(1)
    shared_passage = words(100, "quoted")
    chain = words(200, "chain")
    texts = [*BLANK_TEXTS, "two words", "Two  WORDS", "words two"]
    # A shared passage makes these collide in the same LSH buckets, but only texts within a pair are near duplicates.
    for pair_id in range(12):
        texts += [
            " ".join([*shared_passage, *words(25, pair_id), suffix])
            for suffix in ("one", "other")
        ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 10)]
    texts += [
        " ".join(apply_random_edits(words(90, "group"), rng.randrange(7), rng))
        for _ in range(50)
    ]
    texts += [generate_text(80, "copied")] * 40 + [
        generate_text(60, f"alone{n}") for n in range(10)
    ]
    rng.shuffle(texts)

    corpus_df = documents(spark, texts, repeated=[7])
    expected = brute_force_clusters(texts)
    clusters_df = cluster_near_duplicates(corpus_df)
    assert_same_rows(clusters_df, [*expected, expected[7]])
    deduped_df = drop_duplicates(corpus_df, clusters_df)
    assert deduped_df.columns == corpus_df.columns and set(
        collect_by_id(deduped_df)
    ) == {label for _, label, _ in expected}


def test_comparison_count_is_linear_for_large_groups(spark, monkeypatch):
    pair_counts = []
    verify = near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda df, *args: pair_counts.append(df.count()) or verify(df, *args),
    )
    near_duplicate_texts = [f"{generate_text(100, 'copied')} {n}" for n in range(1000)]
    overlapping_texts = [
        f"{generate_text(70, 'quoted')} {generate_text(30, n)}" for n in range(1000)
    ]
    long_texts = [
        f"{generate_text(100_000, 'long')} {suffix}" for suffix in ("one", "other")
    ]
    rows = cluster_near_duplicates(
        documents(spark, [*near_duplicate_texts, *overlapping_texts, *long_texts])
    ).collect()
    assert Counter(row.class_id for row in rows) == {
        0: 1000,
        **dict.fromkeys(range(1000, 2000), 1),
        2000: 2,
    }
    assert sum(pair_counts) < 10 * len(rows)


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
