from __future__ import annotations

import math
import random
import re

import duckdb
import pytest

from starkpi.llm import jobs
from starkpi.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_occurrences,
)
from starkpi.registry import get_equivalent_sql
from tests.llm.corpora import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    words,
)
from tests.support import assert_same_rows

pytestmark = [pytest.mark.side_by_side, pytest.mark.usefixtures("jvm_only")]

ITEMS_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(text, items, containment):
    """Compare every sliding window of each benchmark item against every position in the text."""
    doc_words = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split(item_text)
        for window in (
            item_words[i : i + 10]
            for i in range(max(len(item_words) - 9, 1))
            if item_words
        ):
            ngram_size = min(3, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(doc_words) - len(window) + 1):
                match_count = sum(
                    doc_words[start + o : start + o + ngram_size]
                    == window[o : o + ngram_size]
                    for o in offsets
                )
                if match_count >= math.ceil(containment * len(offsets)):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return len(doc_words), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_matches_brute_force(spark, either_join, containment):
    rng = random.Random(1)
    long_item = words(25, "item")
    items = [
        (1, " ".join(long_item)),
        (1, " ".join(long_item)),
        (10, " ".join(long_item[5:17])),
        (2, "Élan, VITAL!"),
        (3, "solo"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, "no id here"),
        (6, "x " * 12),
        (7, " ".join(rng.choices("xy", k=14))),
    ]
    texts = [
        *BLANK_TEXTS,
        " ".join(long_item[:9]),
        " ".join(long_item[:10]).upper(),
        "-\n".join(long_item[3:]),
    ]
    texts += ["Élan vital", "élan vital", "a solo", "solos", "so no id here"]
    texts += [" ".join([*long_item[:7], "other", *long_item[8:15]]), "x " * 30]
    texts += [" ".join(rng.choices("xxy", k=rng.randrange(60))) for _ in range(30)]
    corpus = documents(spark, texts, repeated=[4])
    occurrences = find_occurrences(
        corpus, table(spark, items, ITEMS_SCHEMA), containment=containment
    )
    expected = [
        (doc_id, *brute_force_matches(text, items, containment))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        build_contamination_report(corpus, occurrences).drop("spans"),
        [*expected, expected[4]],
    )

    clean_df = drop_contaminated(corpus, occurrences)
    assert clean_df.columns == corpus.columns
    assert set(collect_by_id(clean_df)) == {
        doc_id for doc_id, _, matched_count, _ in expected if not matched_count
    }


def test_detects_contamination_at_end_of_long_document(spark):
    corpus = documents(
        spark, [f"{generate_text(200_000, 'long')} {generate_text(11, 'item')}"]
    )
    (result,) = find_occurrences(
        corpus, table(spark, [(9, generate_text(11, "item"))], ITEMS_SCHEMA)
    ).collect()
    assert result.spans == [
        (200_000, 200_010),
        (200_001, 200_011),
    ] and result.item_ids == [9]


@pytest.mark.parametrize(
    "texts, items, expected",
    [([], [(1, "a b")], []), (["a b"], [], [(0, 2, 0, [], [])])],
)
def test_empty_tables(spark, texts, items, expected):
    corpus = documents(spark, texts)
    assert_same_rows(
        build_contamination_report(
            corpus, find_occurrences(corpus, table(spark, items, ITEMS_SCHEMA))
        ),
        expected,
    )


def test_sample_corpus_matches_sql(spark, data_root):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                str(data_root / "sf0.001" / f"{name}.parquet")
            ).create_view(name)
        expected = connection.sql(
            get_equivalent_sql(jobs.benchmark_contamination)
        ).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(
        jobs.benchmark_contamination(spark, str(data_root / "sf0.001")), expected
    )
