from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest

from starkpi.llm import jobs
from starkpi.llm.quality import (
    drop_rejected,
    evaluate_quality,
    compute_likelihood_ratios,
    compute_text_statistics,
)
from starkpi.llm.tables import read
from tests.llm.corpora import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)
from tests.support import assert_same_rows

pytestmark = [pytest.mark.side_by_side, pytest.mark.usefixtures("jvm_only")]


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def make_trusted_df(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é😀",
        "#",
        "<&>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    texts = [
        *BLANK_TEXTS,
        "a a a a",
        "a\na\n\n \n \na ",
        generate_text(49, 1),
        generate_text(50, 1),
        f"{generate_text(60_000, 2)} " * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)]
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        compute_text_statistics(documents(spark, texts, repeated=[3])),
        [*expected, expected[3]],
    )


def test_likelihood_ratios_match_formula_without_hash_collisions(spark, either_join):
    rng = random.Random(2)
    texts = [
        None,
        *[
            "x" + "".join(rng.choices(["a ", "b ", "Cé", "!!", ", ", "\n"], k=n))
            for n in range(40)
        ],
    ]

    def get_ngrams(text):
        terms = re.findall(
            rf"[^\s{re.escape(string.punctuation)}]+|[{re.escape(string.punctuation)}]+",
            text or "",
        )
        return [*terms, *zip(terms, terms[1:])]

    raw_counts, target_counts = (
        Counter(ngram for text in subset for ngram in get_ngrams(text))
        for subset in (texts, texts[:15])
    )
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 2)
            / (n * target_counts.total() / raw_counts.total() + 2)
        )
        for ngram, n in raw_counts.items()
    }
    scores = collect_by_id(
        compute_likelihood_ratios(
            documents(spark, texts),
            make_trusted_df(spark, [*range(15), 3]),
            1 << 40,
            2.0,
        )
    )
    assert {doc_id: row.score for doc_id, row in scores.items()} == pytest.approx(
        {
            n: sum(map(log_ratios.get, get_ngrams(text))) / len(get_ngrams(text))
            for n, text in enumerate(texts)
            if text
        },
        abs=1e-6,
    )


def test_drops_low_quality_text_and_keeps_clean_text_even_if_untrusted(spark):
    # Simulate low-quality documents by replacing spaces with symbols.
    corrupted_texts = [
        generate_text(200, f"junk{n}").replace(" ", sep)
        for n, sep in enumerate([" | ", "!! ", "$$$ "])
    ]
    corpus_df = documents(
        spark,
        [*[generate_text(200, n) for n in range(30)], *corrupted_texts, *BLANK_TEXTS],
        repeated=[20],
    )
    filtered_df = drop_rejected(
        corpus_df, evaluate_quality(corpus_df, make_trusted_df(spark, range(10)))
    )
    assert filtered_df.columns == corpus_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        [*range(30), 20]
    )


@pytest.mark.parametrize(
    "texts, expected",
    [([], []), ([None, generate_text(60, 1)], [(0, 0.0, False), (1, 0.0, True)])],
)
def test_applies_only_base_rules_without_trusted_documents(spark, texts, expected):
    quality_df = evaluate_quality(documents(spark, texts), make_trusted_df(spark, []))
    assert_same_rows(quality_df.select("doc_id", "score", "kept"), expected)


def test_predicts_held_out_labels(spark, sample_dir):
    labels_df = read(spark, sample_dir, "labels")
    quality_df = evaluate_quality(
        read(spark, sample_dir, "documents"),
        labels_df.filter("quality = 1 AND doc_id % 2 = 0"),
    )
    held_out = (
        quality_df.filter("NOT base_failed AND doc_id % 2 = 1")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert {row.quality for row in held_out} == {0, 1}
    assert sum(row.kept == bool(row.quality) for row in held_out) >= 0.99 * len(
        held_out
    )


def test_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = [
        (row.doc_id, *reference_statistics(row.text))
        for row in read(spark, data_dir, "documents").collect()
    ]
    assert_same_rows(
        jobs.quality_verdicts(spark, data_dir).drop("score", "kept"), expected
    )
