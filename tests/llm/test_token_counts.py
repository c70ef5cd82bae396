from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from starkpi.llm import jobs
from starkpi.llm.tables import read
from starkpi.llm.token_counts import TokenCounter, count_tokens
from starkpi.llm.transducer import CHUNK_SIZE, Transducer
from tests.llm.corpora import BLANK_TEXTS, documents, generate_text
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side

# Contractions, digits, combining marks, letters with special case mappings, unusual whitespace, and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"aabelrstvmd'''  \n!.-=01ééßİΣ中😀\x1c\x85\xa0\0",
    "ing",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return jobs.resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def counted_by_library(tokenizer_file):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture
def counter(tokenizer_file):
    return TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))


def test_counts_match_reference_for_edge_case_characters(counter, counted_by_library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(200)))
        for _ in range(1500)
    ]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(12)) for _ in range(300)
    ]
    assert counter.count(texts).tolist() == [counted_by_library(text) for text in texts]


def test_counts_match_reference_for_concatenated_tokens(
    counter, counted_by_library, tokenizer_file
):
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab()
    tokens = sorted(
        token.removesuffix("</w>") for token in vocabulary if token.isascii()
    )
    rng = random.Random(2)
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 3))) for _ in range(2000)]
    assert counter.count(texts).tolist() == [counted_by_library(text) for text in texts]


def test_counts_match_reference_across_chunk_boundaries(counter, counted_by_library):
    patterns = ["a", "!", "-", "ha", "abc", "😂"]
    repeat_counts = [CHUNK_SIZE - 1, CHUNK_SIZE, CHUNK_SIZE + 1, 20_001]
    texts = [
        prefix + pattern * n
        for prefix in ("", "x ")
        for pattern in patterns
        for n in repeat_counts
    ]
    assert counter.count(texts).tolist() == [counted_by_library(text) for text in texts]


@pytest.mark.parametrize("max_transitions", [1, 1000])
def test_scan_matches_sequential_run_for_non_synchronising_transducer(max_transitions):
    def step(remainder, symbol):
        return (remainder + symbol) % 7, (remainder + symbol) // 7

    transducer = Transducer(0, step, max_transitions)
    for seed in range(3):
        chunks = np.random.default_rng(seed).integers(0, 5, (37, CHUNK_SIZE))
        assert (
            transducer.running_counts(chunks).tolist()
            == (chunks.sum(axis=1).cumsum() // 7).tolist()
        )


def test_handles_blank_long_and_duplicate_rows(
    spark, tokenizer_file, counted_by_library
):
    texts = [*BLANK_TEXTS, "¿Qué tal?", generate_text(100_000, "long")]
    expected = [
        (n, len((text or "").encode()), counted_by_library(text))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(
        count_tokens(documents(spark, texts, repeated=[3]), tokenizer_file),
        [*expected, expected[3]],
    )


def test_empty_table(spark, tokenizer_file):
    assert count_tokens(documents(spark, []), tokenizer_file).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(
            documents(spark, []), jobs.resolve_tokenizer_path("byte_bpe_50k.json")
        )


def test_sample_corpus(spark, data_root, counted_by_library):
    data_dir = str(data_root / "sf0.001")
    counts = [
        (d.doc_id, d.text, counted_by_library(d.text))
        for d in read(spark, data_dir, "documents").collect()
    ]
    assert_same_rows(
        jobs.token_counts(spark, data_dir),
        [(i, len(t.encode()), n, n > 2048) for i, t, n in counts],
    )
