from __future__ import annotations

import base64
import math
import random
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starkpi.llm import jobs
from starkpi.llm.attention import Adam, Architecture, AttentionModel, Vocabulary
from starkpi.llm.language_model import (
    LanguageModel,
    ContextWindows,
    encode_documents,
    score_documents,
    train_language_model,
)
from starkpi.llm.subwords import ID_TYPE, SubwordTokenizer
from starkpi.llm.tables import read
from starkpi.llm.unigram_scores import compute_unigram_scores
from tests.llm.corpora import (
    BLANK_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side

SIZES = Architecture(window=6, width=4, hidden=5, grid=4, embedded=12)
TOKENS = 30


@pytest.fixture(scope="module")
def rank_file():
    return jobs.resolve_tokenizer_path(jobs.MODELLING_VOCABULARY)


@pytest.fixture(scope="module")
def tiny():
    """Return a small language model with random float64 weights."""
    rng = np.random.default_rng(1)
    vocabulary = Vocabulary.from_counts(
        rng.integers(0, 50, TOKENS), rng.random(TOKENS) < 0.5, SIZES
    )
    return LanguageModel(
        SIZES, vocabulary, rng.normal(0, 0.5, len(SIZES.initial_weights()))
    )


@pytest.fixture
def full_size():
    """Return a default-size attention model with random float64 weights. Tests that use it run serially."""
    rng = np.random.default_rng(1)
    architecture = Architecture()
    vocabulary = Vocabulary.from_counts(
        rng.integers(0, 50, TOKENS), rng.random(TOKENS) < 0.5, architecture
    )
    return AttentionModel(
        architecture,
        vocabulary,
        rng.normal(0, 0.3, len(architecture.initial_weights())),
    )


@pytest.fixture
def with_peak_bytes():
    """Provide a helper that returns a callable's result and peak memory in bytes. Tests that use it run serially."""

    def measure(func):
        tracemalloc.start()
        try:
            return func(), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    return measure


def reference_unigram_rows(indexed_texts, training_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in indexed_texts:
        freqs = [counts[token] for token in tokenize(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), counts.total(), sum(
            math.log10((c + 0.1) / smoothed_total) for c in freqs
        )


def test_probabilities_sum_to_one_over_vocabulary(tiny):
    inputs = np.tile([3, 1, 4, 1, 5, 29], (TOKENS, 1))
    all_targets = np.repeat(np.arange(TOKENS)[:, None], SIZES.window, axis=1)
    assert np.exp(tiny.network().log_probabilities(inputs, all_targets)).sum(
        axis=0
    ) == pytest.approx(1)


def test_attention_is_causal(tiny):
    inputs = np.array([[3, 1, 4, 1, 5, 9], [3, 1, 4, 7, 5, 9]])
    targets = np.full((2, 6), 2)
    original, perturbed = tiny.network().log_probabilities(inputs, targets)
    assert np.isclose(original, perturbed, rtol=0, atol=1e-12).tolist() == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_gradient_matches_finite_differences(tiny):
    rng = np.random.default_rng(2)
    (inputs, targets), loss_mask = (
        rng.integers(0, TOKENS, (2, 5, SIZES.window)),
        rng.random((5, SIZES.window)) < 0.8,
    )

    def loss(weights):
        return (
            -AttentionModel(SIZES, tiny.vocabulary, weights)
            .log_probabilities(inputs, targets)[loss_mask]
            .sum()
        )

    steps = np.eye(len(tiny.weights)) * 1e-6
    numerical_gradient = [
        (loss(tiny.weights + step) - loss(tiny.weights - step)) / 2e-6 for step in steps
    ]
    assert tiny.network().gradient(inputs, targets, loss_mask) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_scoring_uses_bounded_activation_memory(full_size, with_peak_bytes):
    inputs, targets = np.random.default_rng(5).integers(
        0, TOKENS, (2, 4000, full_size.sizes.window)
    )
    log_probs, peak_bytes = with_peak_bytes(
        lambda: full_size.log_probabilities(inputs, targets)
    )
    assert peak_bytes < 12 << 20
    batch_log_probs = [
        full_size.log_probabilities(inputs[n : n + 10], targets[n : n + 10])
        for n in range(0, 4000, 10)
    ]
    np.testing.assert_allclose(
        log_probs, np.concatenate(batch_log_probs), rtol=1e-12, atol=1e-12
    )


@pytest.mark.parametrize("windows", [123, 252, 255, 256])
def test_batch_gradient_equals_sum_of_window_gradients(full_size, windows):
    rng = np.random.default_rng(6)
    shape = (windows, full_size.sizes.window)
    batch = *rng.integers(0, TOKENS, (2, *shape)), rng.random(shape) < 0.8
    expected = sum(
        full_size.gradient(*[array[[n]] for array in batch]) for n in range(windows)
    )
    np.testing.assert_allclose(
        full_size.gradient(*batch), expected, rtol=1e-9, atol=1e-9
    )


def test_clipped_attention_scores_have_zero_gradient(tiny):
    weights = tiny.weights.copy()
    SIZES.unpack(weights)["query_key"] *= 1e9
    inputs, targets = np.random.default_rng(7).integers(0, TOKENS, (2, 5, SIZES.window))
    gradient = AttentionModel(SIZES, tiny.vocabulary, weights).gradient(
        inputs, targets, np.ones(inputs.shape, bool)
    )
    assert np.isfinite(gradient).all() and not SIZES.unpack(gradient)["query_key"].any()


def test_optimiser_steps_by_learning_rate_without_allocating_arrays(with_peak_bytes):
    weights = np.zeros(100_000)
    gradient = np.tile([3.0, -5.0], 50_000)
    optimiser = Adam(weights, rate=0.01)
    _, peak_bytes = with_peak_bytes(
        lambda: [optimiser.step(gradient) for _ in range(3)]
    )
    assert peak_bytes < weights.nbytes
    np.testing.assert_allclose(weights, -0.03 * np.sign(gradient), rtol=1e-3)


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_context_windows_target_each_token_exactly_once(tiny, overlap):
    sequences = [np.arange(size, dtype=ID_TYPE) for size in (1, 4, 6, 7, 25)]
    _, targets, loss_mask = ContextWindows(
        pa.array([ids.tobytes() for ids in sequences]), tiny, overlap
    )[:]
    assert targets[loss_mask].tolist() == np.concatenate(sequences).tolist()


def test_batched_scoring_matches_per_token_scoring(spark, tiny):
    rng, overlap, stride = random.Random(3), 2, 4
    sequences = [rng.choices(range(TOKENS), k=size) for size in (1, 4, 5, 1500)]

    def log_probability(ids, pos):
        padded = [tiny.end_id] * (overlap + 1) + ids[:pos] + [0] * SIZES.window
        inputs = np.array([padded[pos - pos % stride :][: SIZES.window]])
        return tiny.network().log_probabilities(inputs, np.full((1, stride), ids[pos]))[
            0, pos % stride
        ]

    encoded_df = table(
        spark,
        enumerate(np.array(ids, ID_TYPE).tobytes() for ids in sequences),
        "doc_id long, ids binary",
    )
    totals = [
        float(sum(log_probability(ids, pos) for pos in range(len(ids))))
        for ids in sequences
    ]
    expected = [
        (n, len(ids), total / math.log(10))
        for n, (ids, total) in enumerate(zip(sequences, totals))
    ]
    assert_same_rows(score_documents(encoded_df, tiny, overlap), expected)


def test_subword_ids_decode_to_normalised_text(rank_file):
    rank_data = Path(rank_file).read_bytes()
    id_to_token = {
        int(rank): base64.b64decode(token)
        for token, rank in map(bytes.split, rank_data.splitlines())
    }
    texts = [
        "",
        " \n",
        "Hello,\tWORLD! hello,",
        "É 😀\xa0中 \0",
        "x" * 50_000,
        "<|endoftext|>",
    ]
    for text, packed in zip(
        texts,
        SubwordTokenizer(rank_data).encode(pa.array(["skipped", *texts])[1:]),
        strict=True,
    ):
        *ids, end_id = np.frombuffer(packed, ID_TYPE)
        assert end_id == len(id_to_token)
        assert b"".join(map(id_to_token.get, ids)) == b"".join(
            b" " + word for word in text.encode().lower().split()
        )


def test_model_learns_word_order(spark, rank_file):
    rng = random.Random(4)
    phrases = ["one two three four", "red green blue", "north south east west"]
    texts = [" ".join(rng.choices(phrases, k=100)) for _ in range(201)]
    shuffled = " ".join(rng.sample(texts[200].split(), len(texts[200].split())))
    corpus_df = documents(
        spark,
        [*texts, shuffled, *BLANK_TEXTS, generate_text(50_000, "long")],
        repeated=[200],
    )
    encoded_df = encode_documents(corpus_df, rank_file).coalesce(2)
    scores_df = score_documents(
        encoded_df, train_language_model(encoded_df.filter("doc_id < 200"), rank_file)
    )
    scores = collect_by_id(scores_df)
    assert scores_df.count() == 207 and all(
        -math.inf < row.score < 0 for row in scores.values()
    )
    assert scores[200].score / scores[200].n_subwords > -math.log10(11) / 3
    assert scores[201].score < 3 * scores[200].score
    assert [scores[doc_id][1:] for doc_id in (202, 203)] == [
        pytest.approx((1, scores[204].score), rel=1e-5)
    ] * 2


def test_empty_training_set_gives_uniform_distribution(spark, rank_file):
    empty_df = encode_documents(documents(spark, []), rank_file)
    model = train_language_model(empty_df, rank_file, rounds=1)
    assert score_documents(empty_df, model).collect() == []
    (row,) = score_documents(
        encode_documents(documents(spark, ["the"]), rank_file), model
    ).collect()
    assert row.score == pytest.approx(-2 * math.log10(model.end_id + 1), rel=1e-5)


@pytest.mark.parametrize(
    "frequent_words, training", [(0, 20), (8, 20), (10**6, 20), (8, 0)]
)
def test_unigram_scores_match_brute_force(spark, frequent_words, training):
    texts = [
        *BLANK_TEXTS,
        "The\tthe THÉ thé\xa0x\x1c ",
        *[f"the {generate_text(40, n)} of the" for n in range(25)],
    ]
    corpus_df = documents(spark, texts)
    scores_df = compute_unigram_scores(
        corpus_df, corpus_df.filter(corpus_df.doc_id < training), frequent_words
    )
    assert_same_rows(
        scores_df, reference_unigram_rows(enumerate(texts), texts[:training])
    )


def test_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(read(spark, data_dir, "documents").select("doc_id", "text").collect())
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    result = jobs.language_model_scores(spark, data_dir).collect()
    expected = reference_unigram_rows(
        texts.items(),
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
    )
    assert_same_rows([(row.doc_id, *row[2:6]) for row in result], expected)
    assert {row.doc_id for row in result if row.held_out} == held_out_ids and all(
        row.score < 0 for row in result
    )
