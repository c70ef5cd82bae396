from __future__ import annotations

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from starkpi.llm import jobs
from starkpi.llm.tables import read
from starkpi.sources.parquet import publish
from tests.llm.corpora import collect_by_id, documents, generate_text, table

LEAK = generate_text(20, "leak")
PASSAGE = generate_text(70, "passage")
# Synthetic corpus with one document for each case that a stage must drop, modify or preserve.
TEST_DOCUMENTS = {
    **{f"clean {n}": generate_text(150, n) for n in range(12)},
    "long": generate_text(30_000, "long"),
    "first to quote": f"{generate_text(100, 'a')} {PASSAGE}",
    "second to quote": f"{PASSAGE} {generate_text(100, 'b')}",
    "null": None,
    "empty": "",
    "junk": generate_text(150, "junk").replace(" ", " ### "),
    "exact copy": generate_text(150, 1),
    "near copy": f"{generate_text(150, 2)} and more",
    "leaking": f"{generate_text(80, 'c')} {LEAK} {generate_text(20, 'd')}",
}
EXPECTED_DROPS_BY_STAGE = [
    {"null", "empty", "junk"},
    {"exact copy", "near copy"},
    set(),
    {"leaking"},
]


def write_corpus(spark, data_dir, texts, repeated=()):
    corpus_df = documents(spark, texts, repeated).withColumn(
        "n_chars", length("text").cast("long")
    )
    publish(corpus_df, data_dir, "documents")
    publish(
        table(
            spark,
            [(n, 1, None) for n in range(13)],
            "doc_id long, quality int, toxic int",
        ),
        data_dir,
        "labels",
    )
    publish(
        table(spark, [(1, LEAK)], "item_id long, text string"), data_dir, "benchmark"
    )
    return data_dir


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    data_dir = write_corpus(
        spark,
        str(tmp_path_factory.mktemp("corpus")),
        TEST_DOCUMENTS.values(),
        repeated=[0],
    )
    corpus_pipeline.run(spark, data_dir, f"{data_dir}/stages")
    return data_dir, f"{data_dir}/stages"


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folders):
    names = list(TEST_DOCUMENTS)
    expected = set(TEST_DOCUMENTS)
    for (stage, _), dropped in zip(corpus_pipeline.STAGES, EXPECTED_DROPS_BY_STAGE):
        expected -= dropped
        stage_df = read(spark, folders[1], stage)
        assert stage_df.dtypes == read(spark, folders[0], "documents").dtypes
        assert {names[doc_id] for doc_id in collect_by_id(stage_df)} == expected


def test_substring_dedup_removes_only_later_occurrence(spark, folders):
    expected = list(
        {**TEST_DOCUMENTS, "second to quote": f" {generate_text(100, 'b')}"}.values()
    )
    for row in read(spark, folders[1], "substring_dedup").collect():
        assert (row.text, row.n_chars) == (
            expected[row.doc_id],
            len(expected[row.doc_id]),
        )


def test_packs_all_remaining_tokens(spark, folders):
    tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
    )
    remaining_docs = read(spark, folders[1], "benchmark_decontamination").collect()
    chunks = read(spark, folders[1], "best_fit_packing").collect()
    assert {chunk.doc_id for chunk in chunks} == {row.doc_id for row in remaining_docs}
    assert sum(chunk.n_tokens for chunk in chunks) == sum(
        len(tokenizer.encode(row.text)) for row in remaining_docs
    )


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, str(tmp_path), [])).collect()
        == []
    )
