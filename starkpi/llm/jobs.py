"""Job entry points. Each runs one operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from starkpi.llm import (
    decontamination,
    language_model,
    near_duplicates,
    quality,
    repeated_passages,
)
from starkpi.llm.chat_formatting import rotate_perspectives
from starkpi.llm.license_model import train_license_model
from starkpi.llm.license_notices import build_training_notices
from starkpi.llm.license_scan import sample_background_paragraphs, scan_licenses
from starkpi.llm.packing import pack_sequences
from starkpi.llm.page_labels import label_pages
from starkpi.llm.tables import read, resolve_tokenizer_path, load_trusted_documents
from starkpi.llm.token_counts import count_tokens
from starkpi.llm.unigram_scores import compute_unigram_scores
from starkpi.llm.url_filters import ALLOW, BLOCK, UrlRule, classify_urls

COUNTING_TOKENIZER = "word_bpe_49k.json"
MODELLING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than `limit` tokens."""
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document's tokens to positions in packed training sequences of 512 to 8,192 tokens."""
    return pack_sequences(token_counts(spark, data_dir, tokenizer_dir=tokenizer_dir))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with the spans to train on."""
    return rotate_perspectives(read(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with 10-word benchmark windows, and summarize the matched items."""
    documents = read(spark, data_dir, "documents")
    occurrences = decontamination.find_occurrences(
        documents, read(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.build_contamination_report(documents, occurrences).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return near_duplicates.cluster_near_duplicates(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, similarity to trusted documents, and keep/drop decision."""
    return quality.evaluate_quality(
        read(spark, data_dir, "documents"), load_trusted_documents(spark, data_dir)
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words from each document, and list the removed passages."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    passages = repeated_passages.find_repeated_passages(documents)
    deduplicated = repeated_passages.remove_passages(
        documents, passages, listed_as="removed_passages"
    )
    n_removed_words = aggregate(
        "removed_passages.n_words",
        lit(0).cast("long"),
        lambda acc, n_words: acc + n_words,
    )
    return deduplicated.withColumns(
        {"n_removed_words": n_removed_words, "has_repeats": n_removed_words > 0}
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block each page using `rules`, falling back to the quality of the pages with the same path template."""
    pages = read(spark, data_dir, "pages")
    return classify_urls(pages, label_pages(pages), rules)


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under attention and unigram models trained on a 90% split."""
    documents = read(spark, data_dir, "documents")
    vocabulary_path = resolve_tokenizer_path(MODELLING_VOCABULARY, tokenizer_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    encoded = language_model.encode_documents(documents, vocabulary_path)
    model = language_model.train_language_model(
        encoded.filter(~is_held_out), vocabulary_path
    )
    baseline = compute_unigram_scores(documents, documents.filter(~is_held_out))
    scores = baseline.join(language_model.score_documents(encoded, model), "doc_id")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        *baseline.columns[1:],
        "score",
        "n_subwords",
    )


def license_findings(
    spark: SparkSession, data_dir: str, max_training_paragraphs: int = 2000
) -> DataFrame:
    """Detect the licenses in each document, using a bounded sample of corpus paragraphs as negative examples."""
    documents = read(spark, data_dir, "documents")
    model = train_license_model(
        spark,
        build_training_notices(),
        sample_background_paragraphs(documents, max_training_paragraphs),
    )
    return scan_licenses(documents, model)
