"""Detect license notices in documents at the paragraph level.

The model's small feature table is joined to the corpus n-grams. Only paragraphs with a matching feature are
shuffled; all others are treated as the unknown class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    exp,
    explode_outer,
    get,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from starkpi.llm.license_model import LicenseModel, tokenize_words
from starkpi.llm.license_notices import UNKNOWN
from starkpi.llm.storage import hash_sample
from starkpi.llm.text import (
    with_non_inlined_columns,
    explode_words,
    ngram_hash,
    spread,
    select_texts,
)

# Split on blank lines and on line breaks that follow the end of a sentence. Wrapped lines stay together.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
# Substrings that suggest legal text. Matching paragraphs are excluded from the background sample.
LEGAL_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|public domain|permi[st]|proprietary|rechte|derechos|droits|\bcc.?(by|0)"


def sample_background_paragraphs(
    documents: DataFrame, max_paragraphs: int = 2000
) -> DataFrame:
    """Hash-sample the `text` of up to `max_paragraphs` paragraphs without legal keywords, as negative examples."""
    sampled = _split_paragraphs(
        hash_sample(select_texts(documents), "doc_id", max_paragraphs)
    )
    background = sampled.filter(~col("text").rlike(LEGAL_KEYWORD_PATTERN)).select(
        "text"
    )
    return background.orderBy(xxhash64("text")).limit(max_paragraphs)


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, most probable confirmed `license`, all confirmed `families`, and `findings`.

    A finding is a `paragraph` (0-based index) whose predicted `family` is a license with a `probability` of at
    least `min_probability`. It is `confirmed` if the paragraph contains at least the fraction `min_similarity` of
    the n-grams in a `template` of that family. Each paragraph has at most one finding.

    `license` is 'unknown' when nothing is confirmed, including for null and empty texts. Ties go to the last
    family in alphabetical order. Texts are never truncated, and duplicate rows get identical results.
    """
    predictions = _classify_paragraphs(
        _split_paragraphs(spread(select_texts(documents))), model
    ).filter(col("probability") >= min_probability)

    def score_template(template: Column) -> Column:
        size = F.size(template.grams)
        similarity = try_divide(F.size(array_intersect(template.grams, "grams")), size)
        return struct(
            similarity.alias("similarity"),
            size.alias("size"),
            template.text.alias("template"),
        )

    best_matches = with_non_inlined_columns(
        model.templates.attach_to(predictions, "family"),
        best=array_max(transform("templates", score_template)),
    )
    is_confirmed = coalesce(col("best.similarity") >= min_similarity, lit(False)).alias(
        "confirmed"
    )
    finding_struct = struct(
        "paragraph",
        "family",
        "probability",
        "best.template",
        "best.similarity",
        is_confirmed,
    )
    findings = best_matches.groupBy("doc_id").agg(
        sort_array(collect_list(finding_struct)).alias("findings")
    )

    scanned = select_texts(documents).select("doc_id").join(findings, "doc_id", "left")
    scanned = scanned.withColumn("findings", coalesce("findings", array()))
    confirmed_findings = F.filter("findings", lambda finding: finding.confirmed)
    top_finding = array_max(
        transform(
            confirmed_findings,
            lambda finding: struct(finding.probability, finding.family.alias("family")),
        )
    )
    return scanned.select(
        "doc_id",
        coalesce(top_finding.family, lit(UNKNOWN)).alias("license"),
        sort_array(array_distinct(confirmed_findings.family)).alias("families"),
        "findings",
    )


def _split_paragraphs(corpus: DataFrame) -> DataFrame:
    return corpus.select(
        "doc_id", posexplode(split("text", PARAGRAPH_BREAK)).alias("paragraph", "text")
    )


def _classify_paragraphs(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the matched `grams`, predicted `family` and `probability` for each paragraph with at least one feature."""
    words = explode_words(
        paragraphs.select("doc_id", "paragraph", tokenize_words("text").alias("words"))
    )
    grams = words.select(
        "doc_id",
        "paragraph",
        explode_outer(array(ngram_hash(1), ngram_hash(2))).alias("gram"),
    )
    features = grams.join(
        model.weights.side.select("gram"), "gram", "left_semi"
    ).distinct()
    # Sum as decimals so the result does not depend on row order.
    logits = [
        F.sum(get("weights", index).cast("decimal(12,6)")).cast("double") + intercept
        for index, intercept in enumerate(model.intercepts)
    ]
    scored = model.weights.attach_to(features, "gram").groupBy("doc_id", "paragraph")
    scored = scored.agg(
        collect_list("gram").alias("grams"), array(*logits).alias("logits")
    )
    scored = with_non_inlined_columns(scored, top=array_max("logits"))
    softmax_denominator = aggregate(
        "logits", lit(0.0), lambda acc, logit: acc + exp(logit - col("top"))
    )
    family = element_at(
        lit(model.families), array_position("logits", col("top")).cast("int")
    )
    return scored.select(
        "doc_id",
        "paragraph",
        "grams",
        family.alias("family"),
        (1 / softmax_denominator).alias("probability"),
    )
