"""Filter documents by quality using the n-gram likelihood ratio between trusted text and the whole corpus.

Unigrams and bigrams of terms (words and punctuation runs) are hashed into buckets. One multinomial is fitted to
the trusted documents and one to the whole corpus (Xie, Santurkar, Ma and Liang, NeurIPS 2023). Only bucket counts
and one narrow row per document are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bitwise_not,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_count,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from starkpi.llm.storage import store
from starkpi.llm.text import (
    NON_WHITESPACE_PATTERN,
    with_non_inlined_columns,
    explode_words,
    ngram_hash,
    extract_matches,
    spread,
    select_texts,
)
from starkpi.operators.materialize import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
# A term is a run of ASCII punctuation, or a run of other non-whitespace characters.
TERM_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"

_REPEAT_WINDOW = 3
# Weights are summed as fixed-point integers (millionths), so scores do not depend on summation order.
_MILLION = 1_000_000


def evaluate_quality(
    documents: DataFrame,
    trusted: DataFrame,
    min_score: float = -0.2,
    num_buckets: int = 1 << 16,
    smoothing: float = 5.0,
) -> DataFrame:
    """Return the `compute_text_statistics` columns, a `score` and a `kept` flag for each document.

    A document is kept unless it fails the base rules or scores below `min_score`. The other arguments are passed
    to `compute_likelihood_ratios`. Null and empty texts fail the base rules. Duplicate rows get identical results.
    """
    scores = compute_likelihood_ratios(documents, trusted, num_buckets, smoothing)
    scored = (
        compute_text_statistics(documents)
        .join(scores, "doc_id", "left")
        .fillna({"score": 0.0})
    )
    return scored.withColumn("kept", ~col("base_failed") & (col("score") >= min_score))


def drop_rejected(documents: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Drop the documents rejected in `quality_results`, preserving all columns."""
    return store(quality_results.filter(~col("kept")).select("doc_id")).exclude_from(
        documents, "doc_id"
    )


def compute_likelihood_ratios(
    documents: DataFrame, trusted: DataFrame, num_buckets: int, smoothing: float
) -> DataFrame:
    """Return a `score` per `doc_id`: the mean of ln(trusted frequency / corpus frequency) over its n-grams.

    `trusted` identifies corpus documents by `doc_id`. A pseudocount of `smoothing` is added to each trusted bucket,
    and a proportional one to each corpus bucket, so rare n-grams have little effect. Without trusted text every
    score is 0. Texts without terms are omitted.
    """
    corpus = spread(select_texts(documents))
    trusted_ids = store(
        trusted.select(
            col("doc_id").cast("long"), lit(1).alias("is_trusted")
        ).distinct()
    )
    counts = (
        _hash_ngrams(corpus.join(trusted_ids.side, "doc_id", "left"), num_buckets)
        .filter(col("counts"))
        .groupBy("bucket")
    )
    counts = stage(
        counts.agg(count("*").alias("raw"), count("is_trusted").alias("target"))
    )

    trusted_fraction = counts.agg(F.sum("target") / F.sum("raw")).first()[0] or 0.0
    ratio = (col("target") + smoothing) / (col("raw") * trusted_fraction + smoothing)
    weight = F.round(log(ratio) * _MILLION).cast("long")
    weights = store(counts.select("bucket", weight.alias("weight")))

    weighted = weights.attach_to(_hash_ngrams(corpus, num_buckets), "bucket").filter(
        col("counts")
    )
    return weighted.groupBy("doc_id").agg(
        (F.sum("weight") / count("*") / _MILLION).alias("score")
    )


def _hash_ngrams(corpus: DataFrame, num_buckets: int) -> DataFrame:
    """Hash each unigram and bigram to a `bucket`. `counts` is false for the last term's incomplete bigram."""
    terms = explode_words(
        corpus.withColumn("words", extract_matches("text", TERM_PATTERN))
    )
    buckets = array(*[pmod(ngram_hash(length), lit(num_buckets)) for length in (1, 2)])
    ngrams = terms.select(
        "*", posexplode_outer(buckets).alias("further_terms", "bucket")
    )
    return ngrams.withColumn(
        "counts", col("position") + col("further_terms") < size("words")
    )


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Compute statistics over each row's whitespace-delimited words and flag rows that fail the base rules.

    `word_chars` counts code points in words and `n_symbols` counts `SYMBOL_PATTERN` matches. `n_dup_lines` counts
    non-blank lines that duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that occurs
    more than once in the text. `base_failed` is true below 50 words, or if over half of the words are repeated.
    """
    tokenized = with_non_inlined_columns(
        spread(select_texts(documents)),
        words=extract_matches("text", NON_WHITESPACE_PATTERN),
        lines=F.filter(
            split("text", "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        ),
    )
    stats = _with_repeated_window_starts(tokenized).select(
        "doc_id",
        size("words").alias("n_words"),
        F.length(array_join("words", "")).alias("word_chars"),
        regexp_count("text", lit(SYMBOL_PATTERN)).alias("n_symbols"),
        (size("lines") - size(array_distinct("lines"))).alias("n_dup_lines"),
        _count_words_in_windows(col("repeated_starts")).alias("n_repeat_words"),
    )
    stats = stats.select(*[col(name).cast("long") for name in stats.columns])
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return stats.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _with_repeated_window_starts(df: DataFrame) -> DataFrame:
    """Add the sorted start positions of word windows that occur more than once.

    Each window is packed into a long, with its hash in the high bits and its position in the low bits. Sorting
    groups equal windows in O(n log n). Adjacent keys with equal hashes are then compared word by word to rule
    out collisions.
    """
    n_windows = greatest(size("words") - _REPEAT_WINDOW + 1, lit(0))
    mask = col("position_mask")

    def window_key(word: Column, position: Column) -> Column:
        digest = xxhash64(
            word,
            *[get("words", position + offset) for offset in range(1, _REPEAT_WINDOW)],
        )
        return digest.bitwiseAND(bitwise_not(mask)).bitwiseOR(position.cast("long"))

    def windows_equal(left: Column, right: Column) -> Column:
        windows = [
            F.slice("words", k.bitwiseAND(mask).cast("int") + 1, _REPEAT_WINDOW)
            for k in (left, right)
        ]
        return when(
            left.bitwiseOR(mask) == right.bitwiseOR(mask), windows[0] == windows[1]
        ).otherwise(False)

    def has_duplicate(key: Column, index: Column) -> Column:
        return windows_equal(key, get("keys", index - 1)) | windows_equal(
            key, get("keys", index + 1)
        )

    df = with_non_inlined_columns(
        df, position_mask=expr("shiftleft(1L, length(bin(size(words)))) - 1")
    )
    df = with_non_inlined_columns(
        df, keys=sort_array(F.slice(transform("words", window_key), 1, n_windows))
    )
    starts = transform(
        F.filter("keys", has_duplicate), lambda key: key.bitwiseAND(mask)
    )
    return with_non_inlined_columns(df, repeated_starts=sort_array(starts))


def _count_words_in_windows(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(_REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0).cast("long"), lambda acc, x: acc + x)
