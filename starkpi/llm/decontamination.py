"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, WWW 2008).

Each benchmark item is split into sliding windows, each represented as a set of word shingles with offsets.
A document span that contains enough of that set must contain one of its rarest shingles, the prefix.
Only prefixes are joined to the corpus, so common phrases generate no candidates. Each match determines the
window's start position. Out-of-bounds candidates are pruned, and the rest are verified by comparing words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    greatest,
    least,
    lit,
    md5,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
)

from starkpi.llm.storage import store
from starkpi.llm.text import (
    ascii_lower,
    with_non_inlined_columns,
    explode_words,
    ngram_hash,
    extract_matches,
    spread,
    select_texts,
)
from starkpi.operators.materialize import stage, stage_with_cleanup

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def find_occurrences(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find occurrences of `benchmark` items (`item_id`, `text`), returning one row per matching document.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter and non-empty.
    It matches a document span of the same length if at least the fraction `containment` of its shingles appear
    at the same offsets; 1 requires an exact match. Matching is case-insensitive for ASCII letters.

    `spans` holds the sorted, 0-based, half-open word ranges of all occurrences, and `item_ids` the sorted ids of
    the matched items. Null and empty texts have no words, and duplicate items count once. An item with a null id
    contributes to `spans` but is omitted from `item_ids`.
    """
    if not 0 < containment <= 1 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "the containment must be above 0 and at most 1, and the lengths positive"
        )

    def build_occurrences() -> DataFrame:
        item_windows = stage(_build_item_windows(benchmark, window_words))
        windows = _with_required_overlap(
            item_windows.select("window", "phrase").distinct(),
            shingle_words,
            containment,
        )
        window_shingles = stage(_explode_window_shingles(windows, shingle_words))
        shingle_lengths = [
            row.length for row in window_shingles.select("length").distinct().collect()
        ] or [shingle_words]
        corpus_shingles = _explode_corpus_shingles(
            documents, shingle_lengths, window_words
        )
        prefixes = store(
            _select_prefix_shingles(window_shingles, corpus_shingles).join(
                windows, "window"
            )
        )
        matches = stage(_verified(prefixes.attach_to(corpus_shingles, "shingle")))

        item_lookup = store(item_windows.select("window", "item_id").distinct())
        items = item_lookup.attach_to(
            matches.select("doc_id", "window").distinct(), "window"
        )
        items = items.groupBy("doc_id").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        spans = matches.groupBy("doc_id").agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans")
        )
        return spans.join(items, "doc_id")

    return stage_with_cleanup(build_occurrences)


def build_contamination_report(
    documents: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return each document's `n_words`, `n_hit` (words covered by any occurrence), `item_ids` and `spans`."""
    word_counts = select_texts(documents).select(
        "doc_id", regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words")
    )
    array_columns = {name: coalesce(name, array()) for name in ("item_ids", "spans")}
    report = word_counts.join(occurrences, "doc_id", "left").withColumns(array_columns)
    return report.select(
        "doc_id",
        "n_words",
        _count_covered_words(col("spans")).alias("n_hit"),
        *array_columns,
    )


def drop_contaminated(documents: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the documents that have no occurrences, preserving all columns."""
    return store(occurrences.select("doc_id")).exclude_from(documents, "doc_id")


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = with_non_inlined_columns(
        benchmark.select("item_id", "text"),
        words=extract_matches(ascii_lower("text"), WORD_PATTERN),
    )
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    exploded = items.filter(F.size("words") > 0).select(
        "item_id", "words", explode(starts).alias("start")
    )
    phrases = exploded.select(
        "item_id", F.slice("words", "start", window_words).alias("phrase")
    )
    return phrases.withColumn("window", unhex(md5(array_join("phrase", " "))))


def _with_required_overlap(
    windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Add each window's shingle `length`, `n_shingles`, and minimum number of matching shingles (`needed`)."""
    length = least(F.size("phrase"), lit(shingle_words))
    n_shingles = F.size("phrase") - length + 1
    min_overlap = greatest(ceil(F.round(n_shingles * containment, 9)), lit(1))
    return windows.withColumns(
        {"length": length, "n_shingles": n_shingles, "needed": min_overlap}
    )


def _explode_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    starts = explode_words(windows.withColumnRenamed("phrase", "words")).filter(
        col("position") < col("n_shingles")
    )
    hashes_by_length = array(
        *[ngram_hash(length) for length in range(1, shingle_words + 1)]
    )
    return starts.select(
        "window",
        "length",
        col("position").alias("offset"),
        element_at(hashes_by_length, col("length")).alias("shingle"),
        (col("n_shingles") - col("needed") + 1).alias("prefix_size"),
    )


def _explode_corpus_shingles(
    documents: DataFrame, shingle_lengths: list[int], window_words: int
) -> DataFrame:
    """Return one row per corpus shingle, with the context (`around`) that a window containing it could cover.

    In a broadcast join, Spark evaluates the context slice only for matching shingles.
    """
    words = explode_words(
        spread(select_texts(documents)).select(
            "doc_id", extract_matches(ascii_lower("text"), WORD_PATTERN).alias("words")
        )
    )
    hashes = [ngram_hash(length) for length in shingle_lengths]
    shingles = words.withColumn(
        "shingle", hashes[0] if len(hashes) == 1 else explode(array(*hashes))
    )
    context_start = greatest(col("position") - window_words + 1, lit(0))
    return shingles.select(
        "doc_id",
        "shingle",
        coalesce("position", lit(0)).alias("position"),
        F.size("words").alias("n_words"),
        context_start.alias("around_start"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("around"),
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, corpus_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency.

    Shingles absent from the corpus count toward the prefix size but are dropped, since they cannot match.
    """
    distinct_shingles = store(window_shingles.select("shingle").distinct())
    corpus_hashes = corpus_shingles.select("shingle")
    if distinct_shingles.is_small:
        counts = (
            corpus_hashes.join(distinct_shingles.side, "shingle")
            .groupBy("shingle")
            .count()
        )
    else:
        counts = (
            corpus_hashes.groupBy("shingle")
            .count()
            .join(distinct_shingles.frame, "shingle")
        )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = (
        store(counts)
        .attach_to(window_shingles, "shingle", "left")
        .withColumn("rank", row_number().over(rarest_first))
    )
    in_prefix = (col("rank") <= col("prefix_size")) & col("count").isNotNull()
    return ranked.filter(in_prefix).select("shingle", "window", "offset")


def _verified(candidates: DataFrame) -> DataFrame:
    start = col("position") - col("offset")
    size = F.size("phrase")
    in_bounds = (
        (size <= col("n_words")) & (start >= 0) & (start + size <= col("n_words"))
    )
    span_words = when(
        in_bounds, F.slice("around", start - col("around_start") + 1, size)
    )

    def shingle_matches_at(offset: Column) -> Column:
        return F.slice("stretch", offset, "length") == F.slice(
            "phrase", offset, "length"
        )

    overlap = F.size(F.filter(sequence(lit(1), "n_shingles"), shingle_matches_at))
    valid_candidates = with_non_inlined_columns(candidates, stretch=span_words).filter(
        col("stretch").isNotNull()
    )
    matches = valid_candidates.filter(overlap >= col("needed"))
    return matches.select(
        "doc_id", "window", start.alias("start"), (start + size).alias("end")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reached, span.end)
        n_new_words = max_end - greatest(acc.reached, span.start)
        return struct(
            max_end.alias("reached"), (acc.words + n_new_words).alias("words")
        )

    return aggregate(
        spans, struct(lit(0).alias("reached"), lit(0).alias("words")), merge_span
    ).words.cast("long")
