"""Heuristic labels for web pages based on their visible text, for crawls without manual labels."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_count,
    regexp_replace,
    trim,
    when,
)

from starkpi.llm.quality import SYMBOL_PATTERN
from starkpi.llm.text import with_non_inlined_columns

# Words that are typical of gambling, drug, adult, advertising and link-farm sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w+;"
)


def label_pages(
    pages: DataFrame,
    spam_words: Sequence[str] = SPAM_WORDS,
    max_symbol_ratio: float = 0.05,
) -> DataFrame:
    """Return a `bad` flag for each row of `pages` (`page_id`, `html`), null if the page has no visible text.

    A page is bad if its visible text contains any of `spam_words` or its symbol ratio exceeds `max_symbol_ratio`.
    Individual labels are noisy and should be aggregated over many pages, e.g. by URL template.
    """
    page_texts = with_non_inlined_columns(
        pages.select("page_id", "html"),
        text=trim(regexp_replace("html", _MARKUP_PATTERN, " ")),
    )
    spam_pattern = "|".join(map(re.escape, spam_words)) or "(?!)"
    has_spam = col("text").rlike(rf"(?i)\b(?:{spam_pattern})\b")
    too_many_symbols = regexp_count(
        "text", lit(SYMBOL_PATTERN)
    ) > max_symbol_ratio * length("text")
    return page_texts.select(
        "page_id", when(col("text") != "", has_spam | too_many_symbols).alias("bad")
    )
