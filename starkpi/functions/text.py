"""Case- and accent-insensitive string comparison using collations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collate

LENIENT_COLLATION = "UNICODE_CI_AI_RTRIM"


def collate_lenient(text: Column | str) -> Column:
    """Apply a collation that ignores case, accents and trailing spaces in comparisons and grouping."""
    return collate(text, LENIENT_COLLATION)
