"""Text helpers. All lengths are measured in Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def title_preview(length: int) -> Column:
    """Truncate the ``title`` column for display in a report."""
    return F.substring("title", 1, length).alias("title_preview")


def match_key(text: Column) -> Column:
    """Normalize text to lowercase words separated by single spaces, so matching ignores case and punctuation."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " "))


def words(text: Column) -> Column:
    """Tokenize the full text into lowercase words, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
