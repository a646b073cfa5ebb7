"""Normalization of entity ids, which the service sends in mixed formats, including URLs and short ids."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from bibliomart.functions.text import null_if_empty

ID_PREFIX = "https://catalog.example/"

# Unicode whitespace, plus the four separator control characters that Python's ``str.strip`` also removes.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def clean_id(raw: Column, prefix: str = ID_PREFIX) -> Column:
    """Trim an id and extract its last path segment if it starts with ``prefix``. Return null if empty."""
    leading_pattern = rf"\A{_WHITESPACE_PATTERN}*+(?:(?={re.escape(prefix)})(?s:.*)/)?"
    trailing_pattern = rf"(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
    cleaned = null_if_empty(
        F.regexp_replace(raw, f"{leading_pattern}|{trailing_pattern}", "")
    )
    # Fast path: nearly all ids are URLs ending in an ASCII character from '0' to 'z' and can skip the slow regex.
    has_ascii_suffix = F.substring(raw.cast("binary"), -1, 1).between(
        F.lit(b"0"), F.lit(b"z")
    )
    return F.when(
        raw.startswith(prefix) & has_ascii_suffix, F.substring_index(raw, "/", -1)
    ).otherwise(cleaned)
