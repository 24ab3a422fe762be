"""Text expressions: word runs, hashing and digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters or digits.
WORD_RUN = r"[\p{L}\p{N}]+"


def word_runs(text: Column) -> Column:
    """Lower-cased maximal runs of letters or digits, in text order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_RUN), 0)


def text_key(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes: a fixed-size identity."""
    return F.sha2(text, 256)


def first_code_points(text: Column, n: int) -> Column:
    """The first ``n`` Unicode code points (an emoji counts as one)."""
    return F.substring(text, 1, n)
