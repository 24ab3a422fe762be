"""Date and time text in the formats producers use, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss with an optional fraction and an optional trailing Z.
ISO_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"


def iso_text(ts: Column) -> Column:
    """ISO text of a timestamp: seconds, plus six fraction digits when non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", whole).otherwise(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def parse_iso(text: Column) -> Column:
    """Timestamp of ISO text (zone-less means UTC); NULL when not ISO or not a date.

    Fractions of any length are accepted; digits past microseconds are dropped.
    """
    seconds = F.try_to_timestamp(F.concat(F.substring(text, 1, 19), F.lit("Z")),
                                 F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    frac = F.regexp_extract(text, r"\.(\d+)", 1)
    micros = F.when(frac == "", F.lit(0)).otherwise(
        F.rpad(F.substring(frac, 1, 6), 6, "0").cast("long"))
    parsed = F.timestamp_micros(F.unix_micros(seconds) + micros)
    return F.when(text.rlike(ISO_TEXT), parsed)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
