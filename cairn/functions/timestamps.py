"""Lenient timestamp parsing for text written by different producers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms, all UTC: ISO date and time with a space or with 'T'
# and 'Z' (either with an optional fraction of up to 6 digits), slashes, and
# integer epoch seconds.  White space around the text is not accepted.
#: Seconds that a timestamp of 64-bit microseconds can hold.
MAX_SECONDS = (2**63 - 1) // 10**6
TIMESTAMP_PATTERNS = [
    "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'",
    "yyyy/MM/dd HH:mm:ss",
]


def lenient_timestamp(col: str | Column) -> Column:
    """The instant a text names in any accepted form; NULL for anything else.

    Evaluated in the session time zone, which this library pins to UTC.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = [F.try_to_timestamp(c, F.lit(p)) for p in TIMESTAMP_PATTERNS]
    seconds = F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("long"))
    epoch = F.when(seconds.between(-MAX_SECONDS, MAX_SECONDS), F.timestamp_seconds(seconds))
    return F.coalesce(*parsed, epoch)
