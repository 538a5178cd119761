"""Post timestamps: the feed's text form to an instant, and its UTC date and hour.

The feed writes ``Tue Feb 10 03:04:05 +0000 2026``: weekday, month abbreviation,
day, time, numeric offset and year. The weekday is not checked against the date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placetrends.functions.text import col

# Everything after the weekday, in the fixed field order of the feed.
_CREATED_AT_SHAPE = r"^\S+ (\S+ \d{1,2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4})$"
_CREATED_AT_FORMAT = "MMM d HH:mm:ss Z yyyy"


def created_timestamp(c: str | Column) -> Column:
    """Parse the feed's timestamp text to a timestamp; junk, empty text and
    impossible dates give null."""
    body = F.regexp_extract(col(c), _CREATED_AT_SHAPE, 1)
    return F.when(body != "", F.try_to_timestamp(body, F.lit(_CREATED_AT_FORMAT)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of an instant in UTC, whatever the session time zone."""
    return F.floor(F.pmod(F.unix_seconds(col(ts)), F.lit(86400)) / 3600).cast("int")
