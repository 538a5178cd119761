"""Missing-text handling, location keys and feed text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed writes this literal for an absent text value.
MISSING_MARKER = "NULL"

# Every white-space character (Unicode), stripped from both ends of feed fields.
WHITE_SPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a text is SQL null, empty, or exactly the marker ``NULL``."""
    c = col(c)
    return c.isNull() | (c == "") | (c == MISSING_MARKER)


def text_or_null(c: str | Column) -> Column:
    """The text itself, or null when it is missing. Nothing is trimmed."""
    c = col(c)
    return F.when(~is_missing(c), c)


def lower(c: str | Column) -> Column:
    """Lower case character by character. ``F.lower`` writes a capital sigma at the
    end of a word as another letter than elsewhere."""
    return F.lower(F.translate(col(c), "\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}"))


def location_key(c: str | Column) -> Column:
    """The key every location job uses: the profile location lower-cased
    character by character, with no trimming or other normalisation."""
    return lower(c)


def clean_feed_text(c: str | Column) -> Column:
    """Tabs, line feeds and carriage returns become spaces, then white space at
    both ends is removed; an empty result is null."""
    s = F.trim(F.translate(col(c), "\t\n\r", "   "), F.lit(WHITE_SPACE))
    return F.when(s != "", s)


def strip_white_space(c: str | Column) -> Column:
    return F.trim(col(c), F.lit(WHITE_SPACE))


def is_integer_text(c: str | Column) -> Column:
    """True for an optional sign followed by ASCII digits only."""
    return col(c).rlike(r"^[+-]?[0-9]+$")
