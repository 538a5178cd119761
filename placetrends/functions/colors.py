"""Log-scale colour classes for county maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placetrends.functions.text import col

# Eight blues, light to dark, indexed by colour class 0-7.
PALETTE = (
    "#DEEBF7", "#C6DBEF", "#9ECAE1", "#6BAED6",
    "#4292C6", "#2171B5", "#08519C", "#08306B",
)

MAX_CLASS = 7


def color_class(count: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """min(floor(7 ln(count + 1) / (ln(hi + 1) - ln(lo + 1)) + 1e-9), 7), or 0
    when the scale is flat. The minimum is not subtracted in the numerator; the
    small constant keeps exact multiples from flooring one class too low."""
    c, lo, hi = col(count), col(lo), col(hi)
    span = F.log(hi + 1) - F.log(lo + 1)
    raw = F.floor(MAX_CLASS * F.log(c + 1) / span + F.lit(1e-9))
    return (
        F.when(lo.isNull() | hi.isNull() | (hi == lo), F.lit(0))
        .otherwise(F.least(raw, F.lit(MAX_CLASS)))
        .cast("int")
    )


def palette_color(cls: str | Column, palette: tuple[str, ...] = PALETTE) -> Column:
    return F.element_at(F.array(*[F.lit(p) for p in palette]), col(cls) + 1)
