"""Word tokens and n-grams of post text, as array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placetrends.functions.text import col, lower

# Words with inner apostrophes, full stops, commas or hyphens ("it's", "1,200"),
# runs of two or more dots or hyphens, and any other single visible character.
TOKEN_PATTERN = (
    r"[\p{L}\p{M}\p{N}_]+(?:['.,-][\p{L}\p{M}\p{N}_]+)*|\.{2,}|-{2,}|[^ \t\n\x0B\f\r]"
)

DEFAULT_NGRAM_SIZES = (2, 3, 4)


def tokens(text: str | Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Non-overlapping matches, left to right, of ``pattern`` in the lower-cased text."""
    return F.regexp_extract_all(lower(text), F.lit(pattern), F.lit(0))


def ngrams(toks: str | Column, n: int) -> Column:
    """Every run of ``n`` consecutive tokens joined by one space, in order;
    empty when there are fewer than ``n`` tokens."""
    t = col(toks)
    runs = F.transform(
        F.sequence(F.lit(1), F.size(t) - n + 1),
        lambda i: F.array_join(F.slice(t, i, n), " "),
    )
    return F.when(F.size(t) >= n, runs).otherwise(F.array().cast("array<string>"))
