"""Secrets in texts: known credential forms, and strings too random to be words."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.llm.corpus import read

#: Known forms in the order in which spans of one start are listed. For
#: assignments the value, group 2, must have ASSIGNED_LENGTH characters.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: Character classes with their candidate runs and the window entropy, in bits
#: per character, from which a run counts as random.
RANDOM_CLASSES = {
    "random_hex": (r"(?<![0-9A-Za-z])[0-9A-F]{24,}(?![0-9A-Za-z])", 3.0),
    "random_text": (r"[A-Za-z0-9+/_=-]{24,}", 3.9),
}
WINDOW = 24
#: Matches placed at once.
RUN = 128

#: Candidates that are long and mixed but harmless: words joined by dashes,
#: underlines or slashes, all-letter words, repeats of one character, UUIDs.
ALLOWED = (
    r"^[A-Za-z]+$",
    r"^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]|[0-9]{9}))[A-Za-z0-9]",
    r"^(.)\1*$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, match), in
    code points from 0. Pieces between matches give the distances.

    Adding to an array copies it, so matches are placed in runs of RUN, and runs
    after each other."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)),
                       lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("length"), m.alias("match")))
    runs = _bound(pairs, lambda p: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(p) - 1) / RUN).cast("int")), lambda k: F.slice(p, k * RUN + 1, F.lit(RUN))))
    size = lambda run: F.aggregate(run, F.lit(0), lambda total, pair: total + pair["gap"] + pair["length"])
    ends = lambda runs: F.aggregate(runs, F.array(F.lit(0)), lambda done, run: F.concat(done, F.array(F.element_at(done, -1) + size(run))))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + pair["length"]
        new = F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match")))
        return F.struct(end.alias("at"), F.concat(done["found"], new).alias("found"))

    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    placed = _bound(runs, lambda r: F.flatten(F.zip_with(r, F.slice(ends(r), 1, F.size(r)), lambda run, at: F.aggregate(
        run, F.struct(at.alias("at"), none.alias("found")), step, lambda done: done["found"]))))
    return F.when(text.rlike(pattern), placed).otherwise(none)


def window_entropy(text: Column, size: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of
    ``size`` characters of ``text``.

    The entropy of a window is log2(size) - sum(c * log2(c)) / size over its
    character counts c. Moving on by one character changes two counts only: the
    one that leaves and the one that enters, so the sum is updated, not redone.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(size + 2)])
    term = lambda count: F.element_at(weight, count + 1)
    count = lambda chars, c: F.size(F.filter(chars, lambda one: one == c))

    def highest(chars: Column) -> Column:
        first = F.slice(chars, 1, size)
        start_sum = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, c: s + term(count(first, c)))

        def move(state: Column, at: Column) -> Column:
            kept = F.slice(chars, at, F.lit(size - 1))
            left, entered = count(kept, F.element_at(chars, at - 1)), count(kept, F.element_at(chars, at + size - 1))
            total = state["sum"] - term(left + 1) + term(left) - term(entered) + term(entered + 1)
            return F.struct(total.alias("sum"), F.least(state["least"], total).alias("least"))

        steps = F.when(F.size(chars) > size, F.sequence(F.lit(2), F.size(chars) - size + 1)).otherwise(F.array().cast("array<int>"))
        least = F.aggregate(steps, F.struct(start_sum.alias("sum"), start_sum.alias("least")), move, lambda s: s["least"])
        return F.lit(math.log2(size)) - least / size

    return _bound(F.split(text, ""), highest)


def _spans(found: Column, kind: str, order: int) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Adds to ``doc_id`` the spans of secrets in each text, as arrays of
    (start, order, end, kind) sorted by start.

    ``known`` holds the known forms: a value assigned to a secret's name, access
    key ids and long lower-case hex. ``random`` holds candidate strings with a
    window of high entropy for their character class, unless one of the
    ``allowed`` patterns describes them; they never suppress known forms.
    Offsets count code points, ends are exclusive. A null or empty text has no
    spans, repeated rows give repeated rows.
    """
    allow = lambda m: reduce(or_, [m.rlike(pattern) for pattern in allowed], F.lit(False))
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(matches(F.col("text"), ASSIGN), lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 2)) >= ASSIGNED_LENGTH)
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        _spans(assigned, "assign", 0).alias("assign"),
        _spans(matches(F.col("text"), ACCESS), "access", 1).alias("access"),
        _spans(matches(F.col("text"), HEX), "hex", 2).alias("hex"),
        *[
            _spans(F.filter(matches(F.col("text"), pattern),
                            lambda m, least=least: ~allow(m["match"]) & (window_entropy(m["match"]) >= least)), kind, 3 + k).alias(kind)
            for k, (kind, (pattern, least)) in enumerate(RANDOM_CLASSES.items())
        ],
    )
    return found.select(
        "doc_id",
        F.array_sort(F.concat("assign", "access", "hex")).alias("known"),
        F.array_sort(F.concat(*RANDOM_CLASSES)).alias("random"),
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of the ``documents`` table: counts by form, a digest of the known
    spans, and all spans as kind:start:end."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    n = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read(spark, base_dir, "documents", "doc_id", "text")).select(
        "doc_id",
        n("assign").alias("n_assign"),
        n("access").alias("n_access"),
        n("hex").alias("n_hex"),
        F.sha2(joined("known"), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )
