"""Suggested places for locations that no spelling matches as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrends.functions.text import lower

#: Runs of letters, combining marks and digits.
WORD = r"([\p{L}\p{M}\p{Nd}]+)"


def text_words(c: str | Column) -> Column:
    """The lower-cased words of a text, in order."""
    return F.regexp_extract_all(lower(c), F.lit(WORD), F.lit(1))


def place_spellings(gaz_named: DataFrame) -> DataFrame:
    """The words of each place's name, alone and followed by its state's code or
    name, with the place's fields; one row per spelling. A name without words has
    none. Places with the same spelling leave the most populous, then the lowest id."""
    names = gaz_named.withColumn("_name", text_words("name")).where(F.size("_name") > 0)
    spelling = lambda state, with_state: F.struct(
        F.concat("_name", state).alias("words"), F.lit(with_state).alias("with_state"))
    spellings = names.select(
        "geonameid", "std_location", "fips", "population",
        F.inline(F.array(
            spelling(F.array().cast("array<string>"), False),
            spelling(text_words("state_code"), True),
            spelling(text_words("state_name"), True))))
    best = F.max(F.struct("with_state", "population", (-F.col("geonameid")).alias("_order"), "geonameid", "std_location", "fips"))
    return spellings.groupBy(F.array_join("words", " ").alias("spelling"), F.size("words").alias("n_words")).agg(
        best.alias("_place")).select("spelling", "n_words", "_place.*")


def suggest_places(unmatched: DataFrame, gaz_named: DataFrame) -> DataFrame:
    """For each location (``location``, ``user_count``) that contains a place's
    spelling as consecutive words, the best such place: one with a state before one
    without, then the longest spelling, the largest population, the lowest id.

    Every run of words up to the longest spelling's length is looked up in the
    spellings, a table bounded by the gazetteer and therefore broadcast."""
    spellings = place_spellings(gaz_named)
    longest = F.coalesce(spellings.agg(F.max("n_words")).scalar(), F.lit(0))
    words = unmatched.select("location", "user_count", text_words("location").alias("_words"), longest.alias("_longest"))
    runs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("_words")),
        lambda first: F.transform(
            F.sequence(F.lit(1), F.least("_longest", F.size("_words") - first + 1)),
            lambda n: F.array_join(F.slice("_words", first, n), " "))))
    found = words.where((F.size("_words") > 0) & (F.col("_longest") > 0)).select(
        "location", "user_count", F.explode(F.array_distinct(runs)).alias("spelling")).join(F.broadcast(spellings), "spelling")
    best = F.max(F.struct("with_state", "n_words", "population", "_order", "geonameid", "std_location", "fips"))
    return found.groupBy("location", "user_count").agg(best.alias("_best")).select(
        "location", "user_count", "_best.geonameid", "_best.std_location", "_best.fips", "_best.with_state")
