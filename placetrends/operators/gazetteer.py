"""The gazetteer: populated places with state, county code and the spellings by
which a profile location can name them.

Places, states and corrections are reference tables of bounded size (tens of
thousands of places at most), so they are joined by broadcast and every
"one per group" choice is an aggregate rather than a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrends.functions.text import lower

PLACE_COLUMNS = [
    "geonameid", "name", "latitude", "longitude", "country_code", "cc2",
    "state_code", "county", "population",
]
GAZETTEER_COLUMNS = PLACE_COLUMNS + ["fips", "std_location", "std_full_location"]

# State names that stay off the region blocklist: as locations they usually
# mean the city.
KEPT_STATE_NAMES = ("district of columbia", "new york")


def populated_places(places: DataFrame, country: str = "US") -> DataFrame:
    """One country's settlements (feature code ``PPL...``) with population above 0,
    projected to the nine fields the gazetteer needs."""
    return places.where(
        (F.col("country_code") == country)
        & F.col("feature_code").startswith("PPL")
        & (F.col("population") > 0)
    ).select(
        "geonameid", "name", "latitude", "longitude", "country_code", "cc2",
        F.col("admin1_code").alias("state_code"), F.col("admin2_code").alias("county"),
        "population",
    )


def _first_by_id(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    # The struct starts with the unique id, so its minimum is the lowest-id row.
    others = [c for c in cols if c != "geonameid" and c not in keys]
    best = F.min(F.struct("geonameid", *others)).alias("_r")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(f"_r.{c}").alias(c) if c not in keys else F.col(c) for c in cols]
    )


def dedupe_places(places: DataFrame) -> DataFrame:
    """One place per exact, case-sensitive (name, state_code): the lowest id."""
    return _first_by_id(places, ["name", "state_code"], PLACE_COLUMNS)


def gazetteer_with_state_names(deduped: DataFrame, states: DataFrame, county_fixes: DataFrame) -> DataFrame:
    """The gazetteer plus ``state_name``. Unknown states drop out; ``fips`` is the
    corrected code when the place is listed in ``county_fixes``, else state
    number followed by county code when the county is not blank, else null."""
    st = F.broadcast(states.select("state_code", "state_fips", "state_name"))
    fixes = F.broadcast(county_fixes.select("geonameid", F.col("fips").alias("_fixed")))
    county_ok = F.col("county").isNotNull() & (F.trim(F.col("county")) != "")
    fips = F.coalesce(F.col("_fixed"), F.when(county_ok, F.concat("state_fips", "county")))
    return deduped.join(st, "state_code", "inner").join(fixes, "geonameid", "left").select(
        *PLACE_COLUMNS,
        fips.alias("fips"),
        lower(F.concat("name", F.lit(", "), "state_code")).alias("std_location"),
        lower(F.concat("name", F.lit(", "), "state_name")).alias("std_full_location"),
        "state_name",
    )


def build_gazetteer(places: DataFrame, states: DataFrame, county_fixes: DataFrame,
                    country: str = "US") -> DataFrame:
    """Deduplicated populated places of ``country`` as the gazetteer lookup."""
    deduped = dedupe_places(populated_places(places, country))
    return gazetteer_with_state_names(deduped, states, county_fixes).select(*GAZETTEER_COLUMNS)


def alias_forms(name="name", state_code="state_code", state_name="state_name"):
    """The six lower-cased spellings of a place with its state, as an array."""
    n, c, s = lower(name), lower(state_code), lower(state_name)
    forms = [F.concat(n, F.lit(sep), x) for x in (c, s) for sep in (", ", ",", " ")]
    return F.array_distinct(F.array(*forms))


def place_aliases(gaz_named: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Six lower-cased spellings per place: name with state code or state name,
    joined by ``', '``, ``','`` or ``' '``. Needs ``state_name``. ``extra``
    names gazetteer columns to carry along, so callers need no second join."""
    return gaz_named.select(
        F.explode(alias_forms()).alias("alias"), "geonameid", *(extra or [])
    ).where(F.col("alias").isNotNull())


def largest_place_per_name(gaz: DataFrame) -> DataFrame:
    """Most populous place per exact, case-sensitive name; ties to the lowest id."""
    others = [c for c in GAZETTEER_COLUMNS if c not in ("population", "geonameid", "name")]
    best = F.max(F.struct("population", (-F.col("geonameid")).alias("_neg_id"), "geonameid", *others))
    return gaz.groupBy("name").agg(best.alias("_r")).select(
        *[F.col("name") if c == "name" else F.col(f"_r.{c}").alias(c) for c in GAZETTEER_COLUMNS]
    )


def region_names(countries: DataFrame, states: DataFrame, keep=KEPT_STATE_NAMES) -> DataFrame:
    """Lower-cased country and state names too broad to count as a city, with
    repeats (enough for an anti join)."""
    names = countries.select(lower("country").alias("location")).unionByName(
        states.select(lower("state_name").alias("location"))
    )
    return names.where(F.col("location").isNotNull() & ~F.col("location").isin(list(keep)))


def region_blocklist(countries: DataFrame, states: DataFrame, keep=KEPT_STATE_NAMES) -> DataFrame:
    """The distinct blocked names, one row each."""
    return region_names(countries, states, keep).distinct()
