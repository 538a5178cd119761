"""Location standardisation: match location counts to gazetteer places, merge the
matchers, drop region names, and queue what stays unresolved.

A *mapping* has the columns ``location, std_location, user_count, geonameid,
population, fips``. The inputs on the left are location counts (one row per
distinct location); the lookups on the right derive from the gazetteer and are
bounded by it, so they are broadcast. Matching distinct locations rather than
posts keeps every join here small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrends.functions.text import lower
from placetrends.operators.gazetteer import largest_place_per_name, place_aliases

MAPPING_COLUMNS = ["location", "std_location", "user_count", "geonameid", "population", "fips"]
QUEUE_COLUMNS = ["location", "display_string", "time_zone", "user_count"]

# Location substrings that mark phone coordinates rather than a place name.
PHONE_MARKERS = ("üt:",)


def _place_fields(gaz: DataFrame) -> DataFrame:
    return gaz.select("geonameid", "std_location", "population", "fips")


def match_city_state(counts: DataFrame, gaz_named: DataFrame) -> DataFrame:
    """Locations equal to one of a place's six name-and-state spellings; one row
    per (location, place)."""
    lookup = place_aliases(gaz_named, ["std_location", "population", "fips"])
    return counts.join(F.broadcast(lookup), counts["location"] == lookup["alias"]).select(*MAPPING_COLUMNS)


def match_city(counts: DataFrame, gaz: DataFrame) -> DataFrame:
    """Locations equal to the lower-cased name of the most populous place of that
    exact name. ``LeRoy`` and ``Leroy`` are separate names, so one location can
    match twice."""
    lookup = largest_place_per_name(gaz).select(
        lower("name").alias("_key"), "geonameid", "std_location", "population", "fips"
    )
    return counts.join(F.broadcast(lookup), counts["location"] == lookup["_key"]).select(*MAPPING_COLUMNS)


def match_crowd(counts: DataFrame, consensus: DataFrame, gaz: DataFrame) -> DataFrame:
    """Locations with a crowd consensus id that names a gazetteer place."""
    lookup = consensus.join(F.broadcast(_place_fields(gaz)), "geonameid")
    return counts.join(lookup, "location").select(*MAPPING_COLUMNS)


def merge_mappings(city_state: DataFrame, city: DataFrame, crowd: DataFrame) -> DataFrame:
    """Both exact matchers as a bag, plus crowd rows for locations neither
    resolved: exact matches win over the crowd."""
    exact = city_state.unionByName(city)
    rest = crowd.join(exact.select("location"), "location", "left_anti")
    return exact.unionByName(rest)


def exact_lookup(gaz_named: DataFrame) -> DataFrame:
    """One table of every exact key: the six name-and-state spellings of each
    place and the lower-cased name of the most populous place per name. Both
    derive from the gazetteer, whose size is fixed by the place dump, so the
    table is safe to broadcast."""
    fields = ["geonameid", "std_location", "population", "fips"]
    aliases = place_aliases(gaz_named, fields[1:]).select(F.col("alias").alias("_key"), *fields)
    names = largest_place_per_name(gaz_named.select(*[c for c in gaz_named.columns if c != "state_name"]))
    return aliases.unionByName(names.select(lower("name").alias("_key"), *fields))


def resolve_locations(counts: DataFrame, gaz_named: DataFrame, consensus: DataFrame) -> DataFrame:
    """The merged mapping with each side of the location counts joined once.

    A location has an exact row exactly when it equals an exact key, so crowd
    answers for such locations are dropped from the crowd lookup beforehand (a
    broadcast anti join against the gazetteer-sized key set); the counts then
    meet the exact lookup by broadcast and the remaining crowd lookup by an
    equi-join. Same rows as ``merge_mappings`` of the three matchers.
    """
    lookup = exact_lookup(gaz_named)
    exact = counts.join(F.broadcast(lookup), counts["location"] == F.col("_key")).select(*MAPPING_COLUMNS)
    keys = F.broadcast(lookup.select(F.col("_key").alias("location")))
    gaz = gaz_named.select("geonameid", "std_location", "population", "fips")
    crowd_only = consensus.join(keys, "location", "left_anti")
    return exact.unionByName(match_crowd(counts, crowd_only, gaz))


def drop_region_names(mapping: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Rows whose whole location is not a blocked country or state name."""
    return mapping.join(F.broadcast(blocklist.select("location")), "location", "left_anti")


def unique_location_mapping(mapping: DataFrame) -> DataFrame:
    """One row per location: the most populous match, ties to the lowest id."""
    best = F.max(F.struct(
        "population", (-F.col("geonameid")).alias("_neg_id"),
        "geonameid", "std_location", "user_count", "fips",
    ))
    return mapping.groupBy("location").agg(best.alias("_r")).select(
        "location", "_r.std_location", "_r.user_count", "_r.geonameid", "_r.population", "_r.fips"
    )


def unmatched_locations(counts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Location counts with no mapping row."""
    return counts.join(mapping.select("location"), "location", "left_anti").select("location", "user_count")


def review_queue(unmatched: DataFrame, time_zones: DataFrame, displays: DataFrame) -> DataFrame:
    """Unresolved locations with their commonest zone and spelling, most users
    first, then by location."""
    return (
        unmatched.join(time_zones, "location").join(displays, "location")
        .select(*QUEUE_COLUMNS)
        .orderBy(F.desc("user_count"), F.asc("location"))
    )


def review_batch(queue: DataFrame, k: int = 8000, markers=PHONE_MARKERS) -> DataFrame:
    """The first ``k`` queue rows whose location holds none of ``markers``."""
    keep = F.lit(True)
    for m in markers:
        keep = keep & ~F.col("location").contains(m)
    return queue.where(keep).orderBy(F.desc("user_count"), F.asc("location")).limit(k)


def county_user_counts(mapping: DataFrame) -> DataFrame:
    """Users per county over mapping rows with a county; fan-out rows each count."""
    return (
        mapping.where(F.col("fips").isNotNull())
        .groupBy("fips").agg(F.sum("user_count").cast("long").alias("user_count"))
        .orderBy(F.desc("user_count"), F.asc("fips"))
    )


def place_user_counts(mapping: DataFrame, gaz: DataFrame) -> DataFrame:
    """Users per resolved place, with its name and state."""
    names = F.broadcast(gaz.select("geonameid", "name", "state_code"))
    return (
        mapping.groupBy("geonameid").agg(F.sum("user_count").cast("long").alias("user_count"))
        .join(names, "geonameid", "left")
        .select("geonameid", "name", "state_code", "user_count")
        .orderBy(F.desc("user_count"), F.asc("geonameid"))
    )
