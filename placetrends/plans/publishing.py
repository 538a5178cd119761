"""Products published for the map application from one stored location mapping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.operators import geocode, maps, trends
from placetrends.operators.posts import TEMPERATURE_KEYWORDS
from placetrends.plans.geocoding import GEOCODED_CTES, PROFILE_KEYWORD_COUNTS_SQL, classes_sql
from placetrends.plans.phrases import PHRASE_COUNTS, PhraseRun
from placetrends.plans.standardize import Standardization
from placetrends.session import DEFAULT_BROADCAST_ROWS, materialize, run_dir
from placetrends.sources.files import read_stored

COLUMNS = {"label": "string", "date": "date", "hour": "int", "fips": "string", "count": "bigint", "color_class": "int"}
LABELS = ("phrase", "keyword")


def _product(name: str, rows: DataFrame) -> DataFrame:
    """``rows`` in the published layout; columns that the product lacks are null."""
    named = {"label" if c in LABELS else c: F.col(c) for c in rows.columns}
    return rows.select(F.lit(name).alias("product"), *[named.get(c, F.lit(None)).cast(t).alias(c) for c, t in COLUMNS.items()])


def publish_trends(spark: SparkSession, base_dir: str, mapping_path: str | None = None,
                   counts_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Stores the location mapping and the phrase fact table under ``out_dir``, answers
    every product from them and writes all as ``out_dir/trends``, which it returns.
    ``mapping_path`` and ``counts_path`` name the tables that an earlier run stored;
    they are then read instead of built."""
    out = out_dir or run_dir(spark, "publish_trends")
    phrases = PhraseRun(spark, base_dir)
    if not mapping_path:
        mapping_path = f"{out}/mapping"
        phrases.run.mapping.write.mode("overwrite").parquet(mapping_path)
    mapping = spark.read.parquet(mapping_path)
    if not counts_path:
        counts_path = f"{out}/phrase_counts"
        phrases.counts(mapping).write.mode("overwrite").parquet(counts_path)
    counts = read_stored(spark, counts_path, PHRASE_COUNTS)
    products = {
        "top_phrases": trends.top_phrases(counts),
        "phrase_daily_series": trends.phrase_daily_series(counts),
        "sleep_cycle_profile": trends.sleep_cycle_profile(counts),
        "phrase_county_totals": trends.phrase_county_totals(counts),
        "trend_frames": trends.trend_frames(counts),
        "keyword_county_counts": geocode.keyword_county_counts(
            geocode.geocode_posts(phrases.run.posts, mapping, phrases.run.zones, DEFAULT_BROADCAST_ROWS)),
    }
    table = reduce(DataFrame.unionByName, [_product(name, rows) for name, rows in products.items()])
    table.write.mode("overwrite").parquet(f"{out}/trends")
    return spark.read.schema(table.schema).parquet(f"{out}/trends")


def publish_keyword_maps(spark: SparkSession, base_dir: str, mapping_path: str | None = None, out_dir: str | None = None,
                         keywords=TEMPERATURE_KEYWORDS, profile_keywords=geocode.PROFILE_KEYWORDS) -> DataFrame:
    """County maps of posts and of profiles by keyword, each on its own colour scale.

    Posts get their county from the location mapping that ``mapping_path`` names, as an
    earlier standardisation stored it, so new keywords or posts need no new one.
    Without it the mapping is built and stored as ``out_dir/mapping``. Writes the maps
    as ``out_dir/keyword_maps`` and returns them: a row for each source, keyword and
    county of the base map."""
    out = out_dir or run_dir(spark, "publish_keyword_maps")
    run = Standardization(spark, base_dir)
    mapping = spark.read.parquet(mapping_path) if mapping_path else run.publish_mapping(f"{out}/mapping")
    posts = geocode.geocode_posts(run.posts, mapping, run.zones, DEFAULT_BROADCAST_ROWS)
    named = lambda source, value, rows: rows.select(
        F.concat(F.lit(f"{source}/"), "keyword").alias("map"), "fips", F.col(value).alias("count"))
    counts = named("posts", "count", geocode.keyword_county_counts(posts, keywords)).unionByName(
        named("profiles", "users", geocode.profile_keyword_counts(posts, profile_keywords)))
    names = [f"posts/{name}" for name in keywords] + [f"profiles/{name}" for name in profile_keywords]
    table = maps.grouped_county_classes(materialize(counts, "keyword_counts"), run.tables.map_regions, "map", names).select(
        F.substring_index("map", "/", 1).alias("source"), F.regexp_replace("map", "^[a-z]+/", "").alias("keyword"), *maps.MAP_COLUMNS)
    table.write.mode("overwrite").parquet(f"{out}/keyword_maps")
    return spark.read.schema(table.schema).parquet(f"{out}/keyword_maps")


PUBLISH_KEYWORD_MAPS_SQL = "SELECT split_part(map, '/', 1) AS source, split_part(map, '/', 2) AS keyword, * EXCLUDE (map) FROM (" + GEOCODED_CTES + (
    classes_sql(f"""
SELECT 'posts/' || keyword AS map, fips, count(*) AS n FROM tagged WHERE fips IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'profiles/' || keyword AS map, fips, users AS n FROM ({PROFILE_KEYWORD_COUNTS_SQL})""", "n", "map") + ")")
