"""Queries that place posts on the map through the final mapping: geocoded and
standardised posts, keyword and profile counts per county, per-capita rates,
coverage, and the colour classes of the county maps.

The mapping is checkpointed to the shared work folder before it is used, which
cuts its lineage (the whole location-count plan) and makes its size check cheap;
it is then broadcast when the check allows and joined by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.functions.colors import PALETTE as _PALETTE
from placetrends.functions.time import created_timestamp, utc_date
from placetrends.operators import geocode as geo
from placetrends.operators import maps
from placetrends.operators.posts import TEMPERATURE_KEYWORDS
from placetrends.plans.locations import (
    _MAPPING_CTES, _PRESENT, GPS_LOCATED_POSTS_SQL, US_ZONES_SQL_LIST,
)
from placetrends.plans.standardize import Standardization
from placetrends.session import materialize, run_dir, small_side
from placetrends.sources.files import write_tsv
from placetrends.sources.tables import Tables

GEOCODED_COLUMNS = ["tweet_id", "user_id", "location", "fips", "geonameid"]


def join_ready_mapping(run: Standardization) -> DataFrame:
    """The run's final mapping, checkpointed, with a broadcast hint when its
    checked size allows."""
    return small_side(materialize(run.mapping))


def geocoded(spark: SparkSession, base_dir: str, run: Standardization | None = None,
             max_broadcast_rows: int = geo.DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """All post columns of geocoded posts plus location, fips and geonameid.
    The mapping is checkpointed first; the join broadcasts it when its size
    allows and otherwise splits hot locations off."""
    run = run or Standardization(spark, base_dir)
    mapping = materialize(run.mapping, "mapping")
    return geo.geocode_posts(run.posts, mapping, run.zones, max_broadcast_rows)


def geocode_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return geocoded(spark, base_dir).select(*GEOCODED_COLUMNS)


def standardized_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised posts, written as a table partitioned by UTC post date."""
    run = Standardization(spark, base_dir)
    table = geo.standardized_posts(geocoded(spark, base_dir, run), run.gaz)
    path = f"{run_dir(spark, 'standardized_posts')}/standardized_posts"
    write_standardized_posts(table, path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def write_standardized_posts(table: DataFrame, path: str) -> None:
    dated = table.withColumn("post_date", utc_date(created_timestamp("tweet_created_at")))
    dated.hint("rebalance", "post_date").write.mode("overwrite").partitionBy("post_date").parquet(path)


def keyword_county_counts(spark: SparkSession, base_dir: str, keywords=TEMPERATURE_KEYWORDS,
                          out_dir: str | None = None) -> DataFrame:
    """Keyword posts per county; writes one sorted TSV of (fips, count) per keyword."""
    counts = materialize(geo.keyword_county_counts(geocoded(spark, base_dir), keywords))
    out_dir = out_dir or run_dir(spark, "keyword_county_counts")
    for name in keywords:
        write_tsv(counts.where(F.col("keyword") == name).select("fips", "count"),
                  f"{out_dir}/{name}_counts", order_by=[F.desc("count"), "fips"], single_file=True)
    return counts.orderBy("keyword", F.desc("count"), "fips")


def hourly_keyword_counts(spark: SparkSession, base_dir: str, keywords=TEMPERATURE_KEYWORDS) -> DataFrame:
    return geo.hourly_keyword_counts(geocoded(spark, base_dir), keywords)


def profile_keyword_counts(spark: SparkSession, base_dir: str, keywords=geo.PROFILE_KEYWORDS) -> DataFrame:
    return geo.profile_keyword_counts(geocoded(spark, base_dir), keywords)


def approx_county_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.approx_county_user_counts(geocoded(spark, base_dir))


def per_capita_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    run = Standardization(spark, base_dir)
    return geo.per_capita_counts(run.county_counts, run.gaz)


def location_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    run = Standardization(spark, base_dir)
    return geo.location_coverage(run.posts, small_side(materialize(run.mapping)))


# --- map classes ------------------------------------------------------------------

def county_map_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Colour classes of county user counts, written as a table for the renderer."""
    run = Standardization(spark, base_dir)
    regions = Tables(spark, base_dir).map_regions
    classes = maps.county_classes(run.county_counts, regions, value="user_count")
    path = f"{run_dir(spark, 'county_map_classes')}/classes"
    classes.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def keyword_map_classes(spark: SparkSession, base_dir: str, keywords=TEMPERATURE_KEYWORDS) -> DataFrame:
    counts = geo.keyword_county_counts(geocoded(spark, base_dir), keywords)
    regions = Tables(spark, base_dir).map_regions
    return maps.grouped_county_classes(counts, regions, "keyword", list(keywords))


def per_capita_map_classes(spark: SparkSession, base_dir: str, per: int = 1000) -> DataFrame:
    """Classes of county users per ``per`` residents (a whole number)."""
    run = Standardization(spark, base_dir)
    rates = geo.per_capita_counts(run.county_counts, run.gaz).where(F.col("rate").isNotNull())
    values = rates.select("fips", F.floor(F.col("rate") * per).cast("long").alias("value"))
    return maps.county_classes(values, Tables(spark, base_dir).map_regions, value="value")


def county_keyword_rates(spark: SparkSession, base_dir: str, keywords=TEMPERATURE_KEYWORDS) -> DataFrame:
    return geo.county_keyword_rates(materialize(geocoded(spark, base_dir).select("fips", "user_id", "tweet_text"), "county_posts"), keywords)


def multi_county_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return geo.multi_county_users(geocoded(spark, base_dir))


# --- reference SQL ---------------------------------------------------------------
# DuckDB statements over the input tables (views under their own names).

CREATED_TS_SQL = (
    r"try_strptime(regexp_extract(tweet_created_at, '^\S+ (\S+ \d{1,2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4})$', 1),"
    r" '%b %d %H:%M:%S %z %Y')"
)

GEOCODED_CTES = _MAPPING_CTES + f""",
geocoded AS (
  SELECT p.*, lower(p.user_location) AS location, m.fips, m.geonameid,
         {CREATED_TS_SQL} AS created_ts
  FROM posts p JOIN mapping m ON lower(p.user_location) = m.location
  WHERE {_PRESENT.format(c='p.user_location')} AND p.user_time_zone IN ({US_ZONES_SQL_LIST})),
tagged AS (
  SELECT *, 'cold' AS keyword FROM geocoded WHERE regexp_matches(lower(tweet_text), 'cold')
  UNION ALL
  SELECT *, 'warm' AS keyword FROM geocoded WHERE regexp_matches(lower(tweet_text), 'warm')),
county_counts AS (
  SELECT fips, CAST(sum(user_count) AS BIGINT) AS user_count FROM mapping WHERE fips IS NOT NULL GROUP BY fips),
county_population AS (
  SELECT fips, CAST(sum(population) AS BIGINT) AS population FROM gaz WHERE fips IS NOT NULL GROUP BY fips),
per_capita AS (
  SELECT c.fips, c.user_count, p.population,
         CASE WHEN p.population > 0 THEN c.user_count / p.population END AS rate
  FROM county_counts c LEFT JOIN county_population p ON c.fips = p.fips)
"""

GEOCODE_POSTS_SQL = GEOCODED_CTES + "SELECT tweet_id, user_id, location, fips, geonameid FROM geocoded"


def _t(c: str) -> str:
    return f"CASE WHEN {_PRESENT.format(c='g.' + c)} THEN g.{c} END AS {c}"


STANDARDIZED_POSTS_SQL = GEOCODED_CTES + f"""
SELECT {_t('user_screen_name')}, g.tweet_id, {_t('tweet_created_at')}, z.name AS city, z.state_code AS state,
       g.fips, z.latitude, z.longitude, {_t('tweet_text')}, g.user_id, {_t('user_name')},
       {_t('user_description')}, {_t('user_profile_image_url')}, {_t('user_url')},
       g.user_followers_count, g.user_friends_count, g.user_statuses_count
FROM geocoded g JOIN gaz z ON g.geonameid = z.geonameid
"""

KEYWORD_COUNTY_COUNTS_SQL = GEOCODED_CTES + """
SELECT keyword, fips, count(*) AS count FROM tagged WHERE fips IS NOT NULL
GROUP BY keyword, fips ORDER BY keyword, count DESC, fips
"""

HOURLY_KEYWORD_COUNTS_SQL = GEOCODED_CTES + """
SELECT keyword, fips, CAST(created_ts AS DATE) AS date, CAST(hour(created_ts) AS INTEGER) AS hour, count(*) AS count
FROM tagged WHERE fips IS NOT NULL AND created_ts IS NOT NULL GROUP BY ALL
"""

PROFILE_KEYWORD_COUNTS_SQL = GEOCODED_CTES + f"""
SELECT keyword, fips, count(DISTINCT user_id) AS users FROM (
  SELECT fips, user_id, unnest(['conservative', 'liberal']) AS keyword, user_description FROM geocoded
  WHERE fips IS NOT NULL AND user_id IS NOT NULL AND {_PRESENT.format(c='user_description')})
WHERE contains(lower(user_description), keyword) GROUP BY keyword, fips
"""

PER_CAPITA_COUNTS_SQL = GEOCODED_CTES + "SELECT fips, user_count, population, rate FROM per_capita"

_PALETTE_SQL = "[" + ", ".join(f"'{c}'" for c in _PALETTE) + "]"


def classes_sql(counts: str, value: str, group: str | None = None) -> str:
    """Map classes over ``counts`` (a relation with fips, ``value`` and an
    optional group column), every region of the map per group."""
    g = f"{group}, " if group else ""
    groups = f"(SELECT DISTINCT {group} FROM ({counts}))" if group else "(SELECT 1 AS _one)"
    return f"""
, summed AS (SELECT {g}fips, CAST(sum({value}) AS BIGINT) AS c FROM ({counts}) GROUP BY ALL),
scale AS (SELECT {g}min(c) AS lo, max(c) AS hi FROM summed GROUP BY ALL),
base AS (SELECT r.fips, r.name{', k.' + group if group else ''} FROM map_regions r CROSS JOIN {groups} k),
filled AS (
  SELECT b.*, coalesce(s.c, 0) AS count, sc.lo, sc.hi FROM base b
  LEFT JOIN summed s ON b.fips = s.fips{f' AND b.{group} = s.{group}' if group else ''}
  {'JOIN scale sc ON b.' + group + ' = sc.' + group if group else 'CROSS JOIN scale sc'})
SELECT {g}fips, name || ' (' || CAST(count AS VARCHAR) || ')' AS label, count,
       CAST(CASE WHEN lo IS NULL OR hi = lo THEN 0
            ELSE least(floor(7 * ln(count + 1) / (ln(hi + 1) - ln(lo + 1)) + 1e-9), 7) END AS INTEGER) AS color_class,
       list_extract({_PALETTE_SQL}, 1 + CAST(CASE WHEN lo IS NULL OR hi = lo THEN 0
            ELSE least(floor(7 * ln(count + 1) / (ln(hi + 1) - ln(lo + 1)) + 1e-9), 7) END AS INTEGER)) AS color
FROM filled
"""


COUNTY_MAP_CLASSES_SQL = GEOCODED_CTES + classes_sql("SELECT fips, user_count FROM county_counts", "user_count")
KEYWORD_MAP_CLASSES_SQL = GEOCODED_CTES + classes_sql(
    "SELECT keyword, fips, count(*) AS n FROM tagged WHERE fips IS NOT NULL GROUP BY keyword, fips", "n", "keyword")
PER_CAPITA_MAP_CLASSES_SQL = GEOCODED_CTES + classes_sql(
    "SELECT fips, CAST(floor(1000 * rate) AS BIGINT) AS v FROM per_capita WHERE rate IS NOT NULL", "v")

LOCATION_COVERAGE_SQL = GEOCODED_CTES + f"""
, gps AS (SELECT DISTINCT tweet_id FROM ({GPS_LOCATED_POSTS_SQL})),
classed AS (
  SELECT CASE
    WHEN regexp_full_match(coalesce(user_location, ''), '(?is)\\s*(ÜT|iPhone): *([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)), *([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+))\\s*')
         AND TRY_CAST(regexp_extract(user_location, '(?i)^\\s*(ÜT|iPhone): *([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)), *([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+))\\s*$', 2) AS DOUBLE) BETWEEN -90 AND 90
         AND TRY_CAST(regexp_extract(user_location, '(?i)^\\s*(ÜT|iPhone): *([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)), *([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+))\\s*$', 3) AS DOUBLE) BETWEEN -180 AND 180
      THEN 'coordinates'
    WHEN {_PRESENT.format(c='place_bounding_box_coordinates')} THEN 'bounding_box'
    WHEN NOT {_PRESENT.format(c='user_location')} OR user_location IS NULL THEN 'missing'
    WHEN lower(user_location) IN (SELECT location FROM mapping) THEN 'resolved'
    ELSE 'unresolved' END AS class
  FROM posts),
names AS (SELECT unnest(['coordinates', 'bounding_box', 'missing', 'resolved', 'unresolved']) AS class),
totals AS (SELECT class, count(*) AS posts FROM classed GROUP BY class)
SELECT n.class, coalesce(t.posts, 0) AS posts,
       coalesce(coalesce(t.posts, 0) / (SELECT CAST(count(*) AS DOUBLE) FROM posts), 0.0) AS share
FROM names n LEFT JOIN totals t ON n.class = t.class
"""

COUNTY_KEYWORD_RATES_SQL = GEOCODED_CTES + """
, kc AS (SELECT keyword, fips, count(*) AS count FROM tagged WHERE fips IS NOT NULL GROUP BY keyword, fips),
cu AS (SELECT fips, count(DISTINCT user_id) AS users FROM geocoded
       WHERE fips IS NOT NULL AND user_id IS NOT NULL GROUP BY fips)
SELECT kc.keyword, kc.fips, kc.count, cu.users, 1000.0 * kc.count / cu.users AS rate_per_thousand
FROM kc JOIN cu ON kc.fips = cu.fips
"""

MULTI_COUNTY_USERS_SQL = GEOCODED_CTES + """
SELECT user_id, count(DISTINCT fips) AS counties, count(*) AS posts FROM geocoded
WHERE fips IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT fips) > 1
"""
