"""Studies of where users are and whom they talk to, from geocoded posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.functions.geo import EARTH_RADIUS_KM
from placetrends.operators import geotags, mentions, user_states
from placetrends.operators.posts import us_zone_posts
from placetrends.plans.geocoding import GEOCODED_CTES, geocoded
from placetrends.plans.standardize import Standardization
from placetrends.session import materialize, run_dir


def mapping_accuracy(spark: SparkSession, base_dir: str, near_km: int = 25, out_dir: str | None = None) -> DataFrame:
    """How far the location mapping's places lie from geotagged ones, per way of
    matching. Writes the doubtful locations as ``out_dir/doubtful_locations``."""
    run = Standardization(spark, base_dir, checkpoint=True)
    places = materialize(geotags.mapping_methods(run.mapping, run.city_state, run.city, run.gaz), "mapping_methods")
    distances = materialize(geotags.distances_from_geotags(run.posts, places, run.zones), "geotag_distances")
    doubtful = geotags.doubtful_locations(distances, near_km)
    doubtful.write.mode("overwrite").parquet(f"{out_dir or run_dir(spark, 'mapping_accuracy')}/doubtful_locations")
    return geotags.mapping_accuracy(distances, near_km)


def county_mention_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions between the counties of their author and of the mentioned account."""
    run = Standardization(spark, base_dir)
    counties = materialize(mentions.account_counties(geocoded(spark, base_dir, run)), "account_counties")
    return mentions.county_mention_flows(run.posts, counties)


def infer_user_states(spark: SparkSession, base_dir: str, held_out_of: int = 5, out_dir: str | None = None) -> DataFrame:
    """States for users without a resolved location, and for held-out users that have
    one: those whose id is divisible by ``held_out_of``. Writes the share of held-out
    users that were placed right, beside that of always naming the commonest state, as
    ``out_dir/accuracy``."""
    run = Standardization(spark, base_dir)
    places = geocoded(spark, base_dir, run).select("user_id", F.substring("fips", 1, 2).alias("state"))
    known = materialize(mentions.commonest(places, "user_id", "state"), "known_states")
    posts = us_zone_posts(run.posts, run.zones).where(F.col("user_id").isNotNull())
    held_out = F.col("user_id") % held_out_of == 0
    asked = posts.select("user_id").distinct().join(known, "user_id", "left").where(F.col("state").isNull() | held_out)
    asked = materialize(asked, "asked_users")
    inferred = user_states.infer_states(user_states.user_traits(posts), known.where(~held_out), asked)
    out = out_dir or run_dir(spark, "infer_user_states")
    inferred.join(asked, "user_id").select("user_id", "state_fips", F.col("state").alias("actual")).write.mode("overwrite").parquet(f"{out}/states")
    states = spark.read.parquet(f"{out}/states")
    states.where(F.col("actual").isNotNull()).groupBy("actual").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("state_fips") == F.col("actual")).alias("right")
    ).agg(F.sum("users").alias("held_out_users"), (F.sum("right") / F.sum("users")).alias("accuracy"),
          (F.max("users") / F.sum("users")).alias("commonest_state_share")).write.mode("overwrite").parquet(f"{out}/accuracy")
    return states


# --- reference SQL ---------------------------------------------------------------
# DuckDB statements over the input tables (views under their own names).

MAPPING_ACCURACY_SQL = GEOCODED_CTES + f"""
, points AS (
  SELECT location, user_id, geonameid, flatten(TRY_CAST(TRY_CAST(place_bounding_box_coordinates AS JSON) AS DOUBLE[][][])) AS p
  FROM geocoded),
centres AS (
  SELECT *, (list_min([x[1] for x in p]) + list_max([x[1] for x in p])) / 2 AS lon,
            (list_min([x[2] for x in p]) + list_max([x[2] for x in p])) / 2 AS lat FROM points WHERE len(p) > 0),
d AS (
  SELECT CASE WHEN c.location IN (SELECT location FROM city_state) THEN 'city_state'
              WHEN c.location IN (SELECT location FROM city) THEN 'city' ELSE 'crowd' END AS method, user_id,
         CAST(round(2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(pow(sin(radians(g.latitude - lat) / 2), 2)
              + cos(radians(lat)) * cos(radians(g.latitude)) * pow(sin(radians(g.longitude - lon) / 2), 2))))) AS BIGINT) AS km
  FROM centres c JOIN gaz g ON c.geonameid = g.geonameid)
SELECT method, count(*) AS posts, count(DISTINCT user_id) AS users, count(*) FILTER (km <= 25) AS near,
       count(*) FILTER (km <= 25) / count(*) AS share, quantile_disc(km, 0.5) AS median_km
FROM d GROUP BY method
"""

COUNTY_MENTION_FLOWS_SQL = GEOCODED_CTES + """
, ranked AS (
  SELECT lower(user_screen_name) AS account, fips, row_number() OVER (PARTITION BY lower(user_screen_name) ORDER BY count(*) DESC, fips) AS rn
  FROM geocoded WHERE fips IS NOT NULL AND user_screen_name NOT IN ('', 'NULL') GROUP BY 1, 2),
home AS (SELECT account, fips FROM ranked WHERE rn = 1),
links AS (
  SELECT DISTINCT tweet_id, lower(user_screen_name) AS author,
         unnest(regexp_extract_all(lower(tweet_text), '(^|[^a-z0-9_])@([a-z0-9_]+)', 2)) AS mentioned
  FROM posts WHERE user_screen_name NOT IN ('', 'NULL')),
placed AS (
  SELECT a.fips AS from_fips, b.fips AS to_fips, author, mentioned
  FROM links JOIN home a ON author = a.account JOIN home b ON mentioned = b.account WHERE author <> mentioned),
flows AS (SELECT from_fips, to_fips, count(*) AS links, count(DISTINCT (author, mentioned)) AS pairs FROM placed GROUP BY ALL)
SELECT *, links * (SELECT count(*) FROM placed) / CAST(sum(links) OVER (PARTITION BY from_fips) * sum(links) OVER (PARTITION BY to_fips) AS DOUBLE)
FROM flows
"""
