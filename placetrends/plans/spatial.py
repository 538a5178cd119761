"""Phone-coordinate locations resolved by distance or by containing shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetrends.operators import spatial
from placetrends.operators.posts import gps_located_posts
from placetrends.plans.standardize import Standardization
from placetrends.sources.tables import Tables


def nearest_place(spark: SparkSession, base_dir: str, max_km: float = 25.0) -> DataFrame:
    run = Standardization(spark, base_dir)
    gps = gps_located_posts(run.posts).select("tweet_id", "latitude", "longitude")
    return spatial.nearest_place(gps, run.gaz, max_km).select(
        "tweet_id", "latitude", "longitude", "geonameid", "fips", "distance_km"
    )


def assign_regions(spark: SparkSession, base_dir: str, cell_deg: float = 1.0) -> DataFrame:
    t = Tables(spark, base_dir)
    gps = gps_located_posts(t.posts).select("tweet_id", "latitude", "longitude")
    return spatial.assign_regions(gps, t.map_regions, cell_deg).select("tweet_id", "latitude", "longitude", "fips")
