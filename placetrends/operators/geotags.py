"""The location mapping held against posts whose phone reported a place.

Few posts carry such a place, but those that do show how far the mapping's answer
lies from where their authors were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetrends.functions.geo import haversine_km
from placetrends.operators.posts import US_TIME_ZONES, located_posts, us_zone_posts
from placetrends.session import DEFAULT_BROADCAST_ROWS, skew_safe_join

METHODS = ("city_state", "city", "crowd")


def box_points(box: str | Column) -> Column:
    """The [longitude, latitude] points of a bounding box, the text of a JSON list of
    lists of points; null when the text is anything else or has no point."""
    points = F.flatten(F.from_json(box, "array<array<array<double>>>"))
    whole = F.forall(points, lambda p: (F.size(p) == 2) & p[0].isNotNull() & p[1].isNotNull())
    return F.when((F.size(points) > 0) & whole, points)


def box_centre(points: Column) -> tuple[Column, Column]:
    """Latitude and longitude midway between the outermost points."""
    middle = lambda i: (F.array_min(F.transform(points, lambda p: p[i])) + F.array_max(F.transform(points, lambda p: p[i]))) / 2
    return middle(1), middle(0)


def mapping_methods(mapping: DataFrame, city_state: DataFrame, city: DataFrame, gaz: DataFrame) -> DataFrame:
    """Each mapping row with the way its location was matched and its place's
    coordinates."""
    flag = lambda rows, name: rows.select("location").distinct().withColumn(name, F.lit(True))
    method = F.when(F.col("_city_state"), METHODS[0]).when(F.col("_city"), METHODS[1]).otherwise(METHODS[2])
    return (
        mapping.join(flag(city_state, "_city_state"), "location", "left").join(flag(city, "_city"), "location", "left")
        .join(F.broadcast(gaz.select("geonameid", "latitude", "longitude")), "geonameid")
        .select("location", method.alias("method"), "latitude", "longitude")
    )


def distances_from_geotags(posts: DataFrame, places: DataFrame, zones=US_TIME_ZONES,
                           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Posts per method, location, user and whole km between the post's geotagged place
    and the mapped one. ``places`` comes from ``mapping_methods``."""
    tagged = located_posts(us_zone_posts(posts, zones)).select(
        "location", "user_id", box_points("place_bounding_box_coordinates").alias("_points")).where(F.col("_points").isNotNull())
    latitude, longitude = box_centre(F.col("_points"))
    km = F.round(haversine_km(latitude, longitude, "latitude", "longitude")).cast("long")
    return skew_safe_join(tagged, places, "location", max_broadcast_rows).groupBy(
        "method", "location", "user_id", km.alias("km")).agg(F.count(F.lit(1)).alias("posts"))


def mapping_accuracy(distances: DataFrame, near_km: int = 25) -> DataFrame:
    """Per method: posts, users, posts at most ``near_km`` away, their share, and the
    median distance. Distances are whole km, so the median comes from a short table of
    counts per distance instead of a sort of the posts."""
    by_km = distances.groupBy("method", "km").agg(F.sum("posts").alias("posts"))
    up_to = Window.partitionBy("method").orderBy(F.asc_nulls_last("km"))
    reached = by_km.withColumn("_up_to", F.sum("posts").over(up_to)).withColumn("_all", F.sum("posts").over(Window.partitionBy("method")))
    near = F.coalesce(F.sum(F.when(F.col("km") <= near_km, F.col("posts"))), F.lit(0))
    users = distances.where(F.col("user_id").isNotNull()).select("method", "user_id").distinct().groupBy("method").agg(
        F.count(F.lit(1)).alias("users"))
    return reached.groupBy("method").agg(
        F.sum("posts").alias("posts"), near.alias("near"),
        F.min(F.when(2 * F.col("_up_to") >= F.col("_all"), F.col("km"))).alias("median_km"),
    ).join(users, "method", "left").select(
        "method", "posts", F.coalesce("users", F.lit(0)).alias("users"), "near", (F.col("near") / F.col("posts")).alias("share"), "median_km")


def doubtful_locations(distances: DataFrame, near_km: int = 25) -> DataFrame:
    """Locations most of whose geotagged posts lie further than ``near_km`` away."""
    near = F.sum(F.when(F.col("km") <= near_km, F.col("posts")).otherwise(0))
    return distances.groupBy("location", "method").agg(F.sum("posts").alias("posts"), near.alias("near")).where(2 * F.col("near") < F.col("posts"))
