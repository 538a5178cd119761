"""Declared schemas: the JSON feed, the 21-column post table and its TSV form."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType,
)

BOUNDING_BOX = ArrayType(ArrayType(ArrayType(DoubleType())))

FEED_USER = StructType([
    StructField("id", LongType()),
    StructField("screen_name", StringType()),
    StructField("name", StringType()),
    StructField("description", StringType()),
    StructField("profile_image_url", StringType()),
    StructField("url", StringType()),
    StructField("followers_count", IntegerType()),
    StructField("friends_count", IntegerType()),
    StructField("statuses_count", IntegerType()),
    StructField("geo_enabled", BooleanType()),
    StructField("location", StringType()),
    StructField("lang", StringType()),
    StructField("time_zone", StringType()),
])

FEED_PLACE = StructType([
    StructField("id", StringType()),
    StructField("name", StringType()),
    StructField("full_name", StringType()),
    StructField("place_type", StringType()),
    StructField("country_code", StringType()),
    StructField("bounding_box", StructType([StructField("coordinates", BOUNDING_BOX)])),
])

# One post object of the captured feed; other keys are ignored.
FEED_POST = StructType([
    StructField("created_at", StringType()),
    StructField("id", StringType()),  # as written, since an id that is no number is an id too
    StructField("text", StringType()),
    StructField("user", FEED_USER),
    StructField("place", FEED_PLACE),
])

# The flattened post table, in its column order.
POST_TABLE = StructType([
    StructField("tweet_id", LongType()),
    StructField("user_screen_name", StringType()),
    StructField("tweet_created_at", StringType()),
    StructField("tweet_text", StringType()),
    StructField("user_id", LongType()),
    StructField("user_name", StringType()),
    StructField("user_description", StringType()),
    StructField("user_profile_image_url", StringType()),
    StructField("user_url", StringType()),
    StructField("user_followers_count", IntegerType()),
    StructField("user_friends_count", IntegerType()),
    StructField("user_statuses_count", IntegerType()),
    StructField("user_location", StringType()),
    StructField("user_lang", StringType()),
    StructField("user_time_zone", StringType()),
    StructField("place_id", StringType()),
    StructField("place_name", StringType()),
    StructField("place_full_name", StringType()),
    StructField("place_type", StringType()),
    StructField("place_country_code", StringType()),
    StructField("place_bounding_box_coordinates", BOUNDING_BOX),
])

POST_COLUMNS = [f.name for f in POST_TABLE.fields]

# Headerless TSV exchange form of the post table: the same columns, with the
# screen name first as the original tab-separated exports had it.
POST_TSV = StructType(
    [POST_TABLE["user_screen_name"], POST_TABLE["tweet_id"]]
    + [f for f in POST_TABLE.fields if f.name not in ("user_screen_name", "tweet_id",
                                                      "place_bounding_box_coordinates")]
    + [StructField("place_bounding_box_coordinates", StringType())]
)
