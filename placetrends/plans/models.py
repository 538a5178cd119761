"""Model jobs over geocoded posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetrends.operators import classify
from placetrends.plans.geocoding import geocoded
from placetrends.session import materialize


def classify_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weak county labels from profile keywords, a naive Bayes text model
    trained on them, and a predicted label for every geocoded post."""
    posts = materialize(geocoded(spark, base_dir).select(
        "tweet_id", "user_id", "fips", "tweet_text", "user_description"
    ), "geocoded_posts")
    return classify.classify_posts(posts)
