"""A text classifier for posts, trained on weak labels from county profiles.

Each county is labelled with the profile keyword (e.g. ``conservative`` or
``liberal``) whose user rate there is larger; its posts inherit the label. A
multinomial naive Bayes model over hashed token counts then labels every
geocoded post. Feature hashing needs no vocabulary pass, and naive Bayes trains
in one distributed aggregation, so both scale with the posts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrends.functions.text import text_or_null
from placetrends.functions.tokens import TOKEN_PATTERN
from placetrends.operators.geocode import PROFILE_KEYWORDS, profile_keyword_counts


def county_weak_labels(geocoded: DataFrame, keywords=PROFILE_KEYWORDS) -> DataFrame:
    """(fips, label): the keyword with the larger share of the county's users;
    counties where no keyword leads are left unlabelled."""
    users = geocoded.where(F.col("fips").isNotNull() & F.col("user_id").isNotNull()).groupBy("fips").agg(
        F.countDistinct("user_id").alias("_users")
    )
    kw = profile_keyword_counts(geocoded, keywords)
    rates = kw.groupBy("fips").agg(*[
        F.sum(F.when(F.col("keyword") == k, F.col("users")).otherwise(0)).alias(f"_k{i}")
        for i, k in enumerate(keywords)
    ]).join(users, "fips")
    r = [F.col(f"_k{i}") / F.col("_users") for i in range(len(keywords))]
    top = F.greatest(*r) if len(r) > 1 else r[0]
    leaders = F.array_compact(F.array(*[F.when(x == top, F.lit(k)) for x, k in zip(r, keywords)]))
    return rates.where(top > 0).select("fips", leaders.alias("_l")).where(F.size("_l") == 1).select(
        "fips", F.col("_l")[0].alias("label")
    )


def text_classifier(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    """Tokens (the post tokenizer's pattern) -> hashed counts -> naive Bayes,
    predicting ``label_index``."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=smoothing, modelType="multinomial"),
    ])


def labelled_posts(geocoded: DataFrame, labels: DataFrame) -> DataFrame:
    """Geocoded posts with their text and their county's weak label (null when
    the county has none or is unknown). Labels are one row per county, bounded
    by the county map, so they are broadcast."""
    return geocoded.select(
        "tweet_id", "fips", F.coalesce(text_or_null("tweet_text"), F.lit("")).alias("text")
    ).join(F.broadcast(labels), "fips", "left")


def fit_classifier(train: DataFrame, **kw) -> tuple[list[str], PipelineModel]:
    """Fit on the rows that have a label; returns the label names (by index)
    and the fitted pipeline."""
    labelled = train.where(F.col("label").isNotNull())
    indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(labelled)
    return list(indexer.labels), text_classifier(**kw).fit(indexer.transform(labelled))


def apply_classifier(labels: list[str], model: PipelineModel, posts: DataFrame) -> DataFrame:
    """(tweet_id, fips, label, predicted, probability) for every post."""
    scored = model.transform(posts)
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    return named.select(
        "tweet_id", "fips", "label", "predicted",
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def classify_posts(geocoded: DataFrame, keywords=PROFILE_KEYWORDS) -> DataFrame:
    """Train on every weakly labelled post and label every geocoded post."""
    posts = labelled_posts(geocoded, county_weak_labels(geocoded, keywords))
    labels, model = fit_classifier(posts)
    return apply_classifier(labels, model, posts)
