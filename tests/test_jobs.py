"""Incremental jobs against full recomputation, and the models' fits."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from placetrends.operators import classify, trends
from placetrends.plans import crowd_updates, phrases
from placetrends.plans.geocoding import geocoded
from placetrends.plans.standardize import Standardization
from tests.compare import _key, _norm


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def test_upsert_any_order_equals_full_mapping(spark, root):
    base = os.path.join(root, "sf0.01")
    full = _rows(Standardization(spark, base).mapping)
    for order in ([2, 0, 1], [1, 1, 0, 2, 0]):
        got = crowd_updates.upsert_crowd_mapping(spark, base, n_batches=3, order=order)
        assert _rows(got) == full


def test_refresh_any_order_equals_fact_table(spark, root):
    base = os.path.join(root, "sf0.01")
    dates = phrases.post_dates(spark, base)
    batches = [[d] for d in reversed(dates)] + [dates[:3], [dates[0]]]
    got = phrases.refresh_phrase_counts(spark, base, batches=batches)
    assert _rows(got) == _rows(phrases.PhraseRun(spark, base).counts())


def test_classifier_beats_majority_on_held_out_posts(spark, root):
    base = os.path.join(root, "sf0.1")
    geo = geocoded(spark, base).select("tweet_id", "user_id", "fips", "tweet_text", "user_description")
    posts = classify.labelled_posts(geo, classify.county_weak_labels(geo)).where(F.col("label").isNotNull())
    train, test = posts.randomSplit([0.8, 0.2], seed=7)
    labels, model = classify.fit_classifier(train)
    scored = classify.apply_classifier(labels, model, test)
    acc = scored.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).collect()[0][0]
    majority = test.groupBy("label").count().agg(F.max("count")).collect()[0][0] / test.count()
    assert acc > majority


def test_nowcast_fit_is_least_squares(spark, root):
    base = os.path.join(root, "sf0.01")
    fact = phrases.phrase_fact(spark, base)
    ind = spark.read.parquet(os.path.join(base, "county_indicators.parquet"))
    preds, model = trends.nowcast_indicator(fact, ind, k=5)
    m = model.collect()[0]
    assert len(m["phrases"]) == 5
    train = preds.select("fips", "x").join(trends.indicator_values(ind, "2026-01-01"), "fips").collect()
    x = np.array([r["x"] for r in train])
    y = np.array([r["y"] for r in train])
    b, a = np.polyfit(x, y, 1)
    assert abs(m["a"] - a) < 1e-6 and abs(m["b"] - b) < 1e-6
    for r in preds.limit(20).collect():
        assert abs(r["predicted"] - (m["a"] + m["b"] * r["x"])) < 1e-9


def test_crowd_store_goes_on_where_an_earlier_session_stopped(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    run = Standardization(spark, base)
    batches = crowd_updates.vote_batches(run.tables.votes, 2)
    crowd_updates.CrowdMappingStore(run, scratch).apply_batch("none", run.tables.votes.limit(0))
    for number, votes in enumerate(batches):
        crowd_updates.CrowdMappingStore(Standardization(spark, base), scratch).apply_batch(number, votes)
    assert _rows(crowd_updates.CrowdMappingStore(run, scratch).mapping()) == _rows(run.mapping)


def test_a_batch_sent_again_with_other_votes_replaces_the_first(spark, root, scratch):
    run = Standardization(spark, os.path.join(root, "sf0.001"))
    first, second = crowd_updates.vote_batches(run.tables.votes, 2)
    store, only_second = (crowd_updates.CrowdMappingStore(run, f"{scratch}/{name}") for name in ("both", "second"))
    for votes in (first, second):
        store.apply_batch("a", votes)
    only_second.apply_batch("a", second)
    assert _rows(store.mapping()) == _rows(only_second.mapping())
    assert _rows(store.consensus) == _rows(only_second.consensus)
