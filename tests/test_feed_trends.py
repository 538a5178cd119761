"""Phrase counts kept up to date from the feed. All feed lines written here are made up
for the tests."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq

from placetrends.plans.feed_trends import FeedTrends, feed_to_trends
from placetrends.plans.locations import COUNTY_USER_COUNTS_SQL
from placetrends.plans.phrases import PHRASE_COUNTS_SQL
from placetrends.sources.tables import TABLE_SCHEMAS, Tables
from tests.compare import assert_same_rows


def assert_fresh(trends: FeedTrends, base: str, folder: str) -> None:
    """The stored counts equal those that DuckDB takes from the posts that stand."""
    os.makedirs(folder)
    for name in TABLE_SCHEMAS:
        if name != "posts":
            os.symlink(f"{base}/{name}.parquet", f"{folder}/{name}.parquet")
    pq.write_table(trends.posts.posts().drop("place_bounding_box_coordinates").toArrow(), f"{folder}/posts.parquet")
    assert_same_rows(trends.phrase_counts(), PHRASE_COUNTS_SQL, folder)
    assert_same_rows(trends.county_user_counts(), COUNTY_USER_COUNTS_SQL, folder)


def test_loads_of_the_feed(spark, root, scratch):
    base = os.path.join(root, "sf0.01")
    tables = Tables(spark, base)
    files = sorted(r[0] for r in tables.raw_posts.select("file_name").distinct().collect())
    whole = feed_to_trends(spark, base)
    parts = feed_to_trends(spark, base, [files[1::2], files[::2], files[1::2]], f"{scratch}/parts")
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parts.collect())) and whole.count()
    assert_fresh(FeedTrends(spark, tables, f"{scratch}/parts"), base, f"{scratch}/tables")


def post(no, id, day, user=5, text="a snow day", location="port avenell, vd"):
    value = {"id": id, "text": text, "created_at": f"Tue Feb {day} 03:04:05 +0000 2026",
             "user": {"id": user, "location": location, "time_zone": "Hawaii"}}
    return ("posts.2026-02-10.00.jsonl", no, json.dumps(value))


def test_changes_take_back_what_posts_added(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    trends = FeedTrends(spark, Tables(spark, base), f"{scratch}/store")
    delete = lambda no, id: ("posts.2026-02-10.00.jsonl", no, json.dumps({"delete": {"status": {"id": id}}}))
    steps = [
        ([post(1, 1, 10), post(2, 2, 11, user=None)], {10: 1, 11: 1}),
        ([post(3, 1, 12)], {11: 1, 12: 1}),  # a later capture with another date
        ([delete(4, 1)], {}),  # no user with an id is left at the location
        ([post(5, 3, 13), ("posts.2026-02-10.00.jsonl", 6, "<html>")], {11: 1, 13: 1}),
        ([], {11: 1, 13: 1}),
    ]
    for k, (lines, want) in enumerate(steps):
        trends.load(spark.createDataFrame(lines, "file_name string, line_no long, value string"))
        got = {r["date"].day: r["count"] for r in trends.phrase_counts().where("phrase = 'snow day'").collect()}
        assert got == want, k
    assert [r["reason"] for r in spark.read.parquet(f"{scratch}/store/rejected").collect()] == ["unparsable"]
