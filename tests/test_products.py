"""Published products, suggested places and the table of current posts. All feed
lines, places and locations written here are made up for the tests."""

from __future__ import annotations

import json
import os
import re

from placetrends.operators.place_suggestions import suggest_places
from placetrends.plans import geocoding, locations, phrases, publishing
from placetrends.plans.current_posts import CurrentPosts, current_posts
from placetrends.plans.publishing import publish_trends
from placetrends.plans.standardize import Standardization
from placetrends.sources.tables import Tables
from tests.compare import assert_same_rows


def rows(df, *columns):
    return sorted(map(repr, df.select(*columns).collect() if columns else df.collect()))


def test_published_rows_equal_those_of_each_product(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    table = publish_trends(spark, base, out_dir=f"{scratch}/first")
    again = publish_trends(spark, base, f"{scratch}/first/mapping", f"{scratch}/first/phrase_counts", f"{scratch}/second")
    assert rows(table) == rows(again)
    part = lambda name, *columns: rows(table.where(table["product"] == name), *columns)
    frames = phrases.trend_frames(spark, base).withColumnRenamed("phrase", "label")
    assert part("trend_frames", *frames.columns) == rows(frames)
    keywords = geocoding.keyword_county_counts(spark, base).withColumnRenamed("keyword", "label")
    assert part("keyword_county_counts", *keywords.columns) == rows(keywords)
    assert part("top_phrases", "count") == rows(phrases.top_phrases(spark, base, stored=f"{scratch}/first/phrase_counts"), "count")


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def test_suggested_places_equal_a_search_of_every_spelling(spark, root):
    base = os.path.join(root, "sf0.001")
    run = Standardization(spark, base, checkpoint=True)
    blocked = {r[0] for r in run.blocklist.collect()}
    spellings = []
    for p in run.gaz_named.collect():
        name = words(p["name"])
        for state in ([], words(p["state_code"]), words(p["state_name"])):
            if name:
                spellings.append(((bool(state), len(name + state), p["population"], -p["geonameid"]), f" {' '.join(name + state)} "))
    want = set()
    for location, users in run.unmatched.collect():
        text = f" {' '.join(words(location))} "
        found = [order for order, spelling in spellings if spelling in text]
        if found and location not in blocked:
            want.add((location, users, -max(found)[3], max(found)[0]))
    got = [tuple(r) for r in locations.suggest_places(spark, base).select("location", "user_count", "geonameid", "with_state").collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_suggestions_from_nothing(spark, root):
    run = Standardization(spark, os.path.join(root, "sf0.001"))
    some = spark.createDataFrame([("?!", 1), ("", 2), ("port avenell", 3)], "location string, user_count long")
    assert [r["location"] for r in suggest_places(some, run.gaz_named).collect()] == ["port avenell"]
    assert suggest_places(some, run.gaz_named.limit(0)).count() == 0


def line(file, no, **value):
    return (f"posts.2026-02-{file}.00.jsonl", no, json.dumps(value))


LINES = [
    line(10, 1, id=1, text="old", user={"id": 5}), line(11, 1, id=1, text=None), line(10, 2, id=2, text="two"),
    line(10, 9, delete={"status": {"id": 2}}), line(10, 1, delete={"status": {"id": 3}}), line(12, 1, id=3, text="later"),
    line(10, 4, delete={"status": {"id": "4"}}), line(10, 5, id=4, text="stays"), line(10, 10, id=4, text="last"),
    ("posts.2026-02-10.00.jsonl", 11, '{"delete":{"status":{"id":1}}} x'), line(10, 12, delete={"status": {"id": 99}}),
]


def test_loads_in_any_order_give_the_same_posts(spark, scratch):
    for k, loads in enumerate([[LINES], [LINES[6:], LINES[:6], LINES[6:]], [LINES[3:5], LINES[::-1]], [LINES, []]]):
        for part in loads:
            CurrentPosts(spark, f"{scratch}/{k}").load(spark.createDataFrame(part, "file_name string, line_no long, value string"))
        got = CurrentPosts(spark, f"{scratch}/{k}").posts()
        assert sorted((r["tweet_id"], r["tweet_text"], r["user_id"]) for r in got.collect()) == [(1, None, None), (4, "last", None)]


def test_current_posts_of_the_feed(spark, root):
    for scale in ("sf0.001", "odd"):
        base = os.path.join(root, scale)
        last, deleted = {}, set()
        for r in sorted(Tables(spark, base).raw_posts.collect(), key=lambda r: (r["file_name"], r["line_no"])):
            try:
                value = json.loads(r["value"])
            except ValueError:
                continue
            if isinstance(value, dict) and value.get("id") is not None:
                last[value["id"]] = (value.get("user") or {}).get("followers_count")
            if isinstance(value, dict) and "delete" in value:
                deleted.add(value["delete"]["status"]["id"])
        got = {r["tweet_id"]: r["user_followers_count"] for r in current_posts(spark, base).collect()}
        assert set(got) == set(last) - deleted and got
        assert all(got[k] == (last[k] or 0) for k in got if last[k] is not None)


def test_keyword_maps_from_a_stored_mapping(spark, root, scratch):
    base = os.path.join(root, "sf0.01")
    built = publishing.publish_keyword_maps(spark, base, out_dir=f"{scratch}/first")
    assert_same_rows(built, publishing.PUBLISH_KEYWORD_MAPS_SQL, base)
    stored = publishing.publish_keyword_maps(spark, base, f"{scratch}/first/mapping", f"{scratch}/second")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, built.collect()))
    assert not os.path.exists(f"{scratch}/second/mapping")
    one = publishing.publish_keyword_maps(spark, base, f"{scratch}/first/mapping", keywords={"rain": "rain"}, profile_keywords=())
    assert {(r.source, r.keyword) for r in one.collect()} == {("posts", "rain")}
