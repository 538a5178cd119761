"""The feed ingest against a plain-Python flattening of the same lines, plus
partition replacement on reruns and the delimited-text round trips."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from placetrends.plans import ingest
from placetrends.sources import feed
from placetrends.sources.files import read_posts_tsv, read_review_csv, write_review_csv, write_tsv
from placetrends.sources.schemas import POST_COLUMNS
from placetrends.sources.tables import Tables
from tests.compare import _key, _norm

USER_TEXT = ["screen_name", "name", "description", "profile_image_url", "url", "location", "lang", "time_zone"]
PLACE_TEXT = ["id", "name", "full_name", "place_type", "country_code"]


def _clean(v):
    if v is None:
        return None
    s = str(v).replace("\t", " ").replace("\n", " ").replace("\r", " ").strip()
    return s or None


def brute_force(rows):
    """Flatten feed lines with the json module, one dict per kept line."""
    out = []
    for r in rows:
        try:
            obj = json.loads(r["value"])
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict) or obj.get("id") is None:
            continue
        user = obj.get("user") if isinstance(obj.get("user"), dict) else None
        place = obj.get("place") if isinstance(obj.get("place"), dict) else None
        u = user or {}
        p = place or {}
        box = p.get("bounding_box")
        rec = {
            "tweet_id": obj["id"],
            "user_screen_name": _clean(u.get("screen_name")),
            "tweet_created_at": _clean(obj.get("created_at")),
            "tweet_text": _clean(obj.get("text")),
            "user_id": u.get("id"),
            "user_name": _clean(u.get("name")),
            "user_description": _clean(u.get("description")),
            "user_profile_image_url": _clean(u.get("profile_image_url")),
            "user_url": _clean(u.get("url")),
            "user_followers_count": 0 if user is None else u.get("followers_count"),
            "user_friends_count": 0 if user is None else u.get("friends_count"),
            "user_statuses_count": 0 if user is None else u.get("statuses_count"),
            "user_location": _clean(u.get("location")),
            "user_lang": _clean(u.get("lang")),
            "user_time_zone": _clean(u.get("time_zone")),
            "place_id": _clean(p.get("id")),
            "place_name": _clean(p.get("name")),
            "place_full_name": _clean(p.get("full_name")),
            "place_type": _clean(p.get("place_type")),
            "place_country_code": _clean(p.get("country_code")),
            "place_bounding_box_coordinates": (box or {}).get("coordinates") if isinstance(box, dict) else None,
        }
        out.append(tuple(rec[c] for c in POST_COLUMNS))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flatten_matches_brute_force(spark, root, scale):
    raw = Tables(spark, os.path.join(root, scale)).raw_posts
    got = sorted((tuple(_norm(v) for v in r) for r in feed.flatten_posts(raw).collect()), key=_key)
    lines = [r.asDict() for r in feed.feed_files(raw).collect()]
    want = sorted((tuple(_norm(v) for v in r) for r in brute_force(lines)), key=_key)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_kept_and_rejected_cover_every_line_once(spark, root, scale):
    raw = Tables(spark, os.path.join(root, scale)).raw_posts
    status = feed.line_status(raw)
    kept = status.where(F.col("reason").isNull()).count()
    rejected = feed.rejected_lines(raw)
    assert kept + rejected.count() == raw.count()
    assert set(r["reason"] for r in rejected.select("reason").distinct().collect()) <= {"unparsable", "no_id"}


def test_bad_records(spark):
    # Made-up feed lines: truncated JSON, a delete notice, a post whose place has
    # a null bounding box, a user without a url key, control characters.
    lines = [
        ("posts.2026-02-10.00.c000.jsonl", 1, '{"id": 1, "text": "cut'),
        ("posts.2026-02-10.00.c000.jsonl", 2, '{"delete": {"status": {"id": 5}}}'),
        ("posts.2026-02-10.00.c000.jsonl", 3,
         '{"id": 7, "text": "a\\tb\\nc\\rd ", "user": {"id": 3, "location": " Oak, SA\\t"},'
         ' "place": {"name": "Oak", "bounding_box": null}}'),
        ("posts.2026-02-10.00.c000.jsonl", 4, "   "),
    ]
    raw = spark.createDataFrame(lines, "file_name string, line_no long, value string")
    posts = feed.flatten_posts(raw).collect()
    assert len(posts) == 1
    p = posts[0]
    assert p["tweet_id"] == 7 and p["tweet_text"] == "a b c d" and p["user_location"] == "Oak, SA"
    assert p["place_name"] == "Oak" and p["place_bounding_box_coordinates"] is None
    assert p["user_followers_count"] is None
    reasons = sorted((r["line_no"], r["reason"]) for r in feed.rejected_lines(raw).collect())
    assert reasons == [(1, "unparsable"), (2, "no_id"), (4, "unparsable")]


def test_rerun_replaces_only_its_dates(spark, root, scratch):
    raw = Tables(spark, os.path.join(root, "sf0.001")).raw_posts
    posts, rejected = f"{scratch}/posts", f"{scratch}/rejected"
    dates = ingest.capture_dates(raw)
    ingest.run_ingest(raw, posts, rejected, "")
    full = spark.read.parquet(posts).count()
    ingest.run_ingest(raw, posts, rejected, dates[0])
    ingest.run_ingest(raw, posts, rejected, dates[0])
    assert spark.read.parquet(posts).count() == full
    assert full == feed.flatten_posts(raw).count()


# Feed lines made up for the tests below.
EARLY, LATE, NEXT_DAY = "posts.2026-02-10.01.c000.jsonl", "posts.2026-02-10.12.c000.jsonl", "posts.2026-02-11.01.c000.jsonl"


def made_up_feed(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_hour_prefixes_of_one_date_both_stay(spark, scratch):
    raw = made_up_feed(spark, [(EARLY, 1, '{"id": 1}'), (LATE, 1, '{"id": 2}'), (LATE, 2, "cut")])
    for prefix in ("2026-02-10.0", "2026-02-10.1", "2026-02-10.0"):
        ingest.run_ingest(raw, f"{scratch}/posts", f"{scratch}/rejected", prefix)
    assert sorted(r.tweet_id for r in spark.read.parquet(f"{scratch}/posts").collect()) == [1, 2]
    assert [r.line_no for r in spark.read.parquet(f"{scratch}/rejected").collect()] == [2]


def test_files_and_dates_that_yield_nothing_any_more_are_emptied(spark, scratch):
    full = made_up_feed(spark, [(EARLY, 1, '{"id": 1}'), (LATE, 1, '{"id": 2}'), (NEXT_DAY, 1, '{"id": 3}')])
    later = made_up_feed(spark, [(EARLY, 1, "cut"), (LATE, 1, '{"id": 2}'), (NEXT_DAY, 1, "cut")])
    for raw in (full, later):
        ingest.run_ingest(raw, f"{scratch}/posts", f"{scratch}/rejected", "2026-02-10")
        ingest.load_capture_dates(raw, f"{scratch}/days", ["2026-02-11"])
    assert [r.tweet_id for r in spark.read.parquet(f"{scratch}/posts").collect()] == [2]
    assert spark.read.parquet(f"{scratch}/days").count() == 0


def test_prefixes_and_dates_without_rows_give_none(spark, root):
    base = os.path.join(root, "sf0.001")
    assert ingest.ingest_posts(spark, base, "1999").collect() == []
    assert ingest.append_posts_for_date(spark, base, ["1999-01-01"]).collect() == []
    assert ingest.append_posts_for_date(spark, base, []).collect() == []


@pytest.mark.parametrize("line", ['{"id": 1} junk', '{"id": 7}{"id": 8}', '{"id": 7}, {"id": 8}', "{'id': 2}", '{"id": 3, "text": "a\tb"}',
                                  "[1]", "null", "", "7", None, '[{"id": 1}]', '{"id": 1'])
def test_lines_that_are_not_one_object_are_unparsable(spark, line):
    rejected = feed.rejected_lines(made_up_feed(spark, [(EARLY, 1, line)])).collect()
    assert [r.reason for r in rejected] == ["unparsable"]


def test_date_loads_in_any_order(spark, root, scratch):
    raw = Tables(spark, os.path.join(root, "sf0.001")).raw_posts
    dates = ingest.capture_dates(raw)
    chosen = [dates[2], dates[0], dates[2], dates[1]]
    ingest.load_capture_dates(raw, f"{scratch}/t", chosen)
    got = spark.read.parquet(f"{scratch}/t")
    expected = sum(feed.flatten_posts(raw, d).count() for d in set(chosen))
    assert got.count() == expected
    assert {str(r["capture_date"]) for r in got.select("capture_date").distinct().collect()} == set(chosen)


def test_post_tsv_round_trip(spark, root, scratch):
    raw = Tables(spark, os.path.join(root, "sf0.001")).raw_posts
    posts = feed.flatten_posts(raw)
    tsv = posts.select("user_screen_name", "tweet_id", *[c for c in POST_COLUMNS if c not in ("user_screen_name", "tweet_id")])
    write_tsv(tsv, f"{scratch}/posts_tsv")
    back = read_posts_tsv(spark, f"{scratch}/posts_tsv")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, posts.collect()), key=repr)


def test_review_csv_round_trip(spark, scratch):
    rows = [Row(location='the "big" oak', display_string="The \"Big\" Oak, with\nnewline", time_zone="Hawaii", user_count=3),
            Row(location=" padded ", display_string="  two  spaces ", time_zone="Alaska", user_count=1)]
    df = spark.createDataFrame(rows, "location string, display_string string, time_zone string, user_count long")
    write_review_csv(df, f"{scratch}/batch")
    back = read_review_csv(spark, f"{scratch}/batch", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows))
    files = [f for f in os.listdir(f"{scratch}/batch") if f.endswith(".csv")]
    assert len(files) == 1


def test_read_feed_text_files(spark, root, scratch):
    raw = Tables(spark, os.path.join(root, "sf0.001")).raw_posts
    day = ingest.capture_dates(raw)[0]
    for r in raw.select("file_name").distinct().collect():
        rows = raw.where(F.col("file_name") == r["file_name"]).orderBy("line_no").collect()
        with open(os.path.join(scratch, r["file_name"]), "w", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(x["value"].replace("\n", " ").replace("\r", " ") for x in rows) + "\n")
    lines = feed.read_feed_files(spark, scratch, day)
    assert {r["file_name"] for r in lines.select("file_name").distinct().collect()} == {
        r["file_name"] for r in feed.feed_files(raw, day).select("file_name").distinct().collect()}
    assert lines.count() == feed.feed_files(raw, day).count()


def test_ids_of_any_type_make_a_post(spark):
    values = ['{"id":"6"}', '{"id":7}', '{"id":"x7"}', '{"id":null}', '{"text":"no id"}', "[1]"]
    raw = spark.createDataFrame([("posts.2026-02-11.07.c000.jsonl", k, v) for k, v in enumerate(values)], "file_name string, line_no long, value string")
    assert [r.tweet_id for r in feed.flatten_posts(raw).collect()] == [6, 7, None]
    assert sorted((r.line_no, r.reason) for r in feed.rejected_lines(raw).collect()) == [(3, "no_id"), (4, "no_id"), (5, "unparsable")]
