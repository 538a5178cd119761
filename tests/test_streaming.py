"""Streaming jobs: the input arrives as several files in two rounds with a
restart on the same checkpoint in between; the final output must equal the
batch job over the whole table."""

from __future__ import annotations

import glob
import os
import shutil

from placetrends.operators import locations as loc
from placetrends.operators import phrases as ph
from placetrends.operators.geocode import geocode_posts, keyword_county_counts
from placetrends.operators.posts import located_posts, us_zone_posts
from placetrends.plans.geocoding import join_ready_mapping
from placetrends.plans.standardize import Standardization
from placetrends.sources import feed
from placetrends.sources.files import Versions, read_published
from placetrends.sources.tables import Tables
from placetrends.streaming import jobs, queries
from placetrends.streaming.sources import feed_stream, post_stream
from tests.compare import _key, _norm


def _split(df, stage: str, parts: int = 6) -> list[str]:
    df.repartition(parts).write.parquet(stage)
    return sorted(glob.glob(f"{stage}/*.parquet"))


def _split_in_order(path: str, stage: str, parts: int = 6) -> list[str]:
    """Cut a stored table into consecutive row ranges, keeping its order."""
    import pyarrow.parquet as pq

    table = pq.read_table(path)
    os.makedirs(stage)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        f = f"{stage}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    return files


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def _deliver(files, src, first_index=0):
    """Copy files into the source folder with increasing modification times,
    so the stream reads them in their stored order."""
    base = 1_700_000_000
    for i, f in enumerate(files, start=first_index):
        dest = shutil.copy(f, src)
        os.utime(dest, (base + 10 * i, base + 10 * i))


def _two_rounds(files, src, start):
    """Deliver the first half of the files, run to the end of the input, then
    the rest, and run again from the same checkpoint."""
    os.makedirs(src)
    half = len(files) // 2
    for first, group in ((0, files[:half]), (half, files[half:])):
        _deliver(group, src, first)
        start().awaitTermination()


def test_location_user_counts_stream(spark, root, scratch):
    base = os.path.join(root, "sf0.01")
    posts = Tables(spark, base).posts
    files = _split(posts, f"{scratch}/stage")
    src, out = f"{scratch}/src", f"{scratch}/out"
    _two_rounds(files, src, lambda: jobs.start_location_user_counts(
        post_stream(spark, src, "*.parquet", 1), out, f"{scratch}/ck"))
    want = loc.location_user_counts(located_posts(us_zone_posts(posts)))
    assert _rows(read_published(spark, out, jobs.LOCATION_COUNTS)) == _rows(want.select("location", "user_count"))


def test_geocoded_and_keyword_streams(spark, root, scratch):
    base = os.path.join(root, "sf0.01")
    run = Standardization(spark, base)
    mapping = join_ready_mapping(run)
    files = _split(run.posts, f"{scratch}/stage")
    src = f"{scratch}/src"
    os.makedirs(src)
    half = len(files) // 2
    for group in (files[:half], files[half:]):
        for f in group:
            shutil.copy(f, src)
        jobs.start_geocoded_posts(post_stream(spark, src, "*.parquet", 1), mapping,
                                  f"{scratch}/geo", f"{scratch}/ck_geo").awaitTermination()
        jobs.start_keyword_county_counts(post_stream(spark, src, "*.parquet", 2), mapping,
                                         f"{scratch}/kw", f"{scratch}/ck_kw").awaitTermination()
    batch_geo = geocode_posts(run.posts, mapping).select("tweet_id", "user_id", "location", "fips", "geonameid")
    assert _rows(spark.read.parquet(f"{scratch}/geo")) == _rows(batch_geo)
    batch_kw = keyword_county_counts(geocode_posts(run.posts, mapping))
    assert _rows(read_published(spark, f"{scratch}/kw", jobs.KEYWORD_COUNTS)) == _rows(batch_kw)


def test_hourly_phrase_stream_equals_fact_table(spark, root, scratch):
    base = os.path.join(root, "sf0.01")
    run = Standardization(spark, base)
    t = run.tables
    mapping = join_ready_mapping(run)
    dictionary = ph.phrase_dictionary(t.titles)
    files = _split_in_order(os.path.join(base, "posts.parquet"), f"{scratch}/stage")
    src, out, ck = f"{scratch}/src", f"{scratch}/hours", f"{scratch}/ck"
    _two_rounds(files, src, lambda: jobs.start_hourly_phrase_counts(
        post_stream(spark, src, "*.parquet", 1), mapping, t.stopwords, dictionary, out, ck))
    got = jobs.window_rows(spark.read.parquet(out)).unionByName(jobs.open_hour_windows(spark, ck))
    want = ph.count_phrases(ph.dictionary_grams(ph.tokenized_posts(geocode_posts(run.posts, mapping)),
                                                t.stopwords, dictionary))
    assert _rows(got.select("phrase", "date", "hour", "fips", "count")) == _rows(want)
    closed = spark.read.parquet(out).count()
    assert closed > 0


def test_ingest_stream(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    raw = Tables(spark, base).raw_posts
    files = _split(raw, f"{scratch}/stage", 4)
    src = f"{scratch}/src"
    os.makedirs(src)
    for group in (files[:2], files[2:]):
        for f in group:
            shutil.copy(f, src)
        for q in jobs.start_ingest(feed_stream(spark, src, "*.parquet", 1), f"{scratch}/posts",
                                   f"{scratch}/rejected", f"{scratch}/ck"):
            q.awaitTermination()
    posts = spark.read.parquet(f"{scratch}/posts").drop("capture_date")
    assert _rows(posts) == _rows(feed.flatten_posts(raw))
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert _rows(rejected) == _rows(feed.rejected_lines(raw))
    assert posts.count() + rejected.count() == raw.count()


def test_readers_see_whole_versions_only(spark, scratch):
    path, schema = f"{scratch}/counts", "n long"
    values = lambda: sorted(r.n for r in read_published(spark, path, schema).collect())
    table = lambda *numbers: spark.createDataFrame([(n,) for n in numbers], schema)
    assert values() == []
    versions = Versions(spark, path, keep=2)
    versions.publish(table(1, 2))
    # What a write leaves while it runs: files without the mark of a finished table.
    table(7).write.parquet(f"{path}/{2:020d}")
    os.remove(f"{path}/{2:020d}/_SUCCESS")
    assert values() == [1, 2]
    reader = read_published(spark, path, schema)
    versions.publish(table(3))
    assert values() == [3] and sorted(r.n for r in reader.collect()) == [1, 2]
    versions.publish(table(4))
    assert values() == [4] and len(os.listdir(path)) == 2
    Versions(spark, path).publish(table(5))
    assert values() == [5]


def test_streams_over_a_feed_and_posts_without_results(spark, scratch):
    spark.createDataFrame([("posts.2026-02-11.07.c000.jsonl", 1, "no post")], "file_name string, line_no long, value string").write.parquet(
        f"{scratch}/raw_posts.parquet")
    assert queries.stream_ingest_posts(spark, scratch).collect() == []


def test_streams_read_tables_of_one_or_many_files(spark, root, scratch):
    base = os.path.join(root, "sf0.001")
    os.makedirs(f"{scratch}/tables")
    for name in set(os.listdir(base)) - {"posts.parquet"}:
        os.symlink(f"{base}/{name}", f"{scratch}/tables/{name}")
    _split_in_order(f"{base}/posts.parquet", f"{scratch}/tables/posts.parquet", 3)
    for query in (queries.stream_location_user_counts, queries.stream_hourly_phrase_counts):
        want = _rows(query(spark, base))
        assert want and _rows(query(spark, f"{scratch}/tables")) == want
