"""Studies of geocoded posts: against DuckDB statements over the test tables, and on
small rows. All posts, accounts and users written here are made up for the tests."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from placetrends.operators import geotags, mentions, user_states
from placetrends.plans import studies as S
from tests.compare import assert_same_rows

CASES = [(S.mapping_accuracy, S.MAPPING_ACCURACY_SQL), (S.county_mention_flows, S.COUNTY_MENTION_FLOWS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, root, scale, fn, sql):
    base = os.path.join(root, scale)
    assert_same_rows(fn(spark, base), sql, base, tol=1e-7)


def test_boxes(spark):
    boxes = ["[[[-80.0, 40], [-78, 42.5]]]", "[[], [[1, 2]]]", "[[]]", "[]", "[[[1]]]", "[[[1, null]]]", "[[[1, 2, 3]]]", "NULL", "", None, "[[[1, 2]]"]
    lat, lon = geotags.box_centre(geotags.box_points("box"))
    got = [tuple(r) for r in spark.createDataFrame([(b,) for b in boxes], "box string").select(lat, lon).collect()]
    assert got == [(41.25, -79.0), (2.0, 1.0)] + [(None, None)] * 9


def test_doubtful_locations(spark):
    rows = [("city", "a", 1, 0, 2), ("city", "a", 2, 900, 2), ("city", "b", 1, 26, 1), ("crowd", "c", None, 25, 3)]
    distances = spark.createDataFrame(rows, "method string, location string, user_id long, km long, posts long")
    assert [r["location"] for r in geotags.doubtful_locations(distances).collect()] == ["b"]
    got = {r["method"]: tuple(r)[1:] for r in geotags.mapping_accuracy(distances).collect()}
    assert got == {"city": (5, 2, 2, 0.4, 26), "crowd": (3, 0, 3, 1.0, 25)}


def test_mentions_with_split_accounts(spark):
    posts = spark.createDataFrame([
        (1, "Ann", "@bob hi @BOB, @cy"), (1, "Ann", "@bob again"), (2, "ann", "RT @bob: mail x@cy.org @@cy @ann"), (3, "Cy", "@bob"),
        (4, "NULL", "@bob"), (5, None, "@bob"), (6, "bob", None), (7, "dee", "@ann @nobody"), (None, "cy", "@ann")],
        "tweet_id long, user_screen_name string, tweet_text string")
    counties = spark.createDataFrame([("ann", "01001"), ("bob", "01001"), ("cy", "02001")], "account string, fips string")
    pairs = {(r[0], r[1]): r[2] for r in mentions.mention_pairs(posts).collect()}
    assert pairs == {("ann", "bob"): 2, ("ann", "cy"): 2, ("cy", "bob"): 1, ("cy", "ann"): 1, ("dee", "ann"): 1, ("dee", "nobody"): 1}
    want = {("01001", "01001", 2, 1, 2 * 6 / (4 * 4)), ("01001", "02001", 2, 1, 2 * 6 / (4 * 2)), ("02001", "01001", 2, 2, 2 * 6 / (2 * 4))}
    for limits in ({}, {"max_broadcast_rows": 0, "hot_key_rows": 2}):
        assert set(map(tuple, mentions.county_mention_flows(posts, counties, **limits).collect())) == want


def brute_force_states(traits, known, users, smoothing, deviations):
    sizes, having = Counter(known.values()), {}
    for user, trait in traits:
        having.setdefault(trait, set()).add(user)
    telling = {}
    for trait, who in having.items():
        seen = Counter(known[u] for u in who if u in known)
        ratio = 2 * sum(n * math.log(n * len(known) / (sum(seen.values()) * sizes[s])) for s, n in seen.items())
        if ratio > len(sizes) - 1 + deviations * math.sqrt(2 * (len(sizes) - 1)):
            share = sum(seen.values()) / len(known)
            telling[trait] = {s: (seen[s] + smoothing * share) / (sizes[s] + smoothing) / share for s in sizes}
    score = lambda u, s: math.log(sizes[s]) + sum(math.log(telling[t][s]) for v, t in traits if v == u and t in telling)
    return {u: max(sorted(sizes), key=lambda s: score(u, s)) for u in users}


def test_states_equal_those_of_a_plain_model(spark):
    known = {u: ("01", "02", "03")[u % 7 % 3] for u in range(1, 200)}
    traits = [(u, f"zone:{known[u] if u % 5 else '02'}") for u in known] + [(u, f"word:{u * u % 11}") for u in known]
    traits += [(1000 + k, t) for k, t in enumerate(["zone:01", "zone:02", "zone:03", "word:3", "word:unknown"])] + [(1000, "word:4"), (1001, "zone:03")]
    users = [*range(1000, 1006), 5, 10]
    frames = [spark.createDataFrame(traits, "user_id long, trait string"), spark.createDataFrame(list(known.items()), "user_id long, state string"),
              spark.createDataFrame([(u,) for u in users], "user_id long")]
    want = brute_force_states(traits, known, users, 10.0, 5.0)
    assert len(set(want.values())) == 3
    for limits in ({}, {"max_broadcast_rows": 0, "hot_key_rows": 20}):
        assert dict(map(tuple, user_states.infer_states(*frames, **limits).collect())) == want
    assert user_states.infer_states(frames[0], frames[1].limit(0), frames[2]).count() == 0


def test_traits_of_missing_texts(spark):
    columns = "user_id long, user_time_zone string, user_lang string, place_full_name string, tweet_text string, user_description string"
    rows = [(1, "Hawaii", None, "Oak, VD", "Hi hi", ""), (1, "Hawaii", "NULL", None, None, "hi"), (None, "Hawaii", "en", "", "x", "x"), (2, None, None, None, None, None)]
    got = sorted(map(tuple, user_states.user_traits(spark.createDataFrame(rows, columns)).collect()))
    assert got == [(1, t) for t in ("place_full_name:Oak, VD", "region:VD", "tweet_text:hi", "user_description:hi", "user_time_zone:Hawaii")]


def test_posts_are_shuffled_instead_of_their_traits(spark):
    posts = spark.createDataFrame([(1, "Hawaii", "en", "Oak, VD", "Hi hi", "")], "user_id long, " + ", ".join(f"{c} string" for c in user_states.WHOLE_TRAITS + user_states.WORD_TRAITS))
    plan = user_states.user_traits(posts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.index("Generate ") < plan.index("Exchange ")


def test_inferred_states_beat_the_commonest(spark, root, scratch):
    base = os.path.join(root, "sf0.1")
    states = S.infer_user_states(spark, base, out_dir=scratch)
    report = spark.read.parquet(f"{scratch}/accuracy").first()
    assert report["held_out_users"] >= 200 and report["accuracy"] > 1.5 * report["commonest_state_share"]
    assert states.where(F.col("state_fips").isNull() | (F.col("actual").isNotNull() & (F.col("user_id") % 5 != 0))).count() == 0
    assert states.count() == states.select("user_id").distinct().count()
