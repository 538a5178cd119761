"""Edge cases on small rows built here (all names, places and posts are made up)."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrends.functions.text import lower
from placetrends.operators import heavy_hitters
from placetrends.operators import phrases as phrase_ops
from placetrends.operators import trends as trend_ops
from placetrends.operators import crowd, gazetteer, locations, maps, matching, phrases, trends
from placetrends.operators.geocode import keyword_county_counts
from placetrends.operators.posts import located_posts, tag_keywords, typed_posts
from placetrends.plans.standardize import Standardization

POSTS = ("tweet_id long, user_id long, user_location string, user_time_zone string, "
         "tweet_text string, tweet_created_at string")
PLACES = ("geonameid long, name string, latitude double, longitude double, feature_code string, "
          "country_code string, cc2 string, admin1_code string, admin2_code string, population long")
STATES = "state_fips string, state_code string, state_name string, state_ns string"


def posts(spark, rows):
    return spark.createDataFrame(rows, POSTS)


def gaz_of(spark, places, states=None, fixes=None):
    states = states or [("01", "SA", "State A", "1"), ("02", "SB", "State B", "2")]
    p = spark.createDataFrame(places, PLACES)
    s = spark.createDataFrame(states, STATES)
    f = spark.createDataFrame(fixes or [], "geonameid long, fips string")
    return gazetteer.gazetteer_with_state_names(gazetteer.dedupe_places(gazetteer.populated_places(p)), s, f)


def test_missing_locations(spark):
    rows = [(i, i, loc, "Hawaii", "x", None) for i, loc in enumerate([None, "", "NULL", "null"])]
    got = [r["location"] for r in located_posts(posts(spark, rows)).collect()]
    assert got == ["null"]


def test_case_variants_count_twice_before_folding(spark):
    rows = [(i, 9, loc, "Hawaii", "x", None) for i, loc in enumerate(["Oak", "Oak", "OAK"])]
    lp = located_posts(posts(spark, rows))
    assert locations.location_post_counts(lp).collect()[0]["post_count"] == 3
    assert locations.location_user_counts(lp).collect()[0]["user_count"] == 2
    assert locations.folded_location_user_counts(lp).collect()[0]["user_count"] == 1
    assert locations.total_users(locations.location_user_counts(lp)).collect()[0][0] == 2
    empty = locations.location_user_counts(lp.where(F.lit(False)))
    assert locations.total_users(empty).collect()[0][0] == 0


def test_dedupe_keeps_lowest_id_after_population_filter(spark):
    rows = [(i, "Oak", 1.0, 1.0, "PPL", "US", None, "SA", "001", pop) for i, pop in [(1, 0), (2, 10), (3, 99)]]
    assert [r["geonameid"] for r in gaz_of(spark, rows).collect()] == [2]


def test_six_aliases(spark):
    g = gaz_of(spark, [(1, "Oak", 1.0, 1.0, "PPL", "US", None, "SA", "001", 5)])
    got = sorted(r["alias"] for r in gazetteer.place_aliases(g).collect())
    assert got == sorted(["oak, sa", "oak,sa", "oak sa", "oak, state a", "oak,state a", "oak state a"])


def test_largest_place_ties_to_lowest_id(spark):
    g = gaz_of(spark, [(7, "Oak", 1.0, 1.0, "PPL", "US", None, "SA", "001", 50),
                       (4, "Oak", 1.0, 1.0, "PPL", "US", None, "SB", "001", 50)])
    assert [r["geonameid"] for r in gazetteer.largest_place_per_name(g).collect()] == [4]


def test_fips_rules(spark):
    g = gaz_of(spark, [(1, "A", 0.0, 0.0, "PPLA", "US", None, "SA", "003", 5),
                       (2, "B", 0.0, 0.0, "PPL", "US", None, "SA", "  ", 5),
                       (3, "C", 0.0, 0.0, "PPL", "US", None, "SA", None, 5),
                       (4, "D", 0.0, 0.0, "PPL", "US", None, "ZZ", "001", 5),
                       (5, "E", 0.0, 0.0, "STM", "US", None, "SA", "001", 5)],
               fixes=[(3, "99001")])
    assert {r["geonameid"]: r["fips"] for r in g.collect()} == {1: "01003", 2: None, 3: "99001"}


VOTES = "input_location string, answer_category string, answer_geonameid string"


def test_plurality_rules(spark):
    v = spark.createDataFrame([
        ("a", "city", "n/a"), ("a", "city", "n/a"), ("a", "city", "7"),
        ("b", "city", "9"), ("b", "city", "10"),
        ("c", "city", " 12 "), ("d", "state", "5"), ("e", "city", None), ("e", "city", None), ("e", "city", "3"),
    ], VOTES)
    got = {r["location"]: r["geonameid"] for r in crowd.crowd_plurality(v).collect()}
    assert got == {"b": 10, "c": 12}


def test_overrides(spark):
    cons = spark.createDataFrame([("a", 1), ("b", 2)], "location string, geonameid long")
    over = spark.createDataFrame([("a", 0), ("b", 5), ("c", 6)], "location string, geonameid long")
    assert [tuple(r) for r in crowd.apply_overrides(cons, over).collect()] == [("b", 5)]


def test_exact_matches_win_and_fan_out(spark):
    g = gaz_of(spark, [(1, "Oak", 0.0, 0.0, "PPL", "US", None, "SA", "001", 5),
                       (2, "LeRoy", 0.0, 0.0, "PPL", "US", None, "SA", "001", 5),
                       (3, "Leroy", 0.0, 0.0, "PPL", "US", None, "SB", "001", 9),
                       (4, "Elm", 0.0, 0.0, "PPL", "US", None, "SB", "003", 9)])
    counts = spark.createDataFrame([("oak", 3), ("leroy", 2), ("elmo", 1)], "location string, user_count long")
    consensus = spark.createDataFrame([("oak", 4), ("elmo", 4)], "location string, geonameid long")
    got = sorted((r["location"], r["geonameid"]) for r in matching.resolve_locations(counts, g, consensus).collect())
    assert got == [("elmo", 4), ("leroy", 2), ("leroy", 3), ("oak", 1)]
    uniq = matching.unique_location_mapping(matching.resolve_locations(counts, g, consensus))
    assert sorted((r["location"], r["geonameid"]) for r in uniq.collect()) == [("elmo", 4), ("leroy", 3), ("oak", 1)]


def test_region_names_match_whole_location_only(spark):
    mapping = spark.createDataFrame([("state b", "x", 1, 1, 1, "01001"), ("state b, sa", "x", 1, 1, 1, "01001")],
                                    "location string, std_location string, user_count long, geonameid long, population long, fips string")
    block = spark.createDataFrame([("state b",)], "location string")
    assert [r["location"] for r in matching.drop_region_names(mapping, block).collect()] == ["state b, sa"]


def test_review_batch_drops_phone_markers(spark):
    q = spark.createDataFrame([("üt: 1,2", "ÜT: 1,2", "Hawaii", 5), ("iphone: 1,2", "iPhone: 1,2", "Hawaii", 4),
                               ('the "big" oak', 'The "big" Oak', "Hawaii", 3)],
                              "location string, display_string string, time_zone string, user_count long")
    assert [r["location"] for r in matching.review_batch(q, 2).collect()] == ["iphone: 1,2", 'the "big" oak']


def test_keywords_match_substrings(spark):
    p = posts(spark, [(1, 1, "x", "Hawaii", "Scolded for warming cold tea", None), (2, 1, "x", "Hawaii", None, None)])
    assert sorted(r["keyword"] for r in tag_keywords(p).collect()) == ["cold", "warm"]
    geo = tag_keywords(p).drop("keyword").withColumn("fips", F.lit("01001")).where(F.col("tweet_id") == 1).limit(1)
    assert sorted((r["keyword"], r["count"]) for r in keyword_county_counts(geo).collect()) == [("cold", 1), ("warm", 1)]


def _tok(spark, text, created="Tue Feb 10 03:04:05 +0000 2026"):
    df = spark.createDataFrame([(1, "01001", 5, text, created)],
                               "tweet_id long, fips string, geonameid long, tweet_text string, tweet_created_at string")
    return phrases.tokenized_posts(df)


def test_tokens(spark):
    assert _tok(spark, "It's 1,200 ft...").collect()[0]["tokens"] == ["it's", "1,200", "ft", "..."]


def test_unigrams_and_ngrams(spark):
    tok = _tok(spark, "the snow the snow 42 x")
    stop = spark.createDataFrame([("the",), ("the",)], "word string")
    assert [r["ngram"] for r in phrases.post_unigrams(tok, stop).collect()] == ["snow"]
    grams = [r["ngram"] for r in phrases.post_ngrams(tok).collect()]
    assert sum(1 for g in grams if len(g.split()) == 2) == 5 and grams.count("the snow") == 2
    assert sum(1 for g in grams if len(g.split()) == 3) == 4
    assert sum(1 for g in grams if len(g.split()) == 4) == 3
    assert phrases.post_ngrams(_tok(spark, "one")).count() == 0


def test_dictionary_case_duplicates_count_once(spark):
    tok = _tok(spark, "snow day")
    titles = spark.createDataFrame([("Snow_day",), ("Snow_Day",)], "title string")
    stop = spark.createDataFrame([], "word string")
    counts = phrases.count_phrases(phrases.dictionary_grams(tok, stop, phrases.phrase_dictionary(titles)))
    assert [(r["phrase"], r["count"]) for r in counts.collect()] == [("snow day", 1)]


def test_large_dictionary_gives_the_same_grams(spark):
    texts = ["snow day today", *["good morning all"] * 30, "a snow day", "nothing of note"]
    tok = reduce(DataFrame.unionByName, [_tok(spark, text) for text in texts])
    titles = spark.createDataFrame([("Snow_day",), ("good_morning",), ("morning",), ("a_snow_day",), ("unused_title",)], "title string")
    stop = spark.createDataFrame([("a",)], "word string")
    dictionary = phrases.phrase_dictionary(titles)
    plain = sorted(map(tuple, phrases.dictionary_grams(tok, stop, dictionary).collect()), key=repr)
    assert len(plain) == 63
    # Nothing is small enough to broadcast, and phrases with 20 mentions are hot.
    split = phrases.dictionary_grams(tok, stop, dictionary, max_broadcast_rows=1, hot_key_rows=20)
    assert sorted(map(tuple, split.collect()), key=repr) == plain
    counts = [phrases.count_dictionary_phrases(tok, stop, dictionary, max_broadcast_rows=n).collect() for n in (1, 100)]
    assert sorted(map(tuple, counts[0]), key=repr) == sorted(map(tuple, counts[1]), key=repr)


def test_phrase_filter_passes_phrases_and_few_others(spark):
    grams = spark.range(20_000).select(F.concat(F.lit("gram "), "id").alias("ngram"), "id")
    left = phrases.likely_phrases(grams, grams.where("id % 10 = 0").select("ngram"))
    assert left.columns == ["ngram", "id"] and left.where("id % 10 = 0").count() == 2000 and left.count() < 2100


def test_timestamps(spark):
    p = posts(spark, [(1, 1, None, None, "x", "Tue Jan 02 23:04:05 -0500 2024"), (2, 1, None, None, "x", "junk"),
                      (3, 1, None, None, "x", "Mon Feb 30 01:00:00 +0000 2026"), (4, 1, None, None, "x", "")])
    got = {r["tweet_id"]: (r["date"], r["hour"]) for r in typed_posts(p).collect()}
    assert got == {1: (dt.date(2024, 1, 3), 4), 2: (None, None), 3: (None, None), 4: (None, None)}
    assert _tok(spark, "snow", "junk").count() == 0


def test_pattern_totals_count_grams(spark):
    c = spark.createDataFrame([("snow", dt.date(2026, 2, 10), 1, "01001", 1), ("snow day", dt.date(2026, 2, 10), 1, "01001", 1)],
                              "phrase string, date date, hour int, fips string, count long")
    assert [tuple(r) for r in trends.phrase_county_totals(c, "snow").collect()] == [("01001", 2)]


def test_color_classes(spark):
    regions = spark.createDataFrame([(f, f"R{f}") for f in ["a", "b", "c", "d"]], "fips string, name string")
    counts = spark.createDataFrame([("a", 1), ("b", 9), ("c", 99)], "fips string, count long")
    got = {r["fips"]: (r["color_class"], r["label"]) for r in maps.county_classes(counts, regions).collect()}
    assert got == {"a": (1, "Ra (1)"), "b": (4, "Rb (9)"), "c": (7, "Rc (99)"), "d": (0, "Rd (0)")}
    flat = spark.createDataFrame([("a", 5), ("b", 5)], "fips string, count long")
    assert {r["color_class"] for r in maps.county_classes(flat, regions).collect()} == {0}


def test_county_counts_sum_to_mapping(spark, root):
    run = Standardization(spark, os.path.join(root, "sf0.01"))
    total = run.mapping.where(F.col("fips").isNotNull()).agg(F.sum("user_count")).collect()[0][0]
    assert run.county_counts.agg(F.sum("user_count")).collect()[0][0] == total
    keys = {r[0] for r in run.counts.select("location").collect()}
    mapped = {r[0] for r in run.mapping.select("location").distinct().collect()}
    unmatched = {r[0] for r in run.unmatched.select("location").collect()}
    assert mapped | unmatched == keys and not (mapped & unmatched)


def test_plans_stay_in_the_jvm_and_broadcast_the_mapping(spark, root):
    from placetrends.plans.phrases import PhraseRun

    plan = PhraseRun(spark, os.path.join(root, "sf0.01")).counts()._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_skew_safe_join_without_broadcast(spark, root):
    from placetrends.operators.geocode import geocode_posts
    from placetrends.session import skew_safe_join

    run = Standardization(spark, os.path.join(root, "sf0.01"))
    mapping = run.mapping.select("location", "fips", "geonameid")
    located = located_posts(run.posts.where(F.col("user_time_zone").isNotNull()))
    cols = ["tweet_id", "location", "fips", "geonameid"]
    plain = sorted(map(tuple, located.join(mapping, "location").select(*cols).collect()), key=repr)
    # Force the shuffle path and call every location with 20 or more posts hot.
    split = skew_safe_join(located, mapping, "location", max_broadcast_rows=1, hot_key_rows=20)
    assert sorted(map(tuple, split.select(*cols).collect()), key=repr) == plain
    assert geocode_posts(run.posts, mapping, max_broadcast_rows=1).count() == geocode_posts(run.posts, mapping).count()


def test_words_are_lower_cased_character_by_character(spark):
    # A final capital sigma, made up for the test.
    row = spark.createDataFrame([("ΟΔΟΣ İx É",)], "t string").select(lower("t").alias("t")).first()
    assert row.t.startswith("οδοσ ") and row.t.endswith("é")


def test_phrase_counts_are_the_same_without_a_broadcast_dictionary(spark):
    tok = spark.createDataFrame(
        [("001", 1, dt.date(2026, 2, 10), 3, ["snow", "day", "snow", "day"]), (None, 1, dt.date(2026, 2, 10), 3, ["snow"])],
        "fips string, geonameid long, date date, hour int, tokens array<string>").withColumn("created_ts", F.lit(None).cast("timestamp"))
    words = spark.createDataFrame([("the",)], "word string")
    titles = spark.createDataFrame([("snow day",), ("snow",), ("a title of far too many words",)], "phrase string")
    for limit in (0, 1000):
        found = phrase_ops.count_dictionary_phrases(tok, words, titles, max_broadcast_rows=limit).collect()
        assert sorted((r.phrase, r["count"]) for r in found) == [("snow", 1), ("snow day", 2)]


def test_pmi_of_very_large_counts(spark):
    counts = spark.createDataFrame([(p, f, 4 * 10**17) for p in "ab" for f in ("001", "002")], "phrase string, fips string, count long")
    assert all(abs(r.pmi) < 1e-9 for r in trend_ops.county_top_phrases(counts).collect())


def test_small_bursts_are_listed(spark):
    counts = spark.createDataFrame([("snow day", "001", dt.date(2026, 2, 10), 3, 1)], "phrase string, fips string, date date, hour int, count long")
    assert trend_ops.phrase_burst_hours(counts).count() == 1


def test_evenly_common_phrases_fill_the_top(spark):
    counts = spark.range(5000).selectExpr("concat('p', id) as phrase", "1L as count").repartition(16)
    assert heavy_hitters.approx_top_phrases(counts, 100).count() == 100
