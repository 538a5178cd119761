"""Expressions that the dictionary lacks, on posts made up for the test."""

from __future__ import annotations

from placetrends.operators.collocations import dictionary_candidates


def test_candidates(spark):
    posts = [(u, f"{u % 3:05}", ["ice", "fishing", "the", f"w{u}"]) for u in range(4)] + [(None, None, ["ice", "fishing"]), (9, None, [])]
    posts += [(u, "00001", ["snow", "day", "!", "the"]) for u in range(4)] + [(7, "00002", ["rare", "pair"])] * 5
    tok = spark.createDataFrame(posts, "user_id long, fips string, tokens array<string>")
    stop, known = spark.createDataFrame([("the",), ("the",)], "word string"), spark.createDataFrame([("snow day",), (None,)], "phrase string")
    got = [tuple(r)[:4] for r in dictionary_candidates(tok, stop, known, min_users=4).collect()]
    assert got == [("ice fishing", 5, 4, 3)]
    assert dictionary_candidates(tok.limit(0), stop, known).count() == 0
