"""Phrase pipeline queries against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from placetrends.plans import phrases as P
from tests.compare import assert_same_rows

CASES = [
    (P.phrase_dictionary, P.PHRASE_DICTIONARY_SQL),
    (P.post_unigrams, P.POST_UNIGRAMS_SQL),
    (P.post_ngrams, P.POST_NGRAMS_SQL),
    (P.dictionary_ngrams, P.DICTIONARY_NGRAMS_SQL),
    (P.phrase_counts, P.PHRASE_COUNTS_SQL),
    (P.refresh_phrase_counts, P.PHRASE_COUNTS_SQL),
    (P.phrase_daily_series, P.PHRASE_DAILY_SERIES_SQL),
    (P.sleep_cycle_profile, P.SLEEP_CYCLE_PROFILE_SQL),
    (P.top_phrases, P.TOP_PHRASES_SQL),
    (P.phrase_county_totals, P.PHRASE_COUNTY_TOTALS_SQL),
    (P.phrase_county_map, P.PHRASE_COUNTY_MAP_SQL),
    (P.trend_frames, P.TREND_FRAMES_SQL),
    (P.spatial_divergence, P.SPATIAL_DIVERGENCE_SQL),
    (P.county_top_phrases, P.COUNTY_TOP_PHRASES_SQL),
    (P.county_phrase_share, P.COUNTY_PHRASE_SHARE_SQL),
    (P.phrase_indicator_correlation, P.PHRASE_INDICATOR_CORRELATION_SQL),
    (P.phrase_burst_hours, P.PHRASE_BURST_HOURS_SQL),
    (P.phrase_rank_changes, P.PHRASE_RANK_CHANGES_SQL),
    (P.phrase_clustering, P.PHRASE_CLUSTERING_SQL),
    (P.dictionary_candidates, P.DICTIONARY_CANDIDATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, root, scale, fn, sql):
    base = os.path.join(root, scale)
    assert_same_rows(fn(spark, base), sql, base, tol=1e-7)
