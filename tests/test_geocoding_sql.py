"""Geocoding, county count and map class queries against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from placetrends.plans import geocoding as G
from tests.compare import assert_same_rows

CASES = [
    (G.geocode_posts, G.GEOCODE_POSTS_SQL),
    (G.standardized_posts, G.STANDARDIZED_POSTS_SQL),
    (G.keyword_county_counts, G.KEYWORD_COUNTY_COUNTS_SQL),
    (G.hourly_keyword_counts, G.HOURLY_KEYWORD_COUNTS_SQL),
    (G.profile_keyword_counts, G.PROFILE_KEYWORD_COUNTS_SQL),
    (G.per_capita_counts, G.PER_CAPITA_COUNTS_SQL),
    (G.location_coverage, G.LOCATION_COVERAGE_SQL),
    (G.county_map_classes, G.COUNTY_MAP_CLASSES_SQL),
    (G.keyword_map_classes, G.KEYWORD_MAP_CLASSES_SQL),
    (G.per_capita_map_classes, G.PER_CAPITA_MAP_CLASSES_SQL),
    (G.county_keyword_rates, G.COUNTY_KEYWORD_RATES_SQL),
    (G.multi_county_users, G.MULTI_COUNTY_USERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, root, scale, fn, sql):
    base = os.path.join(root, scale)
    assert_same_rows(fn(spark, base), sql, base)
