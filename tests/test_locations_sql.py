"""Location queries against independent DuckDB statements, on a sample scale and
on the small dirty tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from placetrends.plans import locations as L
from tests.compare import assert_same_rows

CASES = [
    (L.typed_posts, L.TYPED_POSTS_SQL),
    (L.located_posts, L.LOCATED_POSTS_SQL),
    (L.us_zone_posts, L.US_ZONE_POSTS_SQL),
    (L.location_post_counts, L.LOCATION_POST_COUNTS_SQL),
    (L.location_user_counts, L.LOCATION_USER_COUNTS_SQL),
    (L.us_location_user_counts, L.US_LOCATION_USER_COUNTS_SQL),
    (L.folded_location_user_counts, L.FOLDED_LOCATION_USER_COUNTS_SQL),
    (L.total_users, L.TOTAL_USERS_SQL),
    (L.modal_time_zone, L.MODAL_TIME_ZONE_SQL),
    (L.modal_display_string, L.MODAL_DISPLAY_STRING_SQL),
    (L.location_long_tail, L.LOCATION_LONG_TAIL_SQL),
    (L.top_raw_locations, L.TOP_RAW_LOCATIONS_SQL),
    (L.keyword_tagged_posts, L.KEYWORD_TAGGED_POSTS_SQL),
    (L.gps_located_posts, L.GPS_LOCATED_POSTS_SQL),
    (L.populated_places, L.POPULATED_PLACES_SQL),
    (L.dedupe_places, L.DEDUPE_PLACES_SQL),
    (L.gazetteer, L.GAZETTEER_SQL),
    (L.place_aliases, L.PLACE_ALIASES_SQL),
    (L.largest_place_per_name, L.LARGEST_PLACE_PER_NAME_SQL),
    (L.region_blocklist, L.REGION_BLOCKLIST_SQL),
    (L.crowd_plurality, L.CROWD_PLURALITY_SQL),
    (L.crowd_consensus, L.CROWD_CONSENSUS_SQL),
    (L.match_city_state, L.MATCH_CITY_STATE_SQL),
    (L.match_city, L.MATCH_CITY_SQL),
    (L.match_crowd, L.MATCH_CROWD_SQL),
    (L.merge_mappings, L.MERGE_MAPPINGS_SQL),
    (L.drop_region_names, L.DROP_REGION_NAMES_SQL),
    (L.unique_location_mapping, L.UNIQUE_LOCATION_MAPPING_SQL),
    (L.unmatched_locations, L.UNMATCHED_LOCATIONS_SQL),
    (L.review_queue, L.REVIEW_QUEUE_SQL),
    (L.review_batch_export, L.REVIEW_BATCH_EXPORT_SQL),
    (L.county_user_counts, L.COUNTY_USER_COUNTS_SQL),
    (L.place_user_counts, L.PLACE_USER_COUNTS_SQL),
    (L.crowd_worker_quality, L.CROWD_WORKER_QUALITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, root, scale, fn, sql):
    base = os.path.join(root, scale)
    assert_same_rows(fn(spark, base), sql, base)
