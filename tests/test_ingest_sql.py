"""Feed ingest queries against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from placetrends.plans import ingest as I
from tests.compare import assert_same_rows

CASES = [
    (I.ingest_posts, I.INGEST_POSTS_SQL),
    (I.rejected_raw_lines, I.REJECTED_RAW_LINES_SQL),
    (I.append_posts_for_date, I.APPEND_POSTS_FOR_DATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, root, scale, fn, sql):
    base = os.path.join(root, scale)
    assert_same_rows(fn(spark, base), sql, base)
