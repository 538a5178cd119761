"""Forecasts with and without phrases, against a DuckDB statement and on small rows that
are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from placetrends.operators import forecasts
from placetrends.plans.forecasts import FORECAST_GAIN_SQL, forecast_gain
from tests.compare import assert_same_rows

COUNTS = "phrase string, date date, hour int, fips string, count long"
INDICATORS = "fips string, period date, unemployment_rate double, labor_force long"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, root, scratch, scale):
    base = os.path.join(root, scale)
    rows = forecast_gain(spark, base, out_dir=scratch)
    assert rows.count()
    assert_same_rows(rows, FORECAST_GAIN_SQL, base, tol=1e-7)
    assert spark.read.parquet(f"{scratch}/report").count() == 1
    assert spark.read.parquet(f"{scratch}/phrases").groupBy("fold").count().where("count > 5").count() == 0


def test_a_phrase_that_tells_all(spark):
    counts, values = [], []
    for n in range(25):
        jobs = n * n % 7
        counts += [("job", None, 0, f"{n:05}", jobs), ("day", None, 0, f"{n:05}", 100 - jobs)]
        h = 3.0 + n % 4
        values += [(f"{n:05}", dt.date(2026, 1, 1), h, 10), (f"{n:05}", dt.date(2026, 2, 1), 1 + 0.5 * h + 0.2 * jobs, 10)]
    frames = spark.createDataFrame([c for c in counts if c[4]], COUNTS), spark.createDataFrame(values, INDICATORS)
    rows, phrases = forecasts.forecast_gain(*frames, k=1)
    assert {r["phrase"] for r in phrases.collect()} == {"job"}
    got = rows.collect()
    assert len(got) == 25 and max(abs(r["with_phrases"] - r["actual"]) for r in got) < 1e-9 < max(abs(r["from_history"] - r["actual"]) for r in got)
    assert forecasts.forecast_gain(frames[0].limit(0), frames[1])[0].count() == 0
