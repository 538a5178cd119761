"""Forecasts of county unemployment from its history and from phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placetrends.operators import forecasts
from placetrends.operators.trends import indicator_values
from placetrends.plans.phrases import PHRASE_CTES, phrase_fact
from placetrends.session import run_dir
from placetrends.sources.tables import Tables


def forecast_gain(spark: SparkSession, base_dir: str, period: str = "2026-02-01", k: int = 5, min_count: int = 20,
                  stored: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Forecasts per county with and without phrases. Writes them, the phrases chosen per
    fold, and a report of errors and national rates under ``out_dir``. ``stored`` names a
    phrase fact table of an earlier run."""
    indicators = Tables(spark, base_dir).county_indicators
    out = out_dir or run_dir(spark, "forecast_gain")
    rows, phrases = forecasts.forecast_gain(phrase_fact(spark, base_dir, stored), indicators, period, k, min_count)
    rows.write.mode("overwrite").parquet(f"{out}/forecasts")
    phrases.write.mode("overwrite").parquet(f"{out}/phrases")
    written = spark.read.parquet(f"{out}/forecasts")
    forecasts.forecast_report(written, indicator_values(indicators, period, "labor_force")).write.mode("overwrite").parquet(f"{out}/report")
    return written


# DuckDB statement over the input tables (views under their own names), in dense form:
# every phrase against every county, zeros filled.
FORECAST_GAIN_SQL = PHRASE_CTES + """
, v AS (SELECT fips, period, first(unemployment_rate) AS v FROM county_indicators WHERE unemployment_rate IS NOT NULL GROUP BY ALL),
c AS (SELECT y.fips, y.v AS y, h.v AS h, CAST((row_number() OVER (ORDER BY y.fips) - 1) % 5 AS INTEGER) AS fold
      FROM v y JOIN v h ON y.fips = h.fips WHERE y.period = DATE '2026-02-01' AND h.period = DATE '2026-01-01'
      AND y.fips IN (SELECT fips FROM cf)),
train AS (SELECT k, c.* FROM (SELECT unnest([0, 1, 2, 3, 4]) AS k) JOIN c ON fold <> k),
f1 AS (SELECT k, regr_intercept(y, h) AS a, regr_slope(y, h) AS b FROM train GROUP BY k HAVING min(h) < max(h)),
res AS (SELECT t.k, t.fips, y - a - b * h AS e FROM train t JOIN f1 ON t.k = f1.k),
dense AS (SELECT k, cp.phrase, e, coalesce(s.share, 0) AS x FROM res CROSS JOIN cp
          LEFT JOIN share s ON s.phrase = cp.phrase AND s.fips = res.fips WHERE c_p >= 20),
r AS (SELECT k, phrase, round(corr(x, e), 10) AS r FROM dense GROUP BY ALL HAVING min(x) < max(x)),
top AS (SELECT k, phrase FROM r QUALIFY row_number() OVER (PARTITION BY k ORDER BY r DESC, phrase) <= 5),
sx AS (SELECT k, fips, sum(share) AS x FROM top JOIN share ON top.phrase = share.phrase GROUP BY ALL),
t2 AS (SELECT t.*, coalesce(x, 0) AS x FROM train t LEFT JOIN sx ON t.k = sx.k AND t.fips = sx.fips),
m AS (SELECT k, avg(y) AS my, avg(h) AS mh, avg(x) AS mx, var_pop(h) AS hh, var_pop(x) AS xx, covar_pop(h, x) AS hx,
             covar_pop(h, y) AS hy, covar_pop(x, y) AS xy FROM t2 GROUP BY k),
f2 AS (SELECT *, (hy * xx - xy * hx) / (hh * xx - hx * hx) AS d, (xy * hh - hy * hx) / (hh * xx - hx * hx) AS g
       FROM m WHERE hh * xx - hx * hx > 1e-12 * hh * xx)
SELECT c.fips, c.fold, c.y, a + b * c.h, my + d * (c.h - mh) + g * (coalesce(sx.x, 0) - mx)
FROM c JOIN f1 ON c.fold = f1.k JOIN f2 ON c.fold = f2.k LEFT JOIN sx ON sx.k = c.fold AND sx.fips = c.fips
"""
