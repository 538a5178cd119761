"""Whether what people post improves a forecast over the indicator's own history, tested
on counties that the forecast hasn't seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetrends.operators.trends import county_phrase_share, indicator_values
from placetrends.session import materialize

FOLDS = 5


def county_folds(counts: DataFrame, indicators: DataFrame, period: str, column: str = "unemployment_rate") -> DataFrame:
    """Counties with mentions and a value for ``period`` (``y``) and the month before
    (``h``), dealt to folds in order of ``fips``. One window numbers them all, since there
    are only as many as the country has counties."""
    before = F.add_months(F.lit(period).cast("date"), -1).cast("string")
    values = indicator_values(indicators, period, column).join(indicator_values(indicators, before, column).withColumnRenamed("y", "h"), "fips")
    number = F.row_number().over(Window.orderBy("fips")) - 1
    return values.join(counts.select("fips").distinct(), "fips", "left_semi").withColumn("fold", (number % FOLDS).cast("int"))


def other_folds(counties: DataFrame) -> DataFrame:
    """Each county once for every fold, ``test``, whose forecast learns from it."""
    return counties.withColumn("test", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))).where(F.col("test") != F.col("fold"))


def history_fits(train: DataFrame) -> DataFrame:
    """Least squares of y = a + b h per fold; none where all ``h`` are equal."""
    b = F.covar_pop("y", "h") / F.nullif(F.var_pop("h"), F.lit(0.0))
    return train.groupBy("test").agg((F.avg("y") - b * F.avg("h")).alias("a"), b.alias("b"), (F.min("h") < F.max("h")).alias("_one")).where("_one").drop("_one")


def phrase_fits(train: DataFrame) -> DataFrame:
    """Least squares of y = c + d h + g x per fold; none where it isn't unique."""
    hh, xx, hx = F.var_pop("h"), F.var_pop("x"), F.covar_pop("h", "x")
    hy, xy = F.covar_pop("h", "y"), F.covar_pop("x", "y")
    free = hh * xx - hx * hx
    d, g = (hy * xx - xy * hx) / F.nullif(free, F.lit(0.0)), (xy * hh - hy * hx) / F.nullif(free, F.lit(0.0))
    return train.groupBy("test").agg(
        (F.avg("y") - d * F.avg("h") - g * F.avg("x")).alias("c"), d.alias("d"), g.alias("g"), (free > 1e-12 * hh * xx).alias("_one")).where("_one").drop("_one")


def telling_phrases(share: DataFrame, residuals: DataFrame, k: int, min_count: int) -> DataFrame:
    """Per fold, the ``k`` phrases whose local share correlates most with what history
    leaves unexplained. Counties without a phrase add 0 to its sums, so none is listed
    for them. Correlations that agree to ten digits are ties, which go by phrase."""
    kept = share.groupBy("phrase").agg(F.sum("count").alias("_all")).where(F.col("_all") >= min_count).select("phrase")
    size = residuals.groupBy("test").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("e") * F.col("e")).alias("ee"))
    x = share.join(kept, "phrase", "left_semi").join(F.broadcast(residuals), "fips")
    sums = x.groupBy("test", "phrase").agg(
        F.sum("share").alias("sx"), F.sum(F.col("share") * F.col("share")).alias("sxx"), F.sum(F.col("share") * F.col("e")).alias("sxe"),
        F.count(F.lit(1)).alias("m"), F.min("share").alias("least"), F.max("share").alias("most")).join(F.broadcast(size), "test")
    varies = ((F.col("m") < F.col("n")) | (F.col("least") < F.col("most"))) & (F.col("ee") > 0)
    # Residuals have mean 0, so their products with the share need no centring.
    r = F.col("sxe") / F.sqrt((F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")) * F.col("ee"))
    best = Window.partitionBy("test").orderBy(F.desc("r"), "phrase")
    return sums.where(varies).select("test", "phrase", F.round(r, 10).alias("r")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def forecast_gain(counts: DataFrame, indicators: DataFrame, period: str = "2026-02-01", k: int = 5,
                  min_count: int = 20) -> tuple[DataFrame, DataFrame]:
    """``(forecasts, phrases)``: per county its fold, the ``actual`` value and both
    forecasts, ``from_history`` and ``with_phrases``; and the phrases chosen per fold.
    Folds for which a fit isn't unique give no forecasts."""
    counties = materialize(county_folds(counts, indicators, period), "county_folds")
    share = county_phrase_share(counts)
    train, history = other_folds(counties), history_fits(other_folds(counties))
    residuals = train.join(F.broadcast(history), "test").select("test", "fips", (F.col("y") - F.col("a") - F.col("b") * F.col("h")).alias("e"))
    phrases = materialize(telling_phrases(share, residuals, k, min_count), "telling_phrases")
    x = share.join(F.broadcast(phrases.select("test", "phrase")), "phrase").groupBy("test", "fips").agg(F.sum("share").alias("x"))
    x = materialize(x, "phrase_shares")
    fits = phrase_fits(train.join(x, ["test", "fips"], "left").fillna(0.0, ["x"]))
    tested = counties.withColumn("test", F.col("fold")).join(x, ["test", "fips"], "left").fillna(0.0, ["x"])
    forecasts = tested.join(F.broadcast(history), "test").join(F.broadcast(fits), "test").select(
        "fips", "fold", F.col("y").alias("actual"), (F.col("a") + F.col("b") * F.col("h")).alias("from_history"),
        (F.col("c") + F.col("d") * F.col("h") + F.col("g") * F.col("x")).alias("with_phrases"))
    return forecasts, phrases.select(F.col("test").alias("fold"), "rank", "phrase", "r")


def forecast_report(forecasts: DataFrame, weights: DataFrame) -> DataFrame:
    """One row: the mean absolute error of both forecasts, and the national actual and
    forecast values. ``weights`` has each county's labor force as ``y``."""
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual"))).alias(f"{c}_error")
    national = lambda c: (F.sum(F.col(c) * F.col("y")) / F.sum("y")).alias(f"national_{c}")
    names = ("from_history", "with_phrases")
    return forecasts.join(weights, "fips", "left").agg(*map(error, names), *map(national, ("actual", *names)))
