"""Queries over the phrase fact table (phrase, date, hour, fips, count).

Global totals enter as scalar subqueries; per-county totals are bounded by the
number of counties and are broadcast; per-phrase totals use a window partitioned
by phrase, whose partitions hold at most one row per county.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetrends.functions.colors import color_class

# Greeting groups of the sleep-cycle map: label -> phrases.
SLEEP_CYCLE_GROUPS = {"morning": ["good morning"], "night": ["goodnight", "good night"]}


def phrase_daily_series(counts: DataFrame, phrases=("snow day",)) -> DataFrame:
    """Daily totals of the listed phrases, in date order; empty days absent."""
    return (
        counts.where(F.col("phrase").isin(list(phrases)))
        .groupBy("date").agg(F.sum("count").cast("long").alias("count"))
        .where(F.col("count") > 0)
        .orderBy("date")
    )


def sleep_cycle_profile(counts: DataFrame, groups=SLEEP_CYCLE_GROUPS) -> DataFrame:
    """Hour-of-day totals per (label, hour, fips) over all dates."""
    labels = F.array_compact(F.array(*[
        F.when(F.col("phrase").isin(list(ps)), F.lit(label)) for label, ps in groups.items()
    ]))
    return (
        counts.select("hour", "fips", "count", F.explode(labels).alias("label"))
        .groupBy("label", "hour", "fips").agg(F.sum("count").cast("long").alias("count"))
        .where(F.col("count") > 0)
    )


def phrase_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("phrase").agg(F.sum("count").cast("long").alias("count"))


def top_phrases(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` phrases with the most mentions; ties by phrase."""
    return phrase_totals(counts).orderBy(F.desc("count"), F.asc("phrase")).limit(k)


def phrase_county_totals(counts: DataFrame, pattern: str = "snow") -> DataFrame:
    """Mentions per county of all phrases matching ``pattern`` (grams, not posts)."""
    return (
        counts.where(F.col("phrase").rlike(pattern))
        .groupBy("fips").agg(F.sum("count").cast("long").alias("count"))
        .where(F.col("count") > 0)
        .orderBy(F.desc("count"), F.asc("fips"))
    )


def trend_frames(counts: DataFrame, k: int = 100) -> DataFrame:
    """Colour class of every fact row of the top ``k`` phrases, one scale per
    phrase. The top list and the per-phrase scales have ``k`` rows, so both are
    broadcast; the fact rows are never sorted or shuffled by phrase."""
    top = F.broadcast(top_phrases(counts, k).select("phrase"))
    rows = counts.join(top, "phrase", "left_semi")
    scale = rows.groupBy("phrase").agg(F.min("count").alias("_lo"), F.max("count").alias("_hi"))
    return rows.join(F.broadcast(scale), "phrase").select(
        "phrase", "date", "hour", "fips", "count",
        color_class(F.col("count"), F.col("_lo"), F.col("_hi")).alias("color_class"),
    )


def phrase_county_matrix(counts: DataFrame) -> DataFrame:
    """c(p,f), c(p), c(f) and N: per (phrase, fips) totals with the phrase's and
    the county's totals and the grand total."""
    pf = counts.groupBy("phrase", "fips").agg(F.sum("count").cast("long").alias("c_pf"))
    cf = pf.groupBy("fips").agg(F.sum("c_pf").cast("long").alias("c_f"))
    n = cf.agg(F.sum("c_f").cast("long")).scalar()
    return (
        pf.withColumn("c_p", F.sum("c_pf").over(Window.partitionBy("phrase")).cast("long"))
        .join(F.broadcast(cf), "fips")
        .withColumn("n_all", n)
    )


def spatial_divergence(counts: DataFrame, min_count: int = 20) -> DataFrame:
    """Kullback-Leibler divergence of each phrase's county distribution from
    that of all phrases; 0 for a phrase spread like everything else."""
    m = phrase_county_matrix(counts).where(F.col("c_p") >= min_count)
    p = F.col("c_pf") / F.col("c_p")
    q = F.col("c_f") / F.col("n_all")
    return m.groupBy("phrase").agg(
        F.first("c_p").alias("total"),
        F.count(F.lit(1)).alias("counties"),
        F.greatest(F.sum(p * F.log(p / q)), F.lit(0.0)).alias("divergence"),
    )


def county_top_phrases(counts: DataFrame, k: int = 10, min_count: int = 20) -> DataFrame:
    """Per county, the ``k`` phrases with the highest pointwise mutual
    information ln(c(p,f) N / (c(p) c(f)))."""
    m = phrase_county_matrix(counts).where(F.col("c_p") >= min_count)
    pmi = F.log((F.col("c_pf") / F.col("c_p")) * (F.col("n_all") / F.col("c_f")))
    scored = m.select("fips", "phrase", F.col("c_pf").alias("count"), pmi.alias("pmi"))
    w = Window.partitionBy("fips").orderBy(F.desc("pmi"), F.desc("count"), F.asc("phrase"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("fips", "rank", "phrase", "count", "pmi")
    )


def county_phrase_share(counts: DataFrame) -> DataFrame:
    """Each phrase's share of all phrase mentions in a county."""
    pf = counts.groupBy("phrase", "fips").agg(F.sum("count").cast("long").alias("count"))
    cf = pf.groupBy("fips").agg(F.sum("count").cast("long").alias("county_total"))
    return pf.join(F.broadcast(cf), "fips").select(
        "phrase", "fips", "count", "county_total",
        (F.col("count") / F.col("county_total")).alias("share"),
    )


def indicator_values(indicators: DataFrame, period: str, column: str = "unemployment_rate") -> DataFrame:
    """One non-null value per county for ``period`` (copies collapse)."""
    return (
        indicators.where((F.col("period") == F.lit(period).cast("date")) & F.col(column).isNotNull())
        .groupBy("fips").agg(F.first(column).alias("y"))
    )


def phrase_indicator_correlation(counts: DataFrame, indicators: DataFrame,
                                 period: str = "2026-02-01", min_count: int = 20,
                                 column: str = "unemployment_rate") -> DataFrame:
    """Pearson r across counties between a phrase's local share (0 where the
    phrase is absent) and an indicator.

    Absent counties contribute 0 to every sum of x, so r comes from sums over
    the rows that exist: no dense phrase-by-county table is built.
    """
    share = county_phrase_share(counts)
    totals = share.groupBy("fips").agg(F.first("county_total").alias("c_f"))
    ys = indicator_values(indicators, period, column).join(totals.where(F.col("c_f") > 0), "fips")
    stats = ys.agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("ybar"),
        F.min("y").alias("ymin"), F.max("y").alias("ymax"),
    )).scalar()
    ys = ys.withColumn("_s", stats)
    ys = ys.select("fips", "y", "_s", (F.col("y") - F.col("_s.ybar")).alias("dy"))
    syy = ys.agg(F.sum(F.col("dy") * F.col("dy"))).scalar()
    phrases = share.groupBy("phrase").agg(F.sum("count").alias("c_p")).where(F.col("c_p") >= min_count)
    x = share.join(phrases.select("phrase"), "phrase", "left_semi").join(F.broadcast(ys), "fips")
    sums = x.groupBy("phrase").agg(
        F.sum("share").alias("sx"), F.sum(F.col("share") * F.col("share")).alias("sxx"),
        F.sum(F.col("share") * F.col("dy")).alias("sxdy"), F.count(F.lit(1)).alias("m"),
        F.min("share").alias("xmin"), F.max("share").alias("xmax"),
    )
    rows = phrases.select("phrase").join(sums, "phrase", "left").withColumn("_s", stats)
    n = F.col("_s.n")
    m = F.coalesce(F.col("m"), F.lit(0))
    x_const = (m == 0) | ((m == n) & (F.col("xmin") == F.col("xmax")))
    y_const = F.col("_s.ymin") == F.col("_s.ymax")
    var_x = F.col("sxx") - F.col("sx") * F.col("sx") / n
    r = F.col("sxdy") / F.sqrt(var_x * syy)
    r = F.when((n >= 3) & ~x_const & ~y_const & (var_x > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    return rows.select("phrase", n.cast("long").alias("n"), r.alias("r"))


def nowcast_indicator(counts: DataFrame, indicators: DataFrame, k: int = 5,
                      train_period: str = "2026-01-01", score_period: str = "2026-02-01",
                      min_count: int = 20, column: str = "unemployment_rate"):
    """Fit indicator = a + b x on ``train_period``, where x is a county's
    combined share of the ``k`` phrases best correlated with the indicator,
    and predict every county with phrase mentions.

    Returns ``(predictions, model)``: predictions has fips, x, predicted,
    actual (the ``score_period`` value); model has one row with the chosen
    phrases, a, b and the number of training counties.
    """
    corr = phrase_indicator_correlation(counts, indicators, train_period, min_count, column)
    chosen = corr.where(F.col("r").isNotNull()).orderBy(F.desc("r"), F.asc("phrase")).limit(k)
    share = county_phrase_share(counts)
    totals = share.groupBy("fips").agg(F.first("county_total").alias("c_f")).where(F.col("c_f") > 0)
    xs = share.join(F.broadcast(chosen.select("phrase")), "phrase", "left_semi").groupBy("fips").agg(
        F.sum("share").alias("_x")
    )
    xf = totals.join(xs, "fips", "left").select("fips", F.coalesce("_x", F.lit(0.0)).alias("x"))
    train = xf.join(indicator_values(indicators, train_period, column), "fips")
    fit = train.agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("xbar"), F.avg("y").alias("ybar"),
        F.min("x").alias("xmin"), F.max("x").alias("xmax"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"),
    )
    ok = (F.col("n") >= 2) & (F.col("xmin") != F.col("xmax")) & (F.col("vx") > 0)
    b = F.col("cxy") / F.col("vx")
    model = fit.where(ok).select(
        (F.col("ybar") - b * F.col("xbar")).alias("a"), b.alias("b"), F.col("n").alias("training_counties"),
    )
    phrase_list = chosen.agg(F.sort_array(F.collect_list("phrase")).alias("phrases"))
    coef = model.select(F.struct("a", "b")).scalar()
    actual = indicator_values(indicators, score_period, column).withColumnRenamed("y", "actual")
    preds = (
        xf.withColumn("_m", coef).where(F.col("_m").isNotNull())
        .join(actual, "fips", "left")
        .select("fips", "x", (F.col("_m.a") + F.col("_m.b") * F.col("x")).alias("predicted"), "actual")
    )
    report = model.withColumn("phrases", phrase_list.select("phrases").scalar())
    return preds, report


def phrase_burst_hours(counts: DataFrame, factor: float = 3.0, min_count: int = 1,
                       window_hours: int = 24) -> DataFrame:
    """Hours in which a phrase's count in a county is at least ``min_count``
    and more than ``factor`` times its mean hourly count over the previous
    ``window_hours`` hours (hours without mentions count as 0).

    A range frame over the hour index, partitioned by (phrase, fips): each
    partition holds at most one row per hour of the data's time span.
    """
    hour_index = (F.unix_date("date").cast("long") * 24 + F.col("hour")).alias("_h")
    rows = counts.select("phrase", "fips", "date", "hour", "count", hour_index)
    w = Window.partitionBy("phrase", "fips").orderBy("_h").rangeBetween(-window_hours, -1)
    baseline = F.coalesce(F.sum("count").over(w), F.lit(0)) / float(window_hours)
    return (
        rows.withColumn("baseline", baseline)
        .where((F.col("count") >= min_count) & (F.col("count") > factor * F.col("baseline")))
        .select("phrase", "fips", "date", "hour", "count", "baseline")
    )


def phrase_rank_changes(counts: DataFrame) -> DataFrame:
    """Each phrase's rank by mentions on each date, and how many ranks it rose
    since the calendar day before. Equal counts share a rank.

    Ranks come from the distinct counts of a date, of which there are few however
    many phrases it has, so no task sorts a whole day."""
    daily = counts.groupBy("phrase", "date").agg(F.sum("count").cast("long").alias("count")).where("count > 0")
    levels = daily.groupBy("date", "count").agg(F.count(F.lit(1)).alias("_phrases"))
    above = Window.partitionBy("date").orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select("date", "count", (F.coalesce(F.sum("_phrases").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    days = Window.partitionBy("phrase").orderBy("date")
    day_before = F.lag("date").over(days) == F.date_sub("date", 1)
    return daily.join(ranks, ["date", "count"]).withColumn(
        "previous_rank", F.when(day_before, F.lag("rank").over(days))
    ).select("phrase", "date", "count", "rank", "previous_rank", (F.col("previous_rank") - F.col("rank")).alias("rank_change"))


def adjoining_regions(regions: DataFrame) -> DataFrame:
    """Ordered pairs (``fips``, ``other``) of regions whose bounding boxes overlap or
    touch. Such boxes share a one-degree cell, on which they are joined."""
    span = lambda low, high: F.explode(F.sequence(F.floor(low), F.floor(high)))
    boxes = regions.select("fips", "min_lon", "max_lon", "min_lat", "max_lat", span("min_lon", "max_lon").alias("x")).select(
        "*", span("min_lat", "max_lat").alias("y"))
    other = boxes.select("x", "y", *[F.col(c).alias(f"_{c}") for c in boxes.columns[:5]])
    return boxes.join(other, ["x", "y"]).where(
        (F.col("fips") != F.col("_fips"))
        & (F.col("min_lon") <= F.col("_max_lon")) & (F.col("_min_lon") <= F.col("max_lon"))
        & (F.col("min_lat") <= F.col("_max_lat")) & (F.col("_min_lat") <= F.col("max_lat"))
    ).select("fips", F.col("_fips").alias("other")).distinct()


def phrase_clustering(counts: DataFrame, regions: DataFrame, min_count: int = 20) -> DataFrame:
    """Moran's I of each phrase's share of local mentions over adjoining counties:
    near 1 when counties that favour a phrase adjoin, near 0 when they are scattered.

    Counties without the phrase add to the sums only through its mean, so they are
    never listed. Null when no counties adjoin or all shares are equal."""
    share = county_phrase_share(counts)
    counties = share.select("fips").distinct().join(regions, "fips")
    pairs = adjoining_regions(counties)
    degrees = counties.select("fips").join(pairs.groupBy("fips").agg(F.count(F.lit(1)).alias("degree")), "fips", "left").fillna(0, ["degree"])
    totals = share.groupBy("phrase").agg(F.sum("count").cast("long").alias("total")).where(F.col("total") >= min_count)
    x = share.join(totals, "phrase", "left_semi").join(F.broadcast(degrees), "fips").select("phrase", "fips", "share", "degree")
    products = (
        x.join(F.broadcast(pairs), "fips").select("phrase", F.col("other").alias("fips"), F.col("share").alias("_near"))
        .join(x, ["phrase", "fips"]).groupBy("phrase").agg(F.sum(F.col("share") * F.col("_near")).alias("sxy")))
    sums = x.groupBy("phrase").agg(
        F.sum("share").alias("sx"), F.sum(F.col("share") * F.col("share")).alias("sxx"),
        F.sum(F.col("share") * F.col("degree")).alias("sxd"), F.count(F.lit(1)).alias("listed"),
        F.min("share").alias("least"), F.max("share").alias("most"))
    size = degrees.agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum("degree").alias("w"))).scalar()
    n, w, mean = F.col("_size.n"), F.col("_size.w"), F.col("sx") / F.col("_size.n")
    cross = F.coalesce("sxy", F.lit(0.0)) - 2 * mean * F.col("sxd") + mean * mean * w
    spread = F.col("sxx") - F.col("sx") * mean
    varies = (F.col("listed") < n) | (F.col("least") < F.col("most"))
    moran = F.when((w > 0) & varies & (spread > 0), n / w * cross / spread)
    return totals.join(sums, "phrase", "left").join(products, "phrase", "left").withColumn("_size", size).select(
        "phrase", "total", moran.alias("moran_i"))
