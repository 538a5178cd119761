"""Choropleth binning: eight log-scale colour classes per county map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrends.functions.colors import PALETTE, color_class, palette_color

MAP_COLUMNS = ["fips", "label", "count", "color_class", "color"]


def county_classes(counts: DataFrame, regions: DataFrame, value: str = "count",
                   palette=PALETTE) -> DataFrame:
    """One row per map region: its count (0 when absent), class, colour and a
    ``name (count)`` label. Duplicate counts for a county are summed; the scale's
    min and max come from the counts before zero-filling, so counties off the
    map still set the scale."""
    summed = counts.groupBy("fips").agg(F.sum(value).cast("long").alias("_c"))
    scale = summed.agg(F.struct(F.min("_c").alias("lo"), F.max("_c").alias("hi"))).scalar()
    base = regions.select("fips", "name").join(summed, "fips", "left")
    return _classify(base.withColumn("_s", scale), palette).select(*MAP_COLUMNS)


def grouped_county_classes(counts: DataFrame, regions: DataFrame, group: str, groups,
                           value: str = "count", palette=PALETTE) -> DataFrame:
    """``county_classes`` for each value of ``group`` on its own scale, in one job.
    ``groups`` lists the group values (a parameter, so bounded); values without
    counts give no rows."""
    summed = counts.groupBy(group, "fips").agg(F.sum(value).cast("long").alias("_c"))
    scale = summed.groupBy(group).agg(F.struct(F.min("_c").alias("lo"), F.max("_c").alias("hi")).alias("_s"))
    base = regions.select(
        "fips", "name", F.explode(F.array(*[F.lit(g) for g in groups])).alias(group)
    )
    base = base.join(F.broadcast(scale), group).join(summed, [group, "fips"], "left")
    return _classify(base, palette).select(group, *MAP_COLUMNS)


def _classify(df: DataFrame, palette) -> DataFrame:
    count = F.coalesce(F.col("_c"), F.lit(0)).cast("long")
    cls = color_class(count, F.col("_s.lo"), F.col("_s.hi"))
    return df.select(
        "*",
        count.alias("count"),
        cls.alias("color_class"),
        palette_color(cls, tuple(palette)).alias("color"),
        F.concat(F.col("name"), F.lit(" ("), count.cast("string"), F.lit(")")).alias("label"),
    )
