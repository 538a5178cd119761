"""Spatial joins as equi-joins on grid cells plus exact arithmetic.

Both joins work on distinct coordinates, then join back to the posts, so a
coordinate repeated by many posts is resolved once. The resolved coordinates are
written and broadcast if few enough. Otherwise those with very many posts, such as
the default position of a phone client, are joined by broadcast and only the rest by
shuffle (``session.skew_safe_join``), so no task gets all posts of one coordinate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrends.functions.geo import (
    chord_cell_size, haversine_km, point_in_ring, unit_vector_cells,
)
from placetrends.session import materialize, skew_safe_join

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _with_resolved(points: DataFrame, resolved: DataFrame, limits: dict[str, int]) -> DataFrame:
    return skew_safe_join(points, materialize(resolved, "resolved_coordinates"), ["latitude", "longitude"], **limits)


def nearest_place(points: DataFrame, gaz: DataFrame, max_km: float = 25.0, **limits: int) -> DataFrame:
    """For each row with ``latitude``/``longitude``, the gazetteer place at the
    smallest great-circle distance within ``max_km`` (ties to the lowest id),
    with its ``geonameid``, ``fips`` and ``distance_km``; rows with no place in
    range drop out.

    Points and places are bucketed into cubes on the unit sphere whose edge is
    the chord of ``max_km``; a point meets only the places of its own and the 26
    adjacent cubes, which contain every place within range. ``limits`` are those of
    ``session.skew_safe_join``.
    """
    cell = chord_cell_size(max_km)
    coords = points.select("latitude", "longitude").distinct()
    cx, cy, cz = unit_vector_cells("latitude", "longitude", cell)
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c")) for a, b, c in _OFFSETS])
    probes = coords.select(
        "latitude", "longitude", cx.alias("_x"), cy.alias("_y"), cz.alias("_z"), F.explode(offsets).alias("_o")
    ).select(
        "latitude", "longitude",
        (F.col("_x") + F.col("_o.a")).alias("cx"), (F.col("_y") + F.col("_o.b")).alias("cy"),
        (F.col("_z") + F.col("_o.c")).alias("cz"),
    )
    px, py, pz = unit_vector_cells("plat", "plon", cell)
    places = gaz.select(
        "geonameid", "fips", F.col("latitude").alias("plat"), F.col("longitude").alias("plon")
    ).select("*", px.alias("cx"), py.alias("cy"), pz.alias("cz"))
    cand = probes.join(F.broadcast(places), ["cx", "cy", "cz"]).withColumn(
        "distance_km", haversine_km("latitude", "longitude", "plat", "plon")
    ).where(F.col("distance_km") <= max_km)
    best = cand.groupBy("latitude", "longitude").agg(
        F.min(F.struct("distance_km", "geonameid", "fips")).alias("_b")
    ).select("latitude", "longitude", "_b.geonameid", "_b.fips", "_b.distance_km")
    return _with_resolved(points, best, limits)


def assign_regions(points: DataFrame, regions: DataFrame, cell_deg: float = 1.0, **limits: int) -> DataFrame:
    """For each row with ``latitude``/``longitude``, the region whose polygon
    (``ring_lon``, ``ring_lat``, planar degrees) contains the point or has it on
    its boundary; the lowest ``fips`` wins; points in no region drop out.

    Regions are listed under every grid cell their bounding box touches; a
    point meets only the regions of its cell, then the bounding box and an
    even-odd ray test decide. ``limits`` are those of ``session.skew_safe_join``.
    """
    g = float(cell_deg)
    cells = regions.select(
        "fips", "ring_lon", "ring_lat", "min_lon", "max_lon", "min_lat", "max_lat",
        F.explode(F.sequence(F.floor(F.col("min_lon") / g), F.floor(F.col("max_lon") / g))).alias("gx"),
    ).select("*", F.explode(F.sequence(F.floor(F.col("min_lat") / g), F.floor(F.col("max_lat") / g))).alias("gy"))
    coords = points.select("latitude", "longitude").distinct().select(
        "latitude", "longitude",
        F.floor(F.col("longitude") / g).alias("gx"), F.floor(F.col("latitude") / g).alias("gy"),
    )
    cand = coords.join(F.broadcast(cells), ["gx", "gy"]).where(
        F.col("longitude").between(F.col("min_lon"), F.col("max_lon"))
        & F.col("latitude").between(F.col("min_lat"), F.col("max_lat"))
        & point_in_ring("longitude", "latitude", "ring_lon", "ring_lat")
    )
    best = cand.groupBy("latitude", "longitude").agg(F.min("fips").alias("fips"))
    return _with_resolved(points, best, limits)
