"""Spherical distance, 3-D grid cells for radius joins, and point-in-polygon tests.

Spark has no spatial predicates, so the spatial joins are equi-joins on grid
cells followed by exact arithmetic in built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from placetrends.functions.text import col

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dp = p2 - p1
    dl = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius_km * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def chord_cell_size(max_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Edge of a cube cell on the unit sphere such that two points within
    ``max_km`` of each other always lie in the same or adjacent cells."""
    angle = min(max_km / radius_km, math.pi)
    return max(2.0 * math.sin(angle / 2.0), 1e-9)


def unit_vector_cells(lat, lon, cell: float) -> list[Column]:
    """Integer cube-cell coordinates of a point's unit vector. Working in 3-D
    avoids the longitude squeeze near the poles and the wrap at 180 degrees."""
    phi, lam = F.radians(col(lat)), F.radians(col(lon))
    x = F.cos(phi) * F.cos(lam)
    y = F.cos(phi) * F.sin(lam)
    z = F.sin(phi)
    return [F.floor(v / F.lit(cell)).cast("long") for v in (x, y, z)]


def point_in_ring(px, py, ring_x, ring_y) -> Column:
    """True when the planar point lies inside the ring or on its boundary
    (even-odd rule). Works for closed and unclosed rings."""
    px, py, rx, ry = col(px), col(py), col(ring_x), col(ring_y)
    n = F.size(rx)

    def step(acc, i):
        j = F.pmod(i, n) + 1
        x1, y1 = F.element_at(rx, i), F.element_at(ry, i)
        x2, y2 = F.element_at(rx, j), F.element_at(ry, j)
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        on_edge = (
            (cross == 0)
            & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
            & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
        )
        crosses = ((y1 > py) != (y2 > py)) & (
            px < (x2 - x1) * (py - y1) / (y2 - y1) + x1
        )
        return F.struct(
            (acc["inside"] != crosses).alias("inside"),
            (acc["edge"] | on_edge).alias("edge"),
        )

    init = F.struct(F.lit(False).alias("inside"), F.lit(False).alias("edge"))
    res = F.aggregate(F.sequence(F.lit(1), n), init, step)
    return F.when(n >= 1, res["inside"] | res["edge"]).otherwise(F.lit(False))
