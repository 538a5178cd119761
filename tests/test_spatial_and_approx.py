"""Spatial joins against brute force, approximate counts against exact ones,
and the heavy-hitter summary against its error bound."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from placetrends.operators import heavy_hitters, spatial
from placetrends.plans import geocoding, locations, phrases, spatial as spatial_plans
from placetrends.plans.standardize import Standardization


def _haversine(lat1, lon1, lat2, lon2, r=6371.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(a)))


def test_nearest_place_equals_brute_force(spark, root):
    base = os.path.join(root, "sf0.01")
    got = {(r["tweet_id"], r["latitude"], r["longitude"]): (r["geonameid"], r["distance_km"])
           for r in spatial_plans.nearest_place(spark, base).collect()}
    gaz = [(r["geonameid"], r["latitude"], r["longitude"]) for r in Standardization(spark, base).gaz.collect()]
    points = locations.gps_located_posts(spark, base).collect()
    want = {}
    for p in points:
        best = min(((_haversine(p["latitude"], p["longitude"], la, lo), g) for g, la, lo in gaz))
        if best[0] <= 25.0:
            want[(p["tweet_id"], p["latitude"], p["longitude"])] = (best[1], best[0])
    assert got.keys() == want.keys()
    for k, (g, d) in want.items():
        assert got[k][0] == g and abs(got[k][1] - d) < 1e-6


def test_nearest_place_near_pole_and_date_line(spark):
    # Made-up places and points at the date line and near the pole.
    gaz = spark.createDataFrame(
        [(1, 10.0, 179.95, "A"), (2, 10.0, -179.95, "B"), (3, 89.9, 0.0, "C"), (4, 89.9, 120.0, "D")],
        "geonameid long, latitude double, longitude double, fips string")
    pts = spark.createDataFrame([(1, 10.0, -179.99), (2, 89.95, 100.0), (3, 0.0, 0.0)],
                                "tweet_id long, latitude double, longitude double")
    got = {r["tweet_id"]: r["geonameid"] for r in spatial.nearest_place(pts, gaz, 25.0).collect()}
    assert got == {1: 2, 2: 4}


def test_hot_coordinates_resolve_as_others(spark, root):
    base = os.path.join(root, "sf0.01")
    run = Standardization(spark, base)
    points = locations.gps_located_posts(spark, base).select("tweet_id", "latitude", "longitude")
    points = points.unionByName(points.orderBy("tweet_id").limit(1).crossJoin(spark.range(50)).drop("id"))
    limits = {"max_broadcast_rows": 1, "hot_key_rows": 20}
    for join, table in ((spatial.nearest_place, run.gaz), (spatial.assign_regions, run.tables.map_regions)):
        plain, split = join(points, table), join(points, table, **limits)
        assert plain.columns == split.columns
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))


def _inside(px, py, xs, ys):
    n = len(xs)
    inside = False
    for i in range(n):
        x1, y1, x2, y2 = xs[i], ys[i], xs[(i + 1) % n], ys[(i + 1) % n]
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
            return True
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def test_assign_regions_equals_brute_force(spark, root):
    base = os.path.join(root, "sf0.01")
    regions = [(r["fips"], r["ring_lon"], r["ring_lat"])
               for r in spark.read.parquet(os.path.join(base, "map_regions.parquet")).collect()]
    points = locations.gps_located_posts(spark, base).collect()
    want = {}
    for p in points:
        hits = sorted(f for f, xs, ys in regions if _inside(p["longitude"], p["latitude"], xs, ys))
        if hits:
            want[p["tweet_id"]] = hits[0]
    got = {r["tweet_id"]: r["fips"] for r in spatial_plans.assign_regions(spark, base).collect()}
    assert got == want


def test_assign_regions_boundary_and_overlap(spark):
    # Made-up unit squares sharing an edge: a point on the shared edge goes to the lower fips.
    regions = spark.createDataFrame([
        ("02", [0.0, 1.0, 1.0, 0.0, 0.0], [0.0, 0.0, 1.0, 1.0, 0.0], 0.0, 0.0, 1.0, 1.0),
        ("01", [1.0, 2.0, 2.0, 1.0, 1.0], [0.0, 0.0, 1.0, 1.0, 0.0], 1.0, 0.0, 2.0, 1.0),
    ], "fips string, ring_lon array<double>, ring_lat array<double>, min_lon double, min_lat double, max_lon double, max_lat double")
    pts = spark.createDataFrame([(1, 0.5, 1.0), (2, 0.5, 0.5), (3, 0.5, 5.0), (4, 0.0, 1.0)],
                                "tweet_id long, latitude double, longitude double")
    got = {r["tweet_id"]: r["fips"] for r in spatial.assign_regions(pts, regions).collect()}
    assert got == {1: "01", 2: "02", 4: "01"}


def _within(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact) and est >= 1


def test_approx_location_user_counts(spark, root):
    base = os.path.join(root, "sf0.1")
    exact = {r["location"]: r["user_count"] for r in locations.folded_location_user_counts(spark, base).collect()}
    est = {r["location"]: r["user_count"] for r in locations.approx_location_user_counts(spark, base).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k]) for k in exact)


def test_approx_county_user_counts(spark, root):
    base = os.path.join(root, "sf0.01")
    geo = geocoding.geocoded(spark, base).where(F.col("fips").isNotNull() & F.col("user_id").isNotNull())
    exact = {r["fips"]: r["n"] for r in geo.groupBy("fips").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r["fips"]: r["users"] for r in geocoding.approx_county_user_counts(spark, base).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k]) for k in exact)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_misra_gries_bound(spark, seed):
    rng = random.Random(seed)
    # Made-up skewed weights: a few heavy phrases over a long tail.
    rows = [(f"p{int(rng.paretovariate(1.2))}", rng.randint(1, 5)) for _ in range(20000)]
    df = spark.createDataFrame(rows, "phrase string, count long").repartition(16)
    exact = {}
    for p, c in rows:
        exact[p] = exact.get(p, 0) + c
    n = sum(exact.values())
    eps = 0.001
    est = {r["phrase"]: r["count"] for r in heavy_hitters.misra_gries(df, eps).collect()}
    assert all(0 <= exact[p] - e <= eps * n for p, e in est.items())
    assert all(exact[p] <= eps * n for p in exact if p not in est)


def test_approx_top_phrases_error_bounds(spark, root):
    base = os.path.join(root, "sf0.01")
    fact = phrases.phrase_fact(spark, base)
    exact = {r["phrase"]: r["count"] for r in fact.groupBy("phrase").agg(F.sum("count").alias("count")).collect()}
    n = sum(exact.values())
    k = 100
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    got = {r["phrase"]: r["count"] for r in heavy_hitters.approx_top_phrases(fact, k).collect()}
    assert len(got) == min(k, len(exact))
    assert all(abs(e - exact[p]) <= 0.001 * n for p, e in got.items())
    assert all(p in got for p, c in exact.items() if c >= kth + 0.002 * n)
