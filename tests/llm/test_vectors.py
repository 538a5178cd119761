"""Hard negatives and clusters of vectors equal a brute-force version."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placetrends.llm import hard_negatives, vector_clusters
from placetrends.llm.vectors import matrix

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def made_up_vectors(n: int, size: int, seed: int) -> list[tuple]:
    """Random rows with copies, ties, and vectors that take no part."""
    draw = np.random.default_rng(seed)
    rows = [(i, (draw.integers(-8, 8, size) / 16).tolist(), int(draw.integers(0, 3)), "x") for i in range(n)]
    rows += [(n + i, rows[i][1], 2, None) for i in range(n // 4)]
    broken = [None, [None] * size, [math.nan] * size, [math.inf] * size, [1e30] * size]
    return rows + [(2 * n + i, vector, 1, None) for i, vector in enumerate(broken)] + [(3 * n, rows[0][1], None, None), (None, rows[0][1], 1, None)]


def whole(row: tuple, scale: int) -> list[int] | None:
    vector = row[1]
    if vector is None or any(x is None or not math.isfinite(x) or abs(x) > 1e20 for x in vector):
        return None
    return [math.floor(x * scale) for x in vector]


def expected_negatives(rows: list[tuple], k: int) -> list[tuple]:
    rows = [(i, np.array(v), label) for i, v, label in ((r[0], whole(r, 256), r[2]) for r in rows) if None not in (i, v, label)]
    found = []
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), i, other == label) for i, v, other in rows)
        for positive, positive_id, _ in [s for s in scored if s[2] and s[1] != anchor][:k]:
            fits = [s for s in scored if not s[2] and -80 * positive <= -100 * s[0] <= -100 * positive][:k]
            found += [(anchor, positive_id, rank + 1, i, -positive, -score) for rank, (score, i, _) in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("anchors", [7, 1000])
def test_hard_negatives(spark, monkeypatch, anchors):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "TILE", 5)
    rows = made_up_vectors(200, 11, 1)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=3)
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows, 3)


def test_hard_negatives_of_nothing(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(vectors, F.lit(True)).collect() == []


def test_repeated_anchors_and_rows_are_ranked_again(spark):
    rows = [(1, [1.0], 0, ""), (1, [1.0], 0, ""), (2, [0.5], 0, ""), (3, [0.5], 1, ""), (3, [0.5], 1, "")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1)
    expected = (1, 2, 1, 3, 128 * 256, 128 * 256), (1, 2, 2, 3, 128 * 256, 128 * 256)
    assert sorted(map(tuple, found.collect())) == sorted(expected * 2)


def test_scores_are_exact_for_any_whole_numbers():
    draw = np.random.default_rng(2)
    for size, most in [(1, 1), (8, 130), (13, 2**21), (64, 2**21)]:
        anchors, candidates = (draw.integers(-most, most, (n, size)) for n in (5, 9))
        sums = hard_negatives.subset_sums(anchors)
        assert (hard_negatives.scores(sums, *hard_negatives.bit_planes(candidates)) == anchors @ candidates.T).all()


def expected_clusters(rows: list[tuple], k: int, rounds: int, size: int) -> list[tuple]:
    rows = [(i, v) for i, v in ((r[0], whole(r, 1024)) for r in rows) if v is not None and len(v) == size]
    name = lambda row: hashlib.sha256(f"3:{'' if row[0] is None else row[0]}".encode()).hexdigest()
    centroids = [v for _, v in sorted(rows, key=name)[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in rows:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(vs) for c in zip(*vs)] if vs else old for vs, old in zip(members, centroids)]
    return sorted(((i is None, i or 0), nearest(v)[1], nearest(v)[0], tuple(centroids[nearest(v)[1]])) for i, v in rows)


def test_clusters(spark, monkeypatch):
    monkeypatch.setattr(vector_clusters, "CHUNK", 50)
    rows = made_up_vectors(150, 6, 3)
    rows += [(1000, [0.5] * 5, 1, None), (1001, [], 1, None)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(2)
    assigned, centroids = vector_clusters.cluster_vectors(vectors, k=4, rounds=5, dimensions=6)
    table = {r.cluster: r for r in centroids.collect()}
    got = [((r.vec_id is None, r.vec_id or 0), r.cluster, r.distance, tuple(table[r.cluster].centroid)) for r in assigned.collect()]
    assert sorted(got) == expected_clusters(rows, 4, 5, 6)
    for cluster, row in table.items():
        assert row.cluster_inertia == sum(g[2] for g in got if g[1] == cluster)
        assert row.inertia == sum(g[2] for g in got)


def test_few_or_no_vectors_to_cluster(spark):
    rows = [(1, [0.5, 0.25], 0, ""), (2, [0.5, 0.25], 0, ""), (3, [-0.5, 0.0], 0, "")]
    assigned, centroids = vector_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=2)
    assert centroids.count() == 3 and {r.distance for r in assigned.collect()} == {0}
    for table in vector_clusters.cluster_vectors(spark.createDataFrame([], SCHEMA)):
        assert table.collect() == []


def test_dictionaries_lose_nothing_and_join_repeated_blocks():
    vectors = np.random.default_rng(4).integers(-2, 2, (500, 7))
    blocks = vector_clusters.dictionaries(vectors)
    assert len(blocks) < 7
    assert (np.hstack([parts[codes] for parts, codes in blocks]) == vectors).all()


def test_matrix_fills_and_cuts_rows():
    lists = pa.array([[1, 2, 3], [4], []], pa.list_(pa.int32()))
    assert matrix(lists).tolist() == [[1, 2, 3], [4, 0, 0], [0, 0, 0]]
    assert matrix(lists.slice(1), 2).tolist() == [[4, 0], [0, 0]]
