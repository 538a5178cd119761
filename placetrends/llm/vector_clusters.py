"""Exact k-means over vectors of whole numbers, by dictionaries of their parts.

Vectors are kept in chunks. Each chunk is cut into blocks of dimensions, and each
block is a dictionary of its distinct parts with one code per vector; nothing is
lost. A round computes the distance of each distinct part to each centroid once.
A vector's distance is the sum over its codes, and a centroid's new sum comes from
how often each part occurs in its cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.llm.corpus import read
from placetrends.llm.vectors import matrix, whole_vectors
from placetrends.session import materialize

#: Vectors in a chunk; codes then fit in 16 bits. Neighbouring blocks are joined
#: while their dictionary has at most one part per REPEATS vectors.
CHUNK, REPEATS = 2**16, 4


def dictionaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Blocks of neighbouring dimensions as (distinct parts, code of each row)."""
    blocks = []
    for column in vectors.T:
        parts, codes = np.unique(column, return_inverse=True)
        blocks.append((parts[:, None], codes))
    while True:
        joined: list[tuple[np.ndarray, np.ndarray]] = []
        for parts, codes in blocks:
            if joined and joined[-1][0].shape[1] == parts.shape[1]:
                before, before_codes = joined[-1]
                pairs, both = np.unique(before_codes * len(parts) + codes, return_inverse=True)
                if REPEATS * len(pairs) <= len(vectors):
                    joined[-1] = np.hstack([before[pairs // len(parts)], parts[pairs % len(parts)]]), both
                    continue
            joined.append((parts, codes))
        if len(joined) == len(blocks):
            return blocks
        blocks = joined


def _chunks(vectors: DataFrame) -> DataFrame:
    """``vectors`` as a written table with a row per chunk: ``ids`` and ``blocks``."""
    block = pa.struct({"width": pa.int32(), "parts": pa.binary(), "codes": pa.binary()})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def chunk() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held.clear()
            blocks = [{"width": parts.shape[1], "parts": parts.astype("<i4").tobytes(), "codes": codes.astype("<u2").tobytes()}
                      for parts, codes in dictionaries(matrix(rows.column("embedding")))]
            ids = pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column("vec_id"))
            return pa.RecordBatch.from_arrays([ids, pa.array([blocks], pa.list_(block))], ["ids", "blocks"])

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                rows = batch.slice(at, CHUNK)
                if size + rows.num_rows > CHUNK:
                    yield chunk()
                    size = 0
                if rows.num_rows:
                    held.append(rows)
                    size += rows.num_rows
        if held:
            yield chunk()

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return materialize(vectors.select("vec_id", "embedding").mapInArrow(
        pack, f"ids array<{id_type}>, blocks array<struct<width: int, parts: binary, codes: binary>>"), "vector_chunks")


def _assigned(row: dict, centroids: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
    """A chunk's blocks, and the nearest centroid of each vector with its squared distance."""
    blocks, total, at = [], np.zeros((len(centroids), len(row["ids"])), np.int64), 0
    for block in row["blocks"]:
        width = block["width"]
        parts = np.frombuffer(block["parts"], "<i4").reshape(-1, width).astype(np.int64)
        codes = np.frombuffer(block["codes"], "<u2").astype(np.int64)
        distances = ((parts - centroids[:, None, at : at + width]) ** 2).sum(axis=2)
        total += distances[:, codes]
        blocks.append((parts, codes))
        at += width
    cluster = total.argmin(axis=0)
    return blocks, cluster, total[cluster, np.arange(total.shape[1])]


def _new_centroids(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the componentwise floor of its vectors' mean."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        for batch in batches:
            for row in batch.to_pylist():
                blocks, cluster, _ = _assigned(row, centroids)
                found = [np.bincount(cluster * len(parts) + codes, minlength=k * len(parts)).reshape(k, -1) @ parts for parts, codes in blocks]
                total = np.hstack(found) if found else np.zeros((k, 0), np.int64)
                names, dimensions = np.indices(total.shape).reshape(2, -1)
                size = np.bincount(cluster, minlength=k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(dimensions), pa.array(total.ravel()), pa.array(size[names])], ["cluster", "dimension", "total", "n"])

    # Totals of all chunks may leave 64 bits, so they are added up as decimals.
    moved = chunks.mapInArrow(sums, "cluster long, dimension long, total long, n long").groupBy("cluster", "dimension").agg(
        F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0")
    new = centroids.copy()
    for row in moved.collect():  # a row per centroid and dimension
        new[row.cluster, row.dimension] = int(row.total) // row.n
    return new


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """Assigns vectors to ``k`` centroids after ``rounds`` rounds of k-means.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. Components x
    become floor(``scale`` * x), and all sums are exact. The first centroids are the
    vectors with the smallest SHA-256 of ``seed:vec_id``. Of equally near centroids
    the first is taken; one without vectors stays where it is.

    Returns two tables: ``vec_id``, ``cluster`` and ``distance`` (squared) per
    vector, and ``cluster``, ``centroid``, ``cluster_inertia`` and ``inertia`` per
    centroid. Vectors that are null, don't have ``dimensions`` components, or have
    one that is null, not finite or too large (``whole_vectors``) are left out.
    Repeated rows count as often as they occur, a null id is an id. With fewer
    vectors than ``k`` each starts a centroid; an empty table gives two empty ones.
    """
    kept = whole_vectors(vectors.select("vec_id", "embedding").where(F.size("embedding") == dimensions), scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "vec_id", "embedding").limit(k).collect()
    centroids = np.array([row.embedding for row in first], np.int64).reshape(-1, dimensions)
    chunks = _chunks(kept)
    for _ in range(rounds if first else 0):
        centroids = _new_centroids(chunks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.to_pylist()):
                _, cluster, distance = _assigned(row, centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[at].values, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = kept.schema["vec_id"].dataType.simpleString()
    assigned = materialize(chunks.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "assigned_vectors")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    table = [(c, centroid.tolist(), inertia.get(c, 0), sum(inertia.values())) for c, centroid in enumerate(centroids)]
    return assigned, vectors.sparkSession.createDataFrame(table, "cluster int, centroid array<long>, cluster_inertia long, inertia long")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``embeddings`` in eight clusters, with a digest of each one's centroid."""
    assigned, centroids = cluster_vectors(read(spark, base_dir, "embeddings", "vec_id", "embedding"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return assigned.join(F.broadcast(centroids.withColumn("centroid_sha256", digest).drop("centroid")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
