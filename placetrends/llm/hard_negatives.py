"""Hard negatives: rows of another label that resemble an anchor nearly as much as
its own kind does.

All scores are exact inner products of whole numbers. An anchor's components are
taken eight at a time; a table holds the sum of each of their 256 subsets. Of a
candidate's components, the bits of one weight make a byte per eight, which picks
the sum to add. The sums of each weight are shifted into place and added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetrends.llm.vectors import matrix, whole_vectors
from placetrends.session import materialize

#: Anchors sent to all tasks at once, and anchors and candidates scored at once.
ANCHORS, TILE, ROWS = 2**15, 256, 2**12
NONE = -np.iinfo(np.int64).max


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components and each byte, the sums over the anchors'
    components whose bits are set: (groups, 256, anchors)."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = padded.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def bit_planes(vectors: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Bytes of the vectors' bits, (planes, rows, groups), and each plane's weight.
    Negative numbers are in two's complement, so the last weight is negative."""
    bits = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)) - 1).bit_length()
    planes = [np.packbits(vectors >> bit & 1, axis=1, bitorder="little") for bit in range(bits + 1)]
    return np.array(planes), [1 << bit for bit in range(bits)] + [-(1 << bits)]


def scores(sums: np.ndarray, planes: np.ndarray, weights: list[int]) -> np.ndarray:
    """Inner products of all anchors with all candidates: (anchors, rows)."""
    total = np.zeros((planes.shape[1], sums.shape[2]), np.int64)
    for plane, weight in zip(planes, weights, strict=True):
        total += weight * sum(group[column] for group, column in zip(sums, plane.T))
    return np.ascontiguousarray(total.T)


class Best:
    """The best ``k`` candidates of each anchor so far; of equal ones the smallest id."""

    def __init__(self, anchors: int, k: int):
        self.score = np.full((anchors, k), NONE)
        self.id = np.zeros((anchors, k), np.int64)

    def add(self, start: int, score: np.ndarray, ids: np.ndarray) -> None:
        """Candidates of the anchors from ``start`` on; those with score NONE are none."""
        held, held_ids = self.score[start : start + len(score)], self.id[start : start + len(score)]
        k = held.shape[1]
        least = held[:, -1]
        if len(ids) > k:
            least = np.maximum(least, np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k])
        anchor, at = np.nonzero((score >= least[:, None]) & (score > NONE))
        anchor, value, found = (np.concatenate(pair) for pair in (
            (np.repeat(np.arange(len(held)), k), anchor), (held.ravel(), score[anchor, at]), (held_ids.ravel(), ids[at])))
        order = np.lexsort((found, -value, anchor))
        anchor = anchor[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        first = rank < k
        held[anchor[first], rank[first]] = value[order][first]
        held_ids[anchor[first], rank[first]] = found[order][first]


def _search(vectors: DataFrame, anchors: dict[str, np.ndarray], k: int, bounds: np.ndarray | None = None, percent: int = 0) -> DataFrame:
    """The best ``k`` candidates of each slot: ``slot``, ``anchor_id``, ``id``,
    ``score`` and ``place`` from 1.

    Without ``bounds``, slots are anchors and candidates the other rows of their
    label. Otherwise a slot is an anchor with one column of ``bounds``, and its
    candidates are rows of other labels that score at most that number and at least
    ``percent`` of it.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, bounds))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, bounds = shared.value
        n, width = anchors["vector"].shape
        slots = 1 if bounds is None else bounds.shape[1]
        best = [Best(n, k) for _ in range(slots)]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                ids, labels = (rows.column(name).to_numpy(zero_copy_only=False) for name in ("vec_id", "label"))
                candidates = matrix(rows.column("embedding"), width)
                planes, weights = bit_planes(candidates)
                for start in range(0, n, TILE):
                    tile = slice(start, start + TILE)
                    score = scores(subset_sums(anchors["vector"][tile]), planes, weights)
                    same = anchors["label"][tile, None] == labels
                    if bounds is None:
                        fits = [same & (anchors["id"][tile, None] != ids)]
                    else:
                        fits = [~same & (score <= most) & (100 * score >= percent * most) for most in bounds[tile].T[:, :, None]]
                    for one, wanted in zip(best, fits, strict=True):
                        one.add(start, np.where(wanted, score, NONE), ids)
        for column, one in enumerate(best):
            anchor, place = np.nonzero(one.score > NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values) for values in (anchor * slots + column, anchors["id"][anchor], one.id[anchor, place], one.score[anchor, place])],
                ["slot", "anchor_id", "id", "score"])

    place = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "id"))
    found = vectors.mapInArrow(search, "slot long, anchor_id long, id long, score long")
    return found.withColumn("place", place).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that
    score at most as much as the positive and at least ``percent`` of that.

    Needs ``vec_id`` (whole numbers), ``embedding`` and ``label``; other columns are
    ignored. ``is_anchor`` picks the anchors, which are compared with all rows, in
    blocks. A score is the inner product of vectors whose components x are
    floor(``scale`` * x); of vectors with different lengths the first components
    that the anchor and the row both have count. An anchor's positives are the best
    rows of its label with other ids. Equal scores are ordered by ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label, vector or
    component take no part, nor do those with components that aren't finite or too
    large (``whole_vectors``). Repeated rows are ranked as often as they occur, and
    repeated anchors give their rows again. An empty table gives no rows.
    """
    rows = vectors.where("vec_id is not null and label is not null").select(F.col("vec_id").cast("long"), "embedding", "label", is_anchor.alias("is_anchor"))
    rows = materialize(whole_vectors(rows, scale), "whole_vectors")
    queue = rows.where("is_anchor").drop("is_anchor").toLocalIterator()
    rows = rows.drop("is_anchor")
    found = []
    while block := list(islice(queue, ANCHORS)):
        anchors = {"id": np.array([row.vec_id for row in block]), "label": np.array([row.label for row in block]),
                   "vector": matrix(pa.array([row.embedding for row in block], pa.list_(pa.int32())))}
        best = materialize(_search(rows, anchors, positives), "positives")
        bounds = np.full((len(block), positives), NONE)
        for row in best.select("slot", "place", "score").toLocalIterator():
            bounds[row.slot, row.place - 1] = row.score
        best = best.select((F.col("slot") * positives + F.col("place") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        found.append(materialize(
            _search(rows, anchors, negatives, bounds, percent).join(F.broadcast(best), "slot").select(
                "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")),
            "hard_negatives"))
    nothing = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], nothing)
