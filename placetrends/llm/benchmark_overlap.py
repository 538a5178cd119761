"""Documents that contain test items of a benchmark, whole or in reordered parts.

A document and an item that share a run of words are compared by greedy string
tiling: the longest run of words that both still have free is marked in both,
again and again, until only short runs are left. Running Karp-Rabin hashes find
these runs. The share of the item's words that is marked decides, in whatever
order its parts stand in the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.llm.corpus import read
from placetrends.llm.lookup import Lookup
from placetrends.llm.words import BASE, INVERSE, NOT_ALPHANUMERIC, shingle_hashes, word_hashes

#: Words of the shortest run that counts, and the covered share of a leaked item.
LEAST_RUN, LEAST_COVERED = 5, 0.6
#: Bytes of benchmark text that are sent to the tasks at once.
BLOCK_BYTES = 2**25


class Words:
    """Word hashes with running sums, from which the hash of any run follows."""

    def __init__(self, words: np.ndarray):
        self.free = np.ones(len(words), bool)
        steps = np.full(len(words) + 1, BASE, np.uint64)
        back = np.full(len(words) + 1, INVERSE, np.uint64)
        steps[0] = back[0] = 1
        self.back = np.cumprod(back, dtype=np.uint64)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * np.cumprod(steps, dtype=np.uint64)[:-1], out=self.sums[1:])

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all free runs of ``size`` words."""
        taken = np.cumsum(np.append(0, ~self.free))
        starts = np.flatnonzero(taken[size:] == taken[: len(taken) - size])
        return starts, (self.sums[starts + size] - self.sums[starts]) * self.back[starts]

    def take(self, start: int, size: int) -> bool:
        """Marks a run, unless a part of it is marked."""
        free = bool(self.free[start : start + size].all())
        if free:
            self.free[start : start + size] = False
        return free


def tiles(item: np.ndarray, text: np.ndarray, least: int = LEAST_RUN) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two sequences of word hashes: (start in the item,
    start in the text, words) of each marked run, longest first."""
    a, b = Words(item), Words(text)
    found: list[tuple[int, int, int]] = []
    most = min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most  # a shared run of a length implies one of each smaller length
        while low < high:
            size = (low + high + 1) // 2
            if np.isin(a.runs(size)[1], b.runs(size)[1]).any():
                low = size
            else:
                high = size - 1
        if low < least:
            break
        places, hashes = b.runs(low)
        for start, run in zip(*a.runs(low), strict=True):
            if a.free[start : start + low].all():
                at = next((p for p in places[hashes == run] if b.take(p, low)), None)
                if at is not None:
                    a.take(start, low)
                    found.append((int(start), int(at), low))
        most = low - 1
    return found


class Benchmark:
    """The distinct wordings of test items, with the ids of each, and an index from
    runs of words to wordings."""

    def __init__(self, ids: list, texts: list[str | None], least_run: int, least_covered: float):
        self.least_run, self.least_covered = least_run, least_covered
        words = [word_hashes((t or "").encode(), NOT_ALPHANUMERIC) for t in texts]
        same: dict[bytes, list[int]] = {}
        for k, w in enumerate(words):
            if len(w) >= least_run:
                same.setdefault(w.tobytes(), []).append(k)
        self.ids = [[ids[k] for k in places] for places in same.values()]
        self.words = [words[places[0]] for places in same.values()]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        seeds = [np.unique(shingle_hashes(w, least_run), return_counts=True) for w in self.words]
        every = np.concatenate([s for s, _ in seeds]) if seeds else np.empty(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.owners = np.repeat(np.arange(len(seeds)), [len(s) for s, _ in seeds])[order]
        self.times = np.concatenate([n for _, n in seeds])[order] if seeds else np.empty(0, np.int64)
        keys, counts = np.unique(every, return_counts=True)
        self.firsts, self.counts = np.cumsum(counts) - counts, counts
        self.lookup = Lookup(keys)

    def find(self, text: bytes | None) -> list[tuple[int, float, int]]:
        """(wording, covered share, runs) of each wording that ``text`` contains."""
        words = word_hashes(text, NOT_ALPHANUMERIC)
        if len(words) < self.least_run or not self.words:
            return []
        seeds = self.lookup.find(shingle_hashes(words, self.least_run))
        places = np.flatnonzero(seeds >= 0)
        if not len(places):
            return []
        # A marked run has at least a seed for every least_run of its words; a seed
        # counts as often as it stands in the item, as each place can be marked.
        shared = np.unique(seeds[places])
        n = self.counts[shared]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(self.firsts[shared], n) + within
        items, of_item = np.unique(self.owners[at], return_inverse=True)
        hits = np.bincount(of_item, self.times[at])
        likely = items[hits * self.least_run >= self.least_covered * self.sizes[items]]
        if not len(likely):
            return []
        near = np.zeros(len(words), bool)
        for k in range(self.least_run):
            near[places + k] = True
        # Words outside shared runs can't be marked; one of each gap keeps its sides apart.
        words = words[near | np.append(False, near[:-1])]
        out = []
        for item in likely:
            runs = tiles(self.words[item], words, self.least_run)
            covered = sum(size for _, _, size in runs) / self.sizes[item]
            if covered >= self.least_covered:
                out.append((int(item), float(covered), len(runs)))
        return out


def _blocks(benchmark: DataFrame, least_run: int, least_covered: float) -> Iterator[Benchmark]:
    """The benchmark in parts of bounded size, so any number of items will do."""
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = size // BLOCK_BYTES + 1
    for k in range(n):
        rows = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k)
        rows = rows.orderBy(F.asc_nulls_last("item_id"), "text").collect()
        yield Benchmark([r.item_id for r in rows], [r.text for r in rows], least_run, least_covered)


def _map_texts(docs: DataFrame, part: Benchmark, schema, rows: Callable[[Benchmark, pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(part)
    return docs.mapInArrow(lambda batches: (rows(shared.value, batch) for batch in batches), schema)


def _found(part: Benchmark, batch: pa.RecordBatch) -> list[list[tuple[int, float, int]]]:
    return [part.find(text.as_py()) for text in batch.column("text").cast(pa.large_binary())]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, least_run: int = LEAST_RUN,
                      least_covered: float = LEAST_COVERED) -> DataFrame:
    """Pairs of a document and a test item that it contains.

    Needs ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``. Words are runs of digits, letters and non-ASCII characters,
    A-Z in lower case. Returns ``doc_id``, ``item_id``, ``covered`` (share of the
    item's words found in runs of ``least_run`` or more, at least
    ``least_covered``) and ``n_runs``. Items with the same words are all named.
    Null and empty texts contain nothing, and items of fewer than ``least_run``
    words say too little to be found. Repeated documents give repeated rows; an
    empty table on either side gives none.
    """
    docs = docs.select("doc_id", "text")
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()

    def pairs(part: Benchmark, batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _found(part, batch)
        rows = [row for of_text in found for row in of_text]
        at = np.repeat(np.arange(len(found)), [len(f) for f in found])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array([r[0] for r in rows], pa.int64()),
             pa.array([r[1] for r in rows], pa.float64()), pa.array([r[2] for r in rows], pa.int64())],
            ["doc_id", "wording", "covered", "n_runs"])

    items = pa.string() if item_type == "string" else pa.int32() if item_type == "int" else pa.int64()
    schema = f"doc_id {id_type}, wording long, covered double, n_runs long"
    out = None
    for part in _blocks(benchmark, least_run, least_covered):
        wordings = np.repeat(np.arange(len(part.ids)), [len(ids) for ids in part.ids])
        named = docs.sparkSession.createDataFrame(
            pa.table({"wording": pa.array(wordings, pa.int64()), "item_id": pa.array([i for ids in part.ids for i in ids], items)}))
        found = _map_texts(docs, part, schema, pairs).join(F.broadcast(named), "wording").select("doc_id", "item_id", "covered", "n_runs")
        out = found if out is None else out.unionByName(found)
    return out


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no test item."""
    def clean(part: Benchmark, batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array([not found for found in _found(part, batch)], pa.bool_()))

    for part in _blocks(benchmark, LEAST_RUN, LEAST_COVERED):
        docs = _map_texts(docs, part, docs.schema, clean)
    return docs


def documents_with_benchmark_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` that contain an item of ``benchmark``."""
    return benchmark_overlap(read(spark, base_dir, "documents", "doc_id", "text"), read(spark, base_dir, "benchmark", "item_id", "text"))
