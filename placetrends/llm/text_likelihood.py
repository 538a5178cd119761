"""How likely each text is under models learned from the corpus itself.

The main model predicts bytes by partial matching: a trie of byte contexts says
which bytes followed the last five, with what counts. A byte that never followed
a context escapes to the next shorter one, from which the bytes already seen in
the longer context are excluded. Beside it, word frequencies give a plain score.

A byte's probability depends on its run only: the byte and the context before it.
So each distinct run of the corpus is scored once, with the whole trie. Scores of
common runs are sent to all tasks, all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.llm.corpus import read
from placetrends.llm.lookup import Lookup
from placetrends.llm.words import word_hashes
from placetrends.session import materialize

#: Bytes of context, and two bytes that UTF-8 never uses, for the ends of a text.
CONTEXT = 5
START, END = b"\xfe", b"\xff"
SYMBOLS = 257
END_TOKEN = np.uint64(1)
#: What each byte that was seen after a context gives up for those that weren't.
DISCOUNT = 0.5
#: A word or run is sent to all tasks when it makes up at least this share of all,
#: so of each kind there can be no more than the inverse. Rarer ones are joined.
SENT_WORDS, SENT_RUNS = 2**-20, 2**-24
#: Last bytes of a context by which runs are dealt out to be scored. The trie's
#: nodes of up to so many bytes are needed for all runs, so all tasks get them.
DEALT = 3
#: Symbols counted or scored at once in a task.
COUNTED, SCORED = 2**22, 2**19

WORD, BYTES = 0, 1


def byte_runs(text: bytes) -> np.ndarray:
    """For each byte of a text and its end: that byte and the CONTEXT before it,
    as one number whose lowest byte is the last."""
    data = np.frombuffer(START * CONTEXT + text + END, np.uint8)
    runs = np.zeros(len(text) + 1, np.uint64)
    for k in range(CONTEXT + 1):
        runs = runs << np.uint64(8) | data[k : k + len(runs)]
    return runs


def tokens(text: bytes) -> np.ndarray:
    return np.append(word_hashes(text), END_TOKEN)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[int, bool], list[np.ndarray]] = {(WORD, True): [], (BYTES, True): [], (BYTES, False): []}

    def counted() -> Iterator[pa.RecordBatch]:
        for (kind, learned), parts in held.items():
            if parts:
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                parts.clear()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n * learned), pa.array(n)],
                    ["kind", "key", "n", "n_all"])

    size = 0
    for batch in batches:
        for text, held_out in zip(batch.column("text").cast(pa.large_binary()), batch.column("held_out").to_pylist(), strict=True):
            text, learned = text.as_py() or b"", held_out is False
            if learned:
                held[WORD, True].append(tokens(text))
            held[BYTES, learned].append(byte_runs(text))
            size += len(text)
            if size > COUNTED:
                yield from counted()
                size = 0
    yield from counted()


class ByteModel:
    """Probabilities of the trie's nodes, and of escaping from their contexts."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, longest: int, shorter: ByteModel | None = None):
        """Nodes of up to ``longest`` bytes, from runs that end with them. Those
        that ``shorter`` has are taken from it; of each longer one's context,
        ``runs`` must hold all runs."""
        self.levels = list(shorter.levels) if shorter else []
        for length in range(len(self.levels) + 1, longest + 1):
            mask = np.uint64(256**length - 1)
            key, at = np.unique(runs & mask, return_inverse=True)
            if not len(key):
                break
            n = np.bincount(at, counts)
            contexts, first, different = np.unique(key >> np.uint64(8), return_index=True, return_counts=True)
            seen = np.add.reduceat(n, first)
            if length == 1:
                rest = max(SYMBOLS - len(key), 1)
            else:
                lower, nodes, lower_p, _, _ = self.levels[-1]
                rest = np.maximum(1 - np.add.reduceat(lower_p[nodes.find(key & lower)], first), 1e-9)
            self.levels.append((mask, Lookup(key), (n - DISCOUNT) / np.repeat(seen, different),
                                Lookup(contexts), DISCOUNT * different / seen / rest))

    def score(self, runs: np.ndarray) -> np.ndarray:
        """log10 of the probability of each run's last byte after the others."""
        out = np.ones(len(runs))
        left = np.arange(len(runs))
        for mask, nodes, p, contexts, escapes in reversed(self.levels):
            key = runs[left] & mask
            at = nodes.find(key)
            hit = at >= 0
            out[left[hit]] *= p[at[hit]]
            left, key = left[~hit], key[~hit]
            context = contexts.find(key >> np.uint64(8))
            known = context >= 0
            out[left[known]] *= escapes[context[known]]
        if not self.levels:
            out /= SYMBOLS
        return np.log10(out)


def _score_runs(runs: DataFrame) -> DataFrame:
    """``key``, ``n_all`` and ``score`` of each distinct run, under the trie of
    those with ``n``."""
    short = (runs.where("n > 0").groupBy(F.col("key").bitwiseAND(F.lit(256**DEALT - 1)).alias("key"))
             .agg(F.sum("n").alias("n")).toArrow())
    shorter = runs.sparkSession.sparkContext.broadcast(
        ByteModel(short["key"].to_numpy().astype(np.int64).view(np.uint64), short["n"].to_numpy(), DEALT))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if not own:
            return
        part = pa.Table.from_batches(own)
        keys, n = part["key"].to_numpy().view(np.uint64), part["n"].to_numpy()
        model = ByteModel(keys[n > 0], n[n > 0], CONTEXT + 1, shorter.value)
        yield from part.select(["key", "n_all"]).append_column("score", pa.array(model.score(keys))).to_batches(2**16)

    context = F.shiftright("key", 8).bitwiseAND(F.lit(256**DEALT - 1))
    return runs.select("key", "n", "n_all").repartition(context).mapInArrow(score, "key long, n_all long, score double")


def _sent(scores: DataFrame, least: float) -> tuple[Lookup, np.ndarray]:
    rows = scores.where(F.col("n_all") >= least).select("key", "score").toArrow()
    return Lookup(rows["key"].to_numpy().astype(np.int64).view(np.uint64)), rows["score"].to_numpy().astype(float)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores all texts with models learned from those where ``held_out`` is false.

    Needs ``doc_id`` and ``text``; a null text counts as empty. Returns ``doc_id``,
    ``held_out``, ``n_tokens`` and ``n_known`` (words and one end per text; those
    seen in training), ``train_tokens``, ``base_score`` (log10 likelihood by word
    frequency, add-one smoothed) and ``score`` (log10 probability of the text's
    bytes and its end). Repeated rows are scored, and learned from, as often as
    they occur. With nothing to learn from, all bytes are equally likely.
    Words are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    counted = docs.select("text", "held_out").mapInArrow(_count, "kind int, key long, n long, n_all long")
    counts = materialize(counted.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all")), "counts")
    words = counts.where(F.col("kind") == WORD).select("key", "n_all", F.log10(F.col("n") + 1).alias("score"))
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n_all"), F.lit(0)), F.count("*")).first()
    runs = materialize(_score_runs(counts.where(F.col("kind") == BYTES)), "scored_runs")
    n_bytes = runs.agg(F.coalesce(F.sum("n_all"), F.lit(0))).first()[0]
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast((_sent(words, train_tokens * SENT_WORDS), _sent(runs, n_bytes * SENT_RUNS)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        (lookup, logs), (common_runs, run_scores) = frequent.value
        run_scores = np.append(run_scores, 0.0)  # for those that are not found
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column("text").cast(pa.large_binary())]
            scores: list[float] = []
            rare_runs, n_rare_runs = [np.empty(0, np.int64)], [0]
            start = size = 0
            for end, text in enumerate(texts, 1):
                size += len(text) + 1
                if size > SCORED or end == len(texts):
                    parts = [byte_runs(t) for t in texts[start:end]]
                    firsts = np.cumsum([0, *map(len, parts[:-1])])
                    runs_here = np.concatenate(parts)
                    at = common_runs.find(runs_here)
                    scores.extend(np.add.reduceat(run_scores[at], firsts))
                    rare_runs.append(runs_here[at < 0].view(np.int64))
                    n_rare_runs.extend(np.add.reduceat(at < 0, firsts, dtype=np.int64))
                    start, size = end, 0
            n, known, base, rare = [], [], [], []
            for text in texts:
                words = tokens(text)
                at = lookup.find(words)
                n.append(len(words))
                known.append(int(np.count_nonzero(at >= 0)))
                base.append(float(logs[at[at >= 0]].sum()))
                rare.append(words[at < 0].view(np.int64))
            offsets = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(texts))), batch.column("doc_id"), batch.column("held_out"), pa.array(n, pa.int64()),
                 pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(scores, pa.float64()),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rare) if rare else np.empty(0, np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(n_rare_runs), pa.int32()), pa.array(np.concatenate(rare_runs)))],
                ["row", "doc_id", "held_out", "n_tokens", "n_common", "common_score", "common_runs", "rare", "rare_runs"])
            row += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = materialize(docs.mapInArrow(
        score, f"row long, doc_id {id_type}, held_out boolean, n_tokens long, n_common long, common_score double, common_runs double, "
               "rare array<long>, rare_runs array<long>"),
        "scored_texts")
    joined = lambda keys, scores: scored.select("row", F.explode(keys).alias("key")).join(scores.select("key", "score"), "key")
    rest = (joined("rare", words).select("row", F.lit(1).alias("word"), F.col("score").alias("of_word"), F.lit(0.0).alias("of_run"))
            .unionByName(joined("rare_runs", runs).select("row", F.lit(0).alias("word"), F.lit(0.0).alias("of_word"), F.col("score").alias("of_run")))
            .groupBy("row").agg(F.sum("word").alias("n_rare"), F.sum("of_word").alias("rare_score"), F.sum("of_run").alias("rare_run_score")))
    every = float(np.log10(train_tokens + distinct + 1))
    return scored.drop("rare", "rare_runs").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * every).alias("base_score"),
        (F.col("common_runs") + F.coalesce("rare_run_score", F.lit(0.0))).alias("score"),
    )


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all ``documents``; one in seven, by a hash of its id, is held out."""
    docs = read(spark, base_dir, "documents", "doc_id", "text")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return score_texts(docs, fold == 2)
