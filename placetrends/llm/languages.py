"""The languages of a text, as a mixture of languages learned from labelled texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placetrends.llm.corpus import read
from placetrends.llm.words import NOT_ALPHANUMERIC

#: Texts to learn from per language; more change the frequencies of n-grams little.
TEXTS_PER_LANGUAGE = 2000
GRAM, BUCKETS_LOG2 = 4, 16
ROUNDS, SETTLED = 25, 1e-3
#: What a further language must add to the log likelihood, times log(n-grams).
PENALTY = 3.0
UNDETERMINED = "und"
#: The share of a text from which it counts as being in none of the languages.
MOST_UNKNOWN = 0.5

_BLANKS = bytes(32 if NOT_ALPHANUMERIC[i] or chr(i).isdigit() and i < 128 else i for i in range(256))


def grams(text: str | None) -> np.ndarray:
    """Hashed runs of four bytes of a text's letters in lower case, with one blank
    for whatever lies between. Empty for a text without letters."""
    text = (text or "").lower()
    if not text.isascii() and not any(map(str.isalpha, text)):
        return np.empty(0, np.int64)
    words = text.encode().translate(_BLANKS).split()
    if not words:
        return np.empty(0, np.int64)
    data = np.frombuffer(b"  " + b" ".join(words) + b"  ", np.uint8).astype(np.uint32)
    code = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    return (code * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKETS_LOG2)).astype(np.int64)


def learn(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (``doc_id``, ``text``, ``lang``), and for each
    n-gram its probability in each of them. Learns from up to ``per_language``
    texts of each, chosen by a hash of their ids."""
    labelled = labelled.where("lang is not null and text is not null and doc_id is not null")
    # Spark ranks up to a thousand rows within each task, before it shuffles them.
    shares = -(-per_language // 1000)
    order = F.xxhash64("doc_id")
    rank = F.row_number().over(Window.partitionBy("lang", "share").orderBy("order", "doc_id"))
    chosen = labelled.select("doc_id", "lang", order.alias("order"), F.pmod(order, F.lit(shares)).alias("share")).withColumn(
        "rank", rank).where(F.col("rank") <= -(-per_language // shares))
    size = 1 << BUCKETS_LOG2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang"), strict=True):
                found = np.bincount(grams(text.as_py()), minlength=size)
                totals[lang.as_py()] = totals.get(lang.as_py(), 0) + found
        for lang, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen])], ["lang", "gram", "n"])

    texts = labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    rows = texts.select("text", "lang").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.full((size, len(names)), 0.1)
    counts[rows["gram"].to_numpy(np.int64), np.searchsorted(names, rows["lang"])] += rows["n"].to_numpy(np.float64)
    return names, counts / counts.sum(axis=0)


def _fit(p: np.ndarray, n: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
    """Expectation-maximisation of the columns' shares in the observed n-grams."""
    for _ in range(ROUNDS):
        mixed = p @ shares
        new = shares * ((n / mixed) @ p) / n.sum()
        done = np.abs(new - shares).max() < SETTLED
        shares = new
        if done:
            break
    return shares, float(n @ np.log(p @ shares))


def mixture(found: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Each language's share of a text's n-grams; what is left of 1 fits none.

    All languages are fitted first. Then, from the largest share on, languages are
    added for as long as the likelihood grows by more than the penalty.
    """
    seen, n = np.unique(found, return_counts=True)
    noise = np.full((len(seen), 1), 1 / len(probabilities))
    p = np.hstack([probabilities[seen], noise])
    size = p.shape[1] - 1
    shares, _ = _fit(p, n, np.full(size + 1, 1 / (size + 1)))
    order = np.argsort(-shares[:-1], kind="stable")
    best, best_value = None, -np.inf
    for k in range(1, size + 1):
        columns = np.append(order[:k], size)
        fitted, value = _fit(p[:, columns], n, np.append(np.full(k, 0.95 / k), 0.05))
        value -= PENALTY * k * np.log(len(found) + 1)
        if value <= best_value:
            break
        best, best_value = (columns, fitted), value
    out = np.zeros(size + 1)
    out[best[0]] = best[1]
    return out[:-1]


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``unknown`` to documents with a ``text``.

    ``score`` is the leading language's share among the languages found, and
    ``unknown`` the share of the text that fits no learned language. Null texts,
    texts without letters and any text when nothing was learned are ``und``, with
    score 0 and unknown 1. All columns of ``docs`` but these three are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score", "unknown")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, probabilities = shared.value
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = grams(text.as_py())
                if not len(found) or not names:
                    rows.append((UNDETERMINED, 0.0, 1.0))
                    continue
                shares = mixture(found, probabilities)
                total, top = float(shares.sum()), int(shares.argmax())
                rows.append((names[top], min(1.0, float(shares[top]) / total) if total else 0.0, max(0.0, 1 - total)))
            lang, score, unknown = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(unknown, pa.float64())],
                [*batch.schema.names, "lang_pred", "score", "unknown"])

    fields = StructType(list(docs.schema)).add("lang_pred", "string").add("score", "double").add("unknown", "double")
    return docs.mapInArrow(predict, fields)


def in_known_language(docs: DataFrame, model: tuple[list[str], np.ndarray], most_unknown: float = MOST_UNKNOWN) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has a language and
    at most the given share that fits no learned one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(text: str | None) -> bool:
        names, probabilities = shared.value
        found = grams(text)
        return bool(names) and len(found) > 0 and 1 - mixture(found, probabilities).sum() <= most_unknown

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([known(text.as_py()) for text in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """One document in four, by a hash of its id, is never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned from three quarters of them."""
    docs = read(spark, base_dir, "documents", "doc_id", "text", "lang")
    model = learn(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text", held_out().alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "unknown")
