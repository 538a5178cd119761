"""How many tokens each text has, without tokenising the same word twice.

A sentencepiece BPE model never merges across the start of a word, so a text's
length is the sum over its pre-tokens: words with the blanks before them. Few of
them make up most of a corpus. One pass finds those; their lengths go to all
tasks. What isn't among them is encoded once per worker and remembered there, so
no pre-token is ever shuffled, only the short lists of frequent ones.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.llm.corpus import read

#: A word with the blanks before it, or the blanks at the end of a text.
PRE_TOKEN = re.compile(" *[^ ]+| +")
BLANK = "\N{LOWER ONE EIGHTH BLOCK}"

#: The share of a task's pre-tokens from which one is frequent there, hence at
#: most the inverse per task; and how many the broadcast table holds.
FREQUENT_SHARE, FREQUENT = 2**-14, 2**16
#: Characters of pre-tokens that a worker remembers, or that a task counts at once.
REMEMBERED = 2**22


def pre_tokens(text: str | None) -> list[str]:
    """The parts of a text that are encoded independently. The model writes blanks
    as BLANK and puts one before the text, so both are alike here."""
    return PRE_TOKEN.findall(" " + text.replace(BLANK, " ")) if text else []


class TokenLengths:
    """Lengths of pre-tokens in tokens: frequent ones are given, others encoded
    when they first occur. Broadcast, it lives as long as its worker process."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        self.model, self.frequent = model, frequent
        self.remembered: dict[str, int] = {}
        self.size = 0
        self.encoder: sentencepiece.SentencePieceProcessor | None = None

    def __reduce__(self):
        return TokenLengths, (self.model, self.frequent)

    def encode(self, parts: list[str]) -> dict[str, int]:
        if self.encoder is None:
            self.encoder = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            pieces = map(self.encoder.id_to_piece, range(self.encoder.get_piece_size()))
            if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
                raise ValueError("the model has pieces that span words, so words can't be counted alone")
        # The encoder adds the first blank itself; a blank alone is one token.
        found = self.encoder.encode([part[1:] for part in parts], num_threads=1)
        return {part: len(ids) if part != " " else 1 for part, ids in zip(parts, found, strict=True)}

    def count(self, text: str | None) -> int:
        parts = pre_tokens(text)
        new = set(parts).difference(self.frequent).difference(self.remembered)
        if new:
            if self.size > REMEMBERED:
                self.remembered, self.size = {}, 0
                new = set(parts).difference(self.frequent)
            self.remembered |= self.encode(list(new))
            self.size += sum(map(len, new))
        frequent, remembered = self.frequent, self.remembered
        return sum([frequent[part] if part in frequent else remembered[part] for part in parts])


def frequent_pre_tokens(docs: DataFrame) -> list[str]:
    """The commonest pre-tokens of all texts. Tasks count theirs, a bounded number
    at a time, and report those with a fixed share of the count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        size = 0

        def frequent() -> pa.RecordBatch:
            least = seen.total() * FREQUENT_SHARE
            rows = [(part, n) for part, n in seen.items() if n > max(1, least)]
            seen.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([part for part, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["part", "n"])

        for batch in batches:
            for text in batch.column("text"):
                parts = pre_tokens(text.as_py())
                seen.update(parts)
                size += sum(map(len, parts))
                if size > 8 * REMEMBERED:
                    yield frequent()
                    size = 0
        yield frequent()

    rows = docs.select("text").mapInArrow(count, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    return [row.part for row in rows.orderBy(F.desc("n"), "part").limit(FREQUENT).collect()]


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Length of each text in UTF-8 bytes and in tokens of a sentencepiece model.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).
    Counts are those of the library for the whole text without begin or end
    tokens, and control strings inside a text are text. Null and empty texts have
    no tokens; repeated rows give repeated rows, an empty table none.
    """
    lengths = TokenLengths(model, {})
    lengths = TokenLengths(model, lengths.encode(frequent_pre_tokens(docs)))
    shared = docs.sparkSession.sparkContext.broadcast(lengths)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [shared.value.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
        .mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all ``documents`` by the 32,000-piece model in
    ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return count_tokens(read(spark, base_dir, "documents", "doc_id", "text"), model)
