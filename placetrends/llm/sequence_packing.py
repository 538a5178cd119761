"""Training sequences of fixed length in which neighbours resemble each other.

Each document's hashed token vector is projected to a few dimensions. Their
Hilbert key turns nearness there into nearness on a line. Documents are sorted
along it in ranges, and each range is cut into sequences without gaps.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from placetrends.llm.corpus import read, small_batches
from placetrends.llm.memory import Remembered
from placetrends.session import materialize

#: Dimensions of the projection and bits of each in the key.
DIMENSIONS, BITS = 4, 10
#: Token ids in one range of the sorted documents, which one task cuts.
RANGE_TOKENS = 2**23
#: Characters of words that a worker remembers, twice.
REMEMBERED = 2**21
#: These end a word for str.split, but are ordinary characters for tokenizers.
NOT_BLANK = re.compile("[\x1c-\x1f]")
#: Letters, then signs: most words. The apostrophe is left out, as it may start a part.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
PLAIN_WORD = re.compile(f"([{LETTERS}]*)([!-&(-/:-@[-`{{-~]*)")
#: How tokenizers prepare texts that lower-case them and encode runs of letters, single
#: digits and runs of other signs by themselves.
RUNS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}


class WordEncoder:
    """Token ids of texts. The tokenizer drops white space and never joins words
    across it, so each word is encoded once and then remembered. ``kind`` is the
    type of number that holds an id.

    If the tokenizer encodes runs of letters and signs by themselves, so does this
    for plain words: it spares most of the preparation, and words share runs."""

    def __init__(self, definition: str, kind: str = "I"):
        self.definition = definition
        self.kind = kind
        self.tokenizer: Tokenizer | None = None

    def __reduce__(self):
        return WordEncoder, (self.definition, self.kind)

    def prepare(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        definition = json.loads(self.definition)
        by_runs = all(definition[part] == how for part, how in RUNS.items()) and not any(
            PLAIN_WORD.fullmatch(token["content"]) for token in definition["added_tokens"])
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(0xDF, 0x100)}
        self.remembered = Remembered(self.plain_word if by_runs else self.word, REMEMBERED)

    def word(self, word: str) -> bytes:
        return array(self.kind, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def run(self, run: str) -> bytes:
        run = run if run.isascii() else run.translate(self.letters)
        return array(self.kind, [token.id for token in self.model.tokenize(run)]).tobytes()

    def plain_word(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            return self.word(word)
        runs = [run for run in (plain[1].lower(), plain[2]) if run]
        return self.run(word) if runs == [word] else b"".join(map(self.remembered.__getitem__, runs))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, one after the other."""
        if self.tokenizer is None:
            self.prepare()
        text = text or ""
        words = text.split(" ") if NOT_BLANK.search(text) else text.split()
        return b"".join(map(self.remembered.__getitem__, words))


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions of points along a Hilbert curve. ``points`` has a row of whole
    numbers below ``2**bits`` for each dimension."""
    x = points.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for k in range(len(x)):
            high = (x[k] >> level) & 1 == 1
            swapped = np.where(high, 0, (x[0] ^ x[k]) & below)
            x[0] = np.where(high, x[0] ^ below, x[0] ^ swapped)
            x[k] ^= swapped if k else 0
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned = np.where((x[-1] >> level) & 1 == 1, turned ^ ((1 << level) - 1), turned)
    x ^= turned
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> level) & 1
    return key


def _encoded(docs: DataFrame, definition: str, end_id: int, kind: str) -> DataFrame:
    """Per document: its token ids with ``end_id``, and its projected vector."""
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(definition, kind))
    size = np.dtype(kind).itemsize
    signs = np.random.default_rng(8).choice(np.array([-1, 1], np.float32), (2**16, DIMENSIONS))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        end = array(kind, [end_id]).tobytes()
        for batch in small_batches(batches):
            ids = [encoder.value.encode(text.as_py()) + end for text in batch.column("text")]
            vectors = np.array([signs[np.frombuffer(i, kind) & 0xFFFF].mean(axis=0) for i in ids], np.float64).reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(ids))), batch.column("doc_id"), pa.array(ids, pa.binary()),
                 pa.array([len(i) // size for i in ids], pa.int64()), *map(pa.array, vectors.T)],
                ["row", "doc_id", "ids", "doc_tokens", *(f"x{k}" for k in range(DIMENSIONS))])
            row += len(ids)

    fields = ", ".join(f"x{k} double" for k in range(DIMENSIONS))
    return docs.mapInArrow(encode, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, doc_tokens long, {fields}")


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Cuts all documents into sequences of ``length`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the
    JSON definition of one that drops white space. A document is its ids and
    ``end_id``, so null and empty texts have one token. Similar documents follow
    each other, and each token lies in exactly one piece.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` (in the
    document), ``ids`` (little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``
    and ``offset`` (in the sequence). What a range of documents leaves over at its end
    becomes sequences of powers of two, so none needs padding. Repeated rows are
    packed as often as they occur; an empty table gives no rows.
    """
    # Ids of most vocabularies fit in 16 bits, which halves what is stored and sorted.
    kind = "H" if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 2**16 else "I"
    unit = np.dtype(kind).itemsize
    rows = materialize(_encoded(docs.select("doc_id", "text"), tokenizer, end_id, kind), "encoded_texts")
    names = [f"x{k}" for k in range(DIMENSIONS)]
    stats = rows.agg(F.sum("doc_tokens"), *[f(n) for n in names for f in (F.avg, F.stddev_pop)]).first()
    means, spreads = np.array([m or 0.0 for m in stats[1::2]]), np.array([s or 1.0 for s in stats[2::2]])

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        # Three standard deviations to each side fill the cube; what lies further out sits on its faces.
        scaled = (np.array([c.to_numpy() for c in columns]).T - means) / spreads / 6 + 0.5
        return pd.Series(hilbert_keys(np.clip(scaled * 2**BITS, 0, 2**BITS - 1).T.astype(np.int64), BITS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple] = []  # pieces of the open sequence, in order
        filled = 0

        def written(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True)) or [()] * 7
            columns[3] = [np.frombuffer(ids, kind).astype("<u4").tobytes() for ids in columns[3]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], piece_names)

        for batch in small_batches(batches):
            done: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                start, size = 0, len(ids) // unit
                while start < size:
                    n = min(size - start, length - filled)
                    held.append((doc_id, start, n, ids[unit * start : unit * (start + n)], size, sequence, filled))
                    start, filled = start + n, filled + n
                    if filled == length:
                        done += held
                        held, filled, sequence = [], 0, sequence + 1
            yield written(done)

        rest: list[tuple] = []
        room = used = 0
        for doc_id, start, n, ids, size, _, _ in held:
            at = 0
            while at < n:
                if used == room:
                    room, used, sequence = 1 << (filled.bit_length() - 1), 0, sequence + 1
                    filled -= room
                part = min(n - at, room - used)
                rest.append((doc_id, start + at, part, ids[unit * at : unit * (at + part)], size, sequence, used))
                at, used = at + part, used + part
        yield written(rest)

    ranges = max(1, -(-(stats[0] or 0) // RANGE_TOKENS))
    piece_names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    types = [pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64(),
             pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    along = rows.select("doc_id", "ids", "row", curve(*names).alias("key")).repartitionByRange(ranges, "key", "row")
    return along.sortWithinPartitions("key", "row").select("doc_id", "ids").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack`` with the lower-casing 49,000-word vocabulary in ``tokenizer_dir``
    (by default the folder that TOKENIZER_DIR names) and end id 2. Each piece has
    the CRC-32 of its ids instead of the ids."""
    definition = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return pack(docs, definition, end_id=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of up to 4,096 tokens."""
    return pack_corpus(read(spark, base_dir, "documents", "doc_id", "text"))
