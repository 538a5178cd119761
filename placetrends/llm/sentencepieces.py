"""Token ids of texts by a sentencepiece BPE model, and texts of token ids.

Every prefix of a word has exactly one last token in its encoding. An automaton
lists the tokens that end at each character; the last one is the token that may
follow the last token of the prefix before it. Two tokens may follow each other if
no merge across their border would have come first. The table of last tokens takes
time in proportion to the text, however long its words, and read backwards it
gives the ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import groupby, pairwise
from math import inf
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placetrends.llm.corpus import read, small_batches
from placetrends.llm.memory import Remembered
from placetrends.llm.token_counts import BLANK, pre_tokens

#: Characters of words, and pairs of tokens, that a worker remembers.
REMEMBERED, PAIRS = 2**21, 2**20
#: Letters, then signs: how many words end.
LETTERS, SIGNS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff", "!-/:-@[-`{-~"
SIGNS_LAST = re.compile(f"( *[{LETTERS}]+)([{SIGNS}]+)")
MIXED = re.compile(f"[{LETTERS}][{SIGNS}]")


def merge_edges(piece: str, rank: dict[str, float]) -> tuple[list, list] | None:
    """What merging the characters of ``piece`` leaves at its start and at its end
    over time, as (part, rank at which it forms, rank at which it is merged on).
    None if the merges don't end with the whole piece."""
    parts = list(piece)
    first, last = [(parts[0], -inf)], [(parts[-1], -inf)]
    while len(parts) > 1:
        joined = [a + b for a, b in pairwise(parts)]
        at = min(range(len(joined)), key=lambda k: rank.get(joined[k], inf))
        if joined[at] not in rank:
            return None
        parts[at : at + 2] = [joined[at]]
        new = (joined[at], rank[joined[at]])
        if at == 0:
            first.append(new)
        if at == len(parts) - 1:
            last.append(new)
    until = lambda edge: [(part, since, after) for (part, since), (_, after) in pairwise([*edge, ("", inf)])]
    return until(first), until(last)


class PrefixEncoder:
    """Encodes words by their table of last tokens, each word once. Broadcast, it
    is built and lives once per worker process."""

    def __init__(self, model: bytes):
        self.model = model
        self.ready = False

    def __reduce__(self):
        return PrefixEncoder, (self.model,)

    def prepare(self) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        ids = range(library.get_piece_size())
        special = [library.is_control(i) or library.is_unknown(i) or library.is_unused(i) for i in ids]
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in ids if library.is_byte(i)}
        self.ids = {library.id_to_piece(i): i for i in ids if not special[i] and not library.is_byte(i)}
        self.rank = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        if len(self.bytes) < 256 or not self.characters.issuperset("".join(self.ids)):
            raise ValueError("the model must have a piece for each byte and for each character of its pieces")
        if any(BLANK in piece.lstrip(BLANK) for piece in self.ids):
            raise ValueError("the model has pieces that span words, so words can't be encoded alone")
        self.starts, self.ends = {}, {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if edges := merge_edges(piece, self.rank):
                self.starts[i], self.ends[i] = edges
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.follows: dict[int, bool] = {}
        # Without pieces across their border, letters and the signs behind them are encoded alone.
        self.signs_alone = not any(map(MIXED.search, self.ids))
        self.remembered = Remembered(self.word, REMEMBERED)
        self.ready = True

    def may_follow(self, left: int, right: int) -> bool:
        """True unless a part at the end of ``left`` would have been merged with one
        at the start of ``right`` before either was merged within its own token. Of
        merges with equal rank the leftmost comes first. Anything may come first in
        a word, after id -1."""
        return left < 0 or not any(
            a + b in self.rank and (at := max(self.rank[a + b], since_a, since_b)) < until_a and at <= until_b
            for a, since_a, until_a in self.ends[left] for b, since_b, until_b in self.starts[right])

    def tokens(self, word: str) -> list[int]:
        """The ids of a word whose characters all have pieces."""
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        last[0] = -1, 0
        follows = self.follows
        for end, token in self.automaton.iter(word):
            end += 1
            if last[end] is None and (before := last[end - token[1]]) is not None:
                pair = before[0] << 32 | token[0]
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self.may_follow(before[0], token[0])
                if fits:
                    last[end] = token
        if len(follows) > PAIRS:
            follows.clear()
        found, at = [], len(word)
        while at:
            token, size = last[at]
            found.append(token)
            at -= size
        return found[::-1]

    def word(self, word: str) -> bytes:
        if self.signs_alone and (parts := SIGNS_LAST.fullmatch(word)):
            return b"".join(map(self.remembered.__getitem__, parts.groups()))
        word = word.replace(" ", BLANK)
        if self.characters.issuperset(word):
            return array("i", self.tokens(word)).tobytes()
        found = array("i")
        for known, run in groupby(word, self.characters.__contains__):
            run = "".join(run)
            found.extend(self.tokens(run) if known else map(self.bytes.__getitem__, run.encode()))
        return found.tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as 32-bit numbers."""
        if not self.ready:
            self.prepare()
        return b"".join(map(self.remembered.__getitem__, pre_tokens(text)))


class Decoder:
    """The text of token ids, as the sentencepiece library gives it."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.unknown = library.decode([library.unk_id()]).encode()
        self.control = {i for i in ids if library.is_control(i)}
        self.blank_first = {i for i in ids if library.id_to_piece(i).startswith(BLANK)}
        self.pieces = {
            i: b"" if i in self.control else self.unknown if library.is_unknown(i)
            else bytes([int(library.id_to_piece(i)[1:-1], 16)]) if library.is_byte(i)
            else library.id_to_piece(i).replace(BLANK, " ").encode()
            for i in ids}

    def decode(self, ids: list[int] | None) -> str:
        ids = [i for i in ids or () if i is not None]
        while ids and ids[-1] in self.control:
            ids.pop()
        blank = next((i for i in ids if i not in self.control), None) in self.blank_first
        # Bytes form characters only within a run of ids that aren't control ids.
        runs = [ids] if self.control.isdisjoint(ids) else [list(run) for _, run in groupby(ids, self.control.__contains__)]
        return "".join([self.text(b"".join([self.pieces.get(i, self.unknown) for i in run])) for run in runs])[blank:]

    @staticmethod
    def text(data: bytes) -> str:
        """Text with one replacement character for each byte that is no text."""
        found = []
        while data:
            try:
                found.append(data.decode())
                break
            except UnicodeDecodeError as wrong:
                found += [data[: wrong.start].decode(), "\N{REPLACEMENT CHARACTER}"]
                data = data[wrong.start + 1 :]
        return "".join(found)


def encode(docs: DataFrame, model: bytes, end_id: int | None = None) -> DataFrame:
    """Token ids of each whole text: ``doc_id`` and ``ids``, with ``end_id`` last if
    given.

    Needs ``doc_id`` and ``text``; other columns are ignored. The ids are those of
    the sentencepiece library for ``model``, a BPE model with byte fallback whose
    pieces don't span words. Control strings inside a text are text. Null and empty
    texts have no ids but ``end_id``; repeated rows give repeated rows, an empty
    table none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PrefixEncoder(model))
    end = b"" if end_id is None else array("i", [end_id]).tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [shared.value.encode(text.as_py()) + end for text in batch.column("text")]
            offsets = array("i", [0])
            for ids in found:
                offsets.append(offsets[-1] + len(ids) // 4)
            values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(found))])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def numbers(ids: pa.ListScalar) -> list[int]:
    """The numbers of a list without nulls. Taking them one by one is far slower."""
    return ids.values.drop_null().to_numpy().tolist() if ids.is_valid else []


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds to rows with ``ids`` their ``text``, in place of any such column.

    Control ids have no text, ids that the model lacks that of its unknown token,
    and bytes that form no character one replacement character each. Null lists
    are empty texts, null ids are left out.
    """
    encoded = encoded.drop("text")
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in small_batches(batches):
            texts = pa.array([decoder.decode(numbers(ids)) for ids in batch.column("ids")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return encoded.mapInArrow(decoded, StructType(list(encoded.schema)).add("text", "string"))


def document_encodings(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids of all ``documents`` with their end id, and of the texts
    that the ids decode to. Uses the 32,000-piece model in ``tokenizer_dir``, by
    default the folder that TOKENIZER_DIR names."""
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    end_id = sentencepiece.SentencePieceProcessor(model_proto=model).eos_id()
    rows = decode(encode(read(spark, base_dir, "documents", "doc_id", "text"), model, end_id), model)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
