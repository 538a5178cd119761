"""Token ids and texts equal those of the sentencepiece library."""

from __future__ import annotations

import os
import random
from array import array
from pathlib import Path

import pytest
import sentencepiece

from placetrends.llm import sentencepieces
from placetrends.llm.token_counts import BLANK


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def odd_texts(library) -> list[str]:
    """Made-up texts: pieces joined at random, repeats, blanks, rare characters."""
    choose = random.Random(5)
    pieces = [library.id_to_piece(i).replace(BLANK, " ") for i in range(259, library.get_piece_size())]
    joined = ["".join(choose.choices(pieces, k=choose.randint(1, 6))) for _ in range(3000)]
    alphabets = ["ab ", "aeint rs", f"{BLANK} a", "0123 ", "(){}\n\t=", "hehaha ", "éüß \U0001f600\0x", "门梦\U00020000"]
    repeats = ["".join(choose.choices(choose.choice(alphabets), k=choose.randint(0, 40))) for _ in range(3000)]
    return ["", " ", "  a  ", "</s><s>[INST]<unk>", "ab-" * 30_000, " " * 5_000, *joined, *repeats]


def test_encoder_gives_the_ids_of_the_library(model, library):
    encoder = sentencepieces.PrefixEncoder(model)
    texts = odd_texts(library)
    for text, expected in zip(texts, library.encode(texts), strict=True):
        assert list(memoryview(encoder.encode(text)).cast("i")) == expected, text[:100]


def test_forgotten_words_are_encoded_again(model, library, monkeypatch):
    monkeypatch.setattr(sentencepieces, "REMEMBERED", 10)
    monkeypatch.setattr(sentencepieces, "PAIRS", 10)
    encoder = sentencepieces.PrefixEncoder(model)
    for text in ["some words and more words", "other words", "some words and more words"]:
        assert encoder.encode(text) == array("i", library.encode(text)).tobytes()


def test_words_share_their_encoded_letters(model, library, monkeypatch):
    words, tokens = [], sentencepieces.PrefixEncoder.tokens
    monkeypatch.setattr(sentencepieces.PrefixEncoder, "tokens", lambda self, word: words.append(word) or tokens(self, word))
    text = "word word. word!? word!"
    assert sentencepieces.PrefixEncoder(model).encode(text) == array("i", library.encode(text)).tobytes()
    assert words == [f"{BLANK}word", ".", "!?", "!"]


def test_decoder_gives_the_texts_of_the_library(model, library):
    decoder, choose = sentencepieces.Decoder(model), random.Random(6)
    for _ in range(5000):
        ids = [choose.choice([0, 1, 2, 259, choose.randint(3, 258), choose.randint(195, 258), choose.randint(259, 31999)])
               for _ in range(choose.randint(0, 7))]
        assert decoder.decode(ids) == library.decode(ids), ids


def test_tables_with_odd_rows(spark, model, library):
    rows = [(1, "Two words", "x"), (1, "Two words", "x"), (None, "no id", None), (2, None, "y"), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = sentencepieces.encode(docs, model, end_id=2)
    assert encoded.columns == ["doc_id", "ids"]
    back = sorted(((r.doc_id or 0, r.ids, r.text) for r in sentencepieces.decode(encoded, model).collect()))
    assert back == sorted((i or 0, library.encode(text or "") + [2], text or "") for i, text, _ in rows)
    assert sentencepieces.encode(docs.limit(0), model).collect() == []
    odd = spark.createDataFrame([(None,), ([None, 99_999, 2],)], "ids array<int>")
    assert [r.text for r in sentencepieces.decode(odd, model).collect()] == ["", library.decode([0])]


def test_documents_round_trip(spark, root, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/sf0.001/documents.parquet").collect()}
    rows = sentencepieces.document_encodings(spark, f"{root}/sf0.001").collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(text)) + 1 for i, text in docs.items()}
