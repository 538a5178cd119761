"""Token counts, packing, languages and likelihood: against the tokenizer
libraries, exact round trips and held-out texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placetrends.llm import languages, sequence_packing, text_likelihood, token_counts

DOCS = "doc_id long, text string, score string, row int"
ODD = [None, "", " ", "  two  blanks  ", "a\nb\tc", "<s>text</s>", "<|endoftext|> a<|startoftext|>b", "é é 漢字 😀", "▁low ▁ line",
       "tab\x1cseparated\x1f", "x" * 20_000, "word " * 20_000, "ΟΔΟΣ it's WE'LL 12345", " no　break"]


def frame(spark, texts):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def vocabularies() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return Path(os.environ["TOKENIZER_DIR"])


def test_token_counts_match_the_library(spark, vocabularies):
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices([*"abc \n\t", "the ", "ing", "  ", "▁", "ñ"], k=draw.randint(1, 60))) for _ in range(300)]
    model = (vocabularies / "piece_bpe_32k.model").read_bytes()
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {r.doc_id: r for r in token_counts.count_tokens(frame(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        n = len(encoder.encode(text or ""))
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 4096), text


def test_workers_forget_words_without_changing_counts(vocabularies, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 5)
    lengths = token_counts.TokenLengths((vocabularies / "piece_bpe_32k.model").read_bytes(), {" the": 1})
    assert [lengths.count("the cat sat on the mat") for _ in range(3)] == [lengths.count("the mat sat on the cat")] * 3


def test_packed_pieces_give_every_document_back(spark, vocabularies):
    definition = (vocabularies / "word_bpe_49k.json").read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    texts = ODD * 2
    pieces = sequence_packing.pack(frame(spark, texts), definition, end_id=2, length=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        own = sorted(documents[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        total = sum(p.length for p in own)
        assert total <= 64 and total & (total - 1) == 0


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_neighbours(dimensions, bits):
    points = np.array(np.meshgrid(*[range(2**bits)] * dimensions)).reshape(dimensions, -1)
    keys = sequence_packing.hilbert_keys(points.copy(), bits)
    assert sorted(keys) == list(range(2 ** (bits * dimensions)))
    assert (np.abs(np.diff(points[:, np.argsort(keys)], axis=1)).sum(axis=0) == 1).all()


WORDS = {"en": "the of and to in that with was for are this not from they have", "de": "der die und das nicht mit sich auf ist eine dem auch werden",
         "es": "el los que una para con por las del como pero más sobre"}


def test_languages_of_held_out_and_mixed_texts(spark):
    draw = random.Random(2)
    text = lambda lang, n=40: " ".join(draw.choices(WORDS[lang].split(), k=n))
    labelled = spark.createDataFrame(
        [(k, text(lang), lang) for k, lang in enumerate(list(WORDS) * 30)] + [(900, None, "en"), (901, "free", None)], "doc_id long, text string, lang string")
    model = languages.learn(labelled)
    assert model[0] == sorted(WORDS)
    texts = [text(lang) for lang in list(WORDS) * 10] + [text("en", 60) + " " + text("de", 30), None, "", "123 !?", "Δ" * 300]
    found = sorted(languages.identify(frame(spark, texts), model).collect(), key=lambda r: r.doc_id)
    assert [r.lang_pred for r in found[:31]] == list(WORDS) * 10 + ["en"]
    assert 0.5 < found[30].score < 0.85
    assert [(r.lang_pred, r.score) for r in found[31:34]] == [("und", 0.0)] * 3
    kept = languages.in_known_language(frame(spark, texts), model)
    assert kept.columns == ["doc_id", "text", "score", "row"] and sorted(r.doc_id for r in kept.collect()) == list(range(31))


def test_words_share_their_encoded_letters(vocabularies, monkeypatch):
    definition = (vocabularies / "word_bpe_49k.json").read_text(encoding="utf-8")
    tokenizer, runs = Tokenizer.from_str(definition), []
    run = sequence_packing.WordEncoder.run
    monkeypatch.setattr(sequence_packing.WordEncoder, "run", lambda self, text: runs.append(text) or run(self, text))
    encoder = sequence_packing.WordEncoder(definition)
    every = "".join(map(chr, range(33, 0x250)))
    for text in ["Élan élan. ÉLAN! élan!", " ".join(every), " ".join(f"A{c}." for c in every), "it's 'TIS don't.'s <|endoftext|>. x_y a1"]:
        assert np.frombuffer(encoder.encode(text), "I").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert runs[:3] == ["élan", ".", "!"] and len(runs) == len(set(runs))


def test_nothing_learned_gives_no_language(spark):
    docs = frame(spark, ["some text"])
    model = languages.learn(docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang")))
    assert [r.lang_pred for r in languages.identify(docs, model).collect()] == ["und"]


def test_likelihood_by_word_matches_counts_and_bytes_sum_to_one(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(WORDS["en"].split() + ["Rare%d" % draw.randint(0, 99)], k=draw.randint(1, 80))) for _ in range(60)] + [None, "", " \t"]
    found = {r.doc_id: r for r in text_likelihood.score_texts(frame(spark, texts), F.col("doc_id") % 5 == 0).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    seen = Counter(w for i, words in enumerate(tokens) if i % 5 for w in words)
    for i, words in enumerate(tokens):
        want = sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in words)
        assert math.isclose(found[i].base_score, want, rel_tol=1e-9)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(seen[w] > 0 for w in words), seen.total())
        assert found[i].score <= 0
    learned = [found[i] for i in range(60) if i % 5 == 0]
    assert sum(r.score for r in learned) > sum(-math.log10(257) * len(texts[r.doc_id].encode()) for r in learned) / 2


def byte_score(learned: Counter[str], text: str) -> float:
    """The score by partial matching of bytes, with dictionaries of all contexts."""
    symbols = lambda t: [-1] * 5 + list(t.encode()) + [-2]
    after: defaultdict[tuple, Counter] = defaultdict(Counter)
    for t, times in learned.items():
        data = symbols(t)
        for at in range(5, len(data)):
            for size in range(6):
                after[tuple(data[at - size : at])][data[at]] += times

    def seen(context, byte):
        return (after[context][byte] - 0.5) / after[context].total()

    def p(context, byte):
        known = after.get(context, {})
        if byte in known:
            return seen(context, byte)
        if not known:
            return p(context[1:], byte)
        escape = 0.5 * len(known) / known.total()
        return escape / (1 - sum(seen(context[1:], b) for b in known)) * p(context[1:], byte) if context else escape / (257 - len(known))

    data = symbols(text)
    return sum(math.log10(p(tuple(data[at - 5 : at]), data[at])) for at in range(5, len(data)))


def test_rare_contexts_count_in_a_large_corpus(spark, monkeypatch):
    draw = random.Random(5)
    common = " ".join(draw.choices(WORDS["en"].split(), k=4_000))
    rare = ["".join(draw.choices("abcdefgh é", k=200)) for _ in range(20)]
    texts = [common] * 100 + rare + [rare[0][:100] + rare[1][50:], "zebra & ibex", ""]
    docs, held_out = frame(spark, texts), F.col("doc_id") >= 120
    learned = Counter(texts[:120])
    want = {i: byte_score(learned, texts[i]) for i in (0, 100, 119, 120, 121, 122)}
    for joined in (False, True):
        if joined:
            monkeypatch.setattr(text_likelihood, "SENT_RUNS", 2**-8)
        found = {r.doc_id: r.score for r in text_likelihood.score_texts(docs, held_out).collect()}
        assert len(found) == len(texts)
        assert {i: found[i] for i in want} == pytest.approx(want, rel=1e-6)


def test_empty_tables(spark, vocabularies):
    empty = frame(spark, [])
    assert token_counts.count_tokens(empty, (vocabularies / "piece_bpe_32k.model").read_bytes()).collect() == []
    assert sequence_packing.pack(empty, (vocabularies / "word_bpe_49k.json").read_text(encoding="utf-8"), 2).collect() == []
    assert text_likelihood.score_texts(empty, F.lit(False)).collect() == []
