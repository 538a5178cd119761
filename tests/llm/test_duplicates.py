"""Exact and near duplicates against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from placetrends.llm import similar_texts as similar
from placetrends.llm.components import connected_components
from placetrends.llm.exact_duplicates import exact_duplicates
from placetrends.llm.similar_texts import similar_texts
from placetrends.session import materialize

DOCS = "doc_id long, text string, content_hash string, component_id int"


def frame(spark, rows):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)


def test_exact_duplicates_match_brute_force(spark):
    texts = ["a b", "ab", " a\tb\n", "A b", None, "", " ", "a b", "é", "long " * 5000, "long  " * 5000]
    rows = [(i, t) for i, t in enumerate(texts * 3)] + [(None, "ab"), (None, "alone")]
    found = exact_duplicates(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    want = {}
    for body, members in groups.items():
        keep = min(members)[2]
        for _, _, i in members:
            digest = hashlib.sha256(body.encode()).hexdigest()
            want[i, digest] = (keep if len(members) > 1 else i, len(members), i == (keep if len(members) > 1 else i))
    assert {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in found} == want


def test_repeated_rows_share_a_decision(spark):
    found = exact_duplicates(frame(spark, [(1, "same"), (1, "same"), (2, "same")])).collect()
    assert sorted((r.doc_id, r.kept, r.group_size) for r in found) == [(1, True, 3), (1, True, 3), (2, False, 3)]


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def brute_components(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    name = {i: i for i in sets}
    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= percent * len(x | y) and name[a] != name[b]:
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {k: new if v == old else v for k, v in name.items()}
    return {i: (len(sets[i]), name[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_similar_texts_match_brute_force(spark, size, percent):
    draw = random.Random(size)
    words = [f"w{k}" for k in range(60)]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  two"), (5, "one two three")]
    for _ in range(25):
        base = draw.choices(words, k=draw.randint(3, 120))
        for _ in range(draw.randint(1, 6)):
            for _ in range(draw.randint(0, 3)):
                base[draw.randrange(len(base))] = draw.choice(words)
            rows.append((len(rows), " ".join(base)))
    found = similar_texts(frame(spark, rows), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(rows, size, percent)


def test_many_copies_and_one_common_passage(spark):
    common = " ".join(f"c{k}" for k in range(30))
    rows = [(i, common + " end") for i in range(500)]
    rows += [(500 + i, common + " " + " ".join(f"own{i}x{k}" for k in range(40))) for i in range(100)]
    found = {r.doc_id: r.component_id for r in similar_texts(frame(spark, rows)).collect()}
    assert all(found[i] == (0 if i < 500 else i) for i in found) and len(found) == 600


@pytest.fixture
def small_groups(monkeypatch):
    """Groups of a few sets, so that few rows fill many."""
    monkeypatch.setattr(similar, "GROUP", 7000)
    monkeypatch.setattr(similar, "QUERIES", 14_000)
    monkeypatch.setattr(similar, "TASK", 28_000)


def near_copies(n: int) -> list[tuple[int, str]]:
    """Made-up texts of 200 words, each with one word of its own."""
    words = [f"w{k}" for k in range(200)]
    return [(i, " ".join([*words[: i % 200], f"own{i}", *words[i % 200 + 1 :]])) for i in range(n)]


def test_clusters_larger_than_a_group_match_brute_force(spark, small_groups):
    draw = random.Random(1)
    rows = near_copies(150)
    for _ in range(12):
        base = draw.choice(rows)[1].split()
        for _ in range(draw.randint(2, 30)):
            base[draw.randrange(len(base))] = f"x{draw.randrange(40)}"
        rows += [(len(rows) + k, " ".join([*base, *["end"] * k])) for k in range(3)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(frame(spark, rows)).collect()}
    assert found == brute_components(rows, 5, 80)


def test_most_sets_of_a_large_cluster_visit_no_other_group(spark, small_groups, monkeypatch):
    visits = 0

    def counted(df, name="stage"):
        nonlocal visits
        out = materialize(df, name)
        if name == "group_visits":
            visits += out.count()
        return out

    monkeypatch.setattr(similar, "materialize", counted)
    assert {r.component_id for r in similar_texts(frame(spark, near_copies(800))).collect()} == {0}
    assert visits < 800


def test_rows_that_repeat_an_id_keep_their_own_links(spark):
    one, two = (" ".join(f"{name}{k}" for k in range(50)) for name in "ab")
    rows = [(5, one), (5, two), (3, one + " end"), (7, two + " end"), (9, "alone")]
    found = sorted((r.doc_id, r.component_id) for r in similar_texts(frame(spark, rows)).collect())
    assert found == [(3, 3), (5, 3), (5, 5), (7, 5), (9, 9)]


def test_components_of_a_long_path(spark):
    edges = [(k, k + 1) for k in range(200)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(201)}, 500: 500, 501: 500}


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert exact_duplicates(empty).collect() == []
    assert similar_texts(empty).collect() == []
