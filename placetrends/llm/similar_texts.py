"""Documents with nearly the same word shingles: an exact Jaccard join.

Every pair of documents whose shingle sets have the wanted similarity is found,
without comparing all pairs:

1. Equal sets become one. Each set's shingles are ordered from rare to common;
   two similar sets must share some of their first few.
2. Sets are dealt into groups of similar ones: those whose shared shingle
   is the same. A group has a bounded number of words; larger ones are split.
3. Sets are compared within their group. Where many are linked, one stands for
   them, and these few are joined in the same way; so a cluster of any size is
   connected before its groups would be compared with each other.
4. A matrix of shingles by groups tells which groups outside its own cluster a set
   has to look at. There the set's overlap with the union of the group's shingles
   bounds its overlap with any member, and only groups that pass are opened.
5. Links within a group are reduced to a spanning forest before they leave the
   task, then joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.llm.components import connected_components
from placetrends.llm.corpus import attach, read
from placetrends.llm.words import mix, shingle_hashes, word_hashes
from placetrends.session import materialize

#: The commonest shingles whose counts order the others; bounds what is broadcast.
#: It changes how many candidates there are, never which pairs are found.
COMMON_SHINGLES = 2**18
#: How many of the rarest shingles two similar sets are sure to share; one alone is
#: often shared by chance.
SHARED = 4
#: Shingles counted at once in a task, and those of a group's members, of the
#: queries that meet it, and of all that a task holds.
COUNTED, GROUP, QUERIES, TASK = 2**21, 2**18, 2**19, 2**20
#: Sets linked to one other within a group from which that one stands for them when
#: groups are compared.
MERGED = 8
#: Sets whose texts are known by a broadcast table; beyond it they are joined.
KNOWN_SETS = 2**19


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    before, shingles = None, np.empty(0, np.uint64)
    for text in batch.column("text").cast(pa.large_binary()):
        text = text.as_py() or b""
        if text != before:
            before, shingles = text, np.unique(shingle_hashes(word_hashes(text), size))
        yield shingles


def common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The commonest shingles and about how many documents have each. Tasks count
    all their shingles and report those seen at least twice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            shingles, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(shingles[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

        words = 0
        for batch in batches:
            for shingles in _sets(batch, size):
                held.append(shingles)
                words += len(shingles)
                if words > COUNTED:
                    yield counted()
                    words = 0
        if held:
            yield counted()

    top = (docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow())
    shingles, n = (top[name].to_numpy() for name in ("shingle", "n"))
    order = np.argsort(shingles.view(np.uint64))
    return shingles.view(np.uint64)[order], n[order]


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def _shingled(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: a hash of its text, the number of its shingles, a 128-bit signature of their set,
    and the rarest ones, of which any set with ``percent`` in common has SHARED, or
    as many as have to be in common."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = common.value
        for batch in batches:
            n, low, high, rare = [], [], [], []
            for shingles in _sets(batch, size):
                at = np.searchsorted(keys, shingles)
                known = np.zeros(len(shingles), np.int64)
                if len(keys):
                    at[at == len(keys)] = 0
                    known = np.where(keys[at] == shingles, counts[at], 0)
                enough = len(shingles) + (-percent * len(shingles) // 100) + SHARED
                n.append(len(shingles))
                low.append(int(shingles.sum(dtype=np.uint64).astype(np.int64)))
                high.append(int(np.bitwise_xor.reduce(mix(shingles), initial=np.uint64(0)).astype(np.int64)))
                rare.append(shingles[np.argsort(known, kind="stable")[:enough]].view(np.int64))
            offsets = np.cumsum([0, *map(len, rare)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rare) if rare else np.empty(0, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(n, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), lists],
                ["doc_id", "text_hash", "n_shingles", "low", "high", "rare"])

    return _hashed(docs).mapInArrow(
        summarise, "doc_id long, text_hash long, n_shingles long, low long, high long, rare array<long>")


def _compare(percent: int):
    """The function that compares each query with the members of its group. Both
    come as rows of (part, id, is_member, is_query, shingles), where a part is a
    group with all its queries or a share of them."""

    def forest(members: pd.DataFrame, queries: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids = np.unique(np.concatenate([members["id"], queries["id"]]))
        label = np.arange(len(ids))
        node = np.searchsorted(ids, members["id"])
        sizes = members["shingles"].map(len).to_numpy()
        union = np.concatenate(members["shingles"].to_list())
        order = np.argsort(union, kind="stable")
        union, owner = union[order], np.repeat(np.arange(len(members)), sizes)[order]
        for own, shingles in zip(np.searchsorted(ids, queries["id"]), queries["shingles"], strict=True):
            first, last = np.searchsorted(union, shingles), np.searchsorted(union, shingles, "right")
            if 100 * np.count_nonzero(last > first) < percent * len(shingles):
                continue
            runs = last - first
            within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
            shared = np.bincount(owner[np.repeat(first, runs) + within], minlength=len(members))
            linked = node[100 * shared >= percent * (len(shingles) + sizes - shared)]
            labels = np.unique(label[np.append(linked, own)])
            if len(labels) > 1:
                label[np.isin(label, labels)] = labels[0]
        moved = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [part for _, part in rows.drop_duplicates(["part", "id"]).groupby("part")]
        found = [forest(part[part["is_member"]], part[part["is_query"]]) for part in parts]
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype=np.int64)

    return links


def _compared(docs: DataFrame, sets: DataFrame, members: DataFrame, visits: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect each visitor (``id``, ``n_shingles``,
    ``group``) with the similar ones of the group's ``members`` (``id``, ``group``)."""
    loads = visits.groupBy("group").agg(F.ceil(F.sum("n_shingles") / QUERIES).alias("shares"), F.sum("n_shingles").alias("load"))
    loads = materialize(loads, "group_loads")
    tasks = max(1, -(-(loads.agg(F.sum("load")).first()[0] or 0) // TASK))
    part = lambda share: F.xxhash64("group", share).alias("part")
    queries = attach(visits, loads, ["group"], "inner").select(
        "id", part(F.pmod(F.xxhash64("id"), "shares")), F.lit(False).alias("is_member"), F.lit(True).alias("is_query"))
    members = attach(members, loads, ["group"], "inner").select(
        "id", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share")).select(
        "id", part(F.col("share")), F.lit(True).alias("is_member"), F.lit(False).alias("is_query"))
    # A set that is a member and a query of a part is sent there once.
    places = materialize(queries.unionByName(members).groupBy("id", "part").agg(
        F.max("is_member").alias("is_member"), F.max("is_query").alias("is_query")), "places")
    shared_parts = materialize(places.groupBy("part").agg(F.count("*").alias("n")).where("n > 1").select("part"), "shared_parts")
    places = attach(places, shared_parts, ["part"], "left_semi")
    places = materialize(attach(places, sets.select("id", "doc_id", "text_hash"), ["id"], "inner", KNOWN_SETS), "places")

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                sets = pa.array([s.view(np.int64) for s in _sets(rows, size)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], sets], [*rows.schema.names[:-1], "shingles"])

    return (
        attach(_hashed(docs), places, ["doc_id", "text_hash"], "inner")
        .select("part", "id", "is_member", "is_query", "text")
        .mapInArrow(with_shingles, "part long, id long, is_member boolean, is_query boolean, shingles array<long>")
        .groupBy(F.pmod("part", F.lit(tasks))).applyInPandas(_compare(percent), "a long, b long")
    )


def _links(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Enough links (``a``, ``b``) between similar sets to connect all that are."""
    listed = sets.select("id", "n_shingles", F.explode("rare").alias("shingle"))
    shared = materialize(listed.groupBy("shingle").agg(F.count("*").alias("n_sets"), F.sum("n_shingles").alias("weight")).where("n_sets > 1"),
                         "shared_shingles")
    hits = materialize(attach(listed, shared, ["shingle"], "inner"), "shingle_hits")
    home = F.max(F.struct("n_sets", "shingle", "weight"))
    # Groups have negative numbers and sets others, so that either can name a class.
    homes = materialize(hits.groupBy("id", "n_shingles").agg(home.alias("home")).select(
        "id", "n_shingles",
        F.xxhash64("home.shingle", F.pmod(F.xxhash64("id"), F.ceil(F.col("home.weight") / GROUP))).bitwiseOR(F.lit(-(2**63))).alias("group")),
        "groups")
    within = materialize(_compared(docs, sets, homes.select("id", "group"), homes, size, percent), "links_within_groups")

    # One set stands for all that its group linked to it. Linking those few first
    # shows which groups hold the same cluster and need no further comparison.
    first = materialize(within.groupBy("a").agg(F.min("b").alias("b")), "first_links")
    many = materialize(first.groupBy("b").agg(F.count("*").alias("n")).where(F.col("n") >= MERGED).select(F.col("b").alias("id")), "cluster_heads")
    between_heads = None
    names = first.select("b").distinct().select("b", F.col("b").alias("name"))
    if many.limit(2).count() > 1:
        between_heads = materialize(_links(docs, materialize(attach(sets, many, ["id"], "left_semi"), "heads"), size, percent), "head_links")
        heads = materialize(connected_components(between_heads), "head_components").withColumnRenamed("node", "b")
        names = attach(names, heads, ["b"]).select("b", F.coalesce("component", "name").alias("name"))
    names = materialize(names, "head_names")
    clusters = materialize(
        attach(first, names, ["b"], "inner").select(F.col("a").alias("id"), "name").unionByName(names.select(F.col("b").alias("id"), "name"))
        .groupBy("id").agg(F.min("name").alias("name")), "clusters")

    # A class is a cluster that is larger than a group, or else a group. All that
    # is similar within a class is connected by now.
    large = materialize(attach(homes, clusters, ["id"], "inner").groupBy("name").agg(F.sum("n_shingles").alias("weight"))
                        .where(F.col("weight") > GROUP), "large_clusters")
    known = materialize(attach(clusters, large, ["name"], "inner"), "sets_of_large_clusters")
    members = materialize(attach(homes, known, ["id"]).select(
        "id", F.coalesce("name", "group").alias("class"), F.coalesce("weight", F.lit(0)).alias("weight"),
        F.when(F.isnull("name"), F.col("group")).otherwise(
            F.xxhash64("name", F.pmod(F.xxhash64("id"), F.ceil(F.col("weight") / GROUP)))).alias("group")), "members")

    placed = materialize(attach(hits.select("id", "n_shingles", "shingle"), members, ["id"], "inner"), "placed_hits")
    matrix = materialize(placed.groupBy("shingle", "class", "weight", "group").agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")), "shingles_by_group")
    classes = materialize(matrix.select("shingle", "class", "weight").distinct(), "shingles_by_class")
    # The smaller class visits the groups of the larger one.
    other = classes.select("shingle", F.col("class").alias("other"), F.col("weight").alias("other_weight"))
    apart = classes.join(other, "shingle").where(
        F.struct("weight", "class") < F.struct(F.col("other_weight").alias("weight"), F.col("other").alias("class"))).select("shingle", "class", "other")
    visits = materialize(
        placed.select("id", "n_shingles", "shingle", "class").join(apart, ["shingle", "class"])
        .join(matrix.select("shingle", F.col("class").alias("other"), "group", "least", "most"), ["shingle", "other"])
        .where((100 * F.col("most") >= percent * F.col("n_shingles")) & (percent * F.col("least") <= 100 * F.col("n_shingles")))
        .groupBy("id", "n_shingles", "group").agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * percent / 100))).drop("shared"), "group_visits")
    links = within.unionByName(_compared(docs, sets, members.select("id", "group"), visits, size, percent))
    return links if between_heads is None else links.unionByName(between_heads)


def similar_texts(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Classes of similar documents: ``doc_id``, ``n_shingles``, ``component_id``.

    Needs ``doc_id`` (whole numbers) and ``text``. Words are runs without white
    space, A-Z in lower case; a document's set holds its distinct runs of
    ``size`` words, or the whole sequence of a shorter text. Two documents are
    linked when their sets have at least ``percent`` of their union in common. A
    component is named by the smallest ``doc_id`` that links reach. Texts that
    are null or without words have no shingles and no links. Repeated rows are
    repeated in the result, and rows that repeat a ``doc_id`` with another text
    have links of their own; an empty table gives no rows.
    """
    rows = materialize(_shingled(docs, size, percent), "document_shingles")
    sets = materialize(
        rows.where("n_shingles > 0 and doc_id is not null").groupBy("low", "high", "n_shingles")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("text"), F.count("*").alias("copies"), F.first("rare").alias("rare"))
        .select(F.monotonically_increasing_id().alias("id"), "text.*", "low", "high", "n_shingles", "copies", "rare"), "distinct_sets")
    components = materialize(connected_components(_links(docs, sets, size, percent)), "components").withColumnRenamed("node", "id")
    classes = materialize(
        attach(sets.select("low", "high", "copies", "id", "doc_id"), components, ["id"])
        .where("copies > 1 or component is not null")
        .select("low", "high", "doc_id", F.coalesce("component", "id").alias("component")), "similar_classes")
    names = materialize(classes.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component_names")
    classes = materialize(attach(classes.select("low", "high", "component"), names, ["component"], "inner").drop("component"), "similar_classes")
    return attach(rows.select("doc_id", "n_shingles", "low", "high"), classes, ["low", "high"]).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of ``documents`` that share 85% of their four-word shingles."""
    return similar_texts(read(spark, base_dir, "documents", "doc_id", "text"), size=4, percent=85)
