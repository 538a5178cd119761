"""Fixed expressions that people post but the phrase dictionary lacks.

Words that belong together occur together more often than chance would have it, however
the expression is cut in two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrends.functions.tokens import DEFAULT_NGRAM_SIZES, ngrams
from placetrends.session import materialize, skew_safe_join, small_side


def token_runs(tok: DataFrame, sizes) -> DataFrame:
    """A row (``run``, ``user_id``, ``fips``) for every occurrence of every run."""
    return tok.select("user_id", "fips", F.explode(F.concat(*[ngrams("tokens", n) for n in sizes])).alias("run"))


def frequent_runs(runs: DataFrame, min_users: int) -> DataFrame:
    """Occurrences and distinct users of each run that enough users posted. Counting per
    user first keeps what any one task holds small, however common a run is."""
    per_user = runs.groupBy("run", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("run").agg(F.sum("n").alias("count"), F.count("user_id").alias("users")).where(F.col("users") >= min_users)


def dictionary_candidates(tok: DataFrame, stopwords: DataFrame, dictionary: DataFrame, min_users: int = 20,
                          sizes=DEFAULT_NGRAM_SIZES) -> DataFrame:
    """Runs of ``sizes`` tokens outside the dictionary that at least ``min_users`` users
    posted and whose first and last tokens are words but no stopwords. ``cohesion`` is the
    log of how much more often a run occurs than its parts would meet by chance, at the
    cut where that is least; only runs above 0 are kept.

    Whoever posts a run posts its parts, so counts of frequent runs are all it takes."""
    total = tok.agg(F.sum(F.size("tokens"))).scalar()
    frequent = materialize(frequent_runs(token_runs(tok, range(1, max(sizes) + 1)), min_users), "frequent_runs")
    words = F.split("run", " ")
    stop = F.broadcast(stopwords.select("word").distinct())
    runs = frequent.select("*", words[0].alias("_first"), F.element_at(words, -1).alias("_last"), F.size(words).alias("_size")).where(
        F.col("_size").isin(list(sizes)) & F.col("_first").rlike(r"\p{L}") & F.col("_last").rlike(r"\p{L}"))
    for end in ("_first", "_last"):
        runs = runs.join(stop, runs[end] == stop["word"], "left_anti")
    known = materialize(dictionary.select(F.col("phrase").alias("run")).distinct(), "phrases")
    runs = materialize(runs.join(small_side(known), "run", "left_anti").select("run", "count", "users"), "candidate_runs")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = runs.select("run", "count", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut")).select(
        "run", "count", "cut", F.posexplode(F.array(part(F.lit(1), F.col("cut")), part(F.col("cut") + 1, F.size(words)))).alias("_side", "part"))
    parts = frequent.select(F.col("run").alias("part"), F.col("count").alias("_part"))
    chance = skew_safe_join(cuts, parts, "part").groupBy("run", "count", "cut").agg(F.product("_part").alias("_parts"))
    bonds = chance.groupBy("run").agg(F.min(F.log(F.col("count") * total / F.col("_parts"))).alias("cohesion")).where(F.col("cohesion") > 0)
    kept = materialize(runs.join(bonds, "run"), "cohesive_runs")
    places = skew_safe_join(token_runs(tok, sizes).where(F.col("fips").isNotNull()), kept.select("run"), "run")
    counties = places.select("run", "fips").distinct().groupBy("run").agg(F.count(F.lit(1)).alias("counties"))
    return kept.join(counties, "run", "left").select(
        F.col("run").alias("phrase"), "count", "users", F.coalesce("counties", F.lit(0)).alias("counties"), "cohesion")
