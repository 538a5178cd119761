"""The state of users whose profile location can't be resolved, from how resolved users
of each state post.

A naive Bayes model over traits: the words of a user's posts and profile, time zone,
language and geotagged place. A trait counts once per user, so heavy posters weigh no
more than others. The model is a table of traits and states; users meet it by a join.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrends.functions.text import text_or_null
from placetrends.functions.tokens import tokens
from placetrends.session import DEFAULT_BROADCAST_ROWS, DEFAULT_HOT_KEY_ROWS, fits_broadcast, materialize, skew_safe_join

WHOLE_TRAITS = ("user_time_zone", "user_lang", "place_full_name")
WORD_TRAITS = ("tweet_text", "user_description")
#: Posts whose traits one task holds to find the distinct ones.
POSTS_PER_TASK = 100_000


def by_user(rows: DataFrame, parts: int = 0) -> DataFrame:
    """``rows`` with those of a user together, in ``parts`` partitions or as many as the
    session gives a shuffle, if that is more."""
    return rows.repartition(max(parts, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "user_id")


def user_traits(posts: DataFrame) -> DataFrame:
    """Distinct (``user_id``, ``trait``): a column's name and a word or value of it. The
    part of a geotagged place behind its last comma, mostly a state, is a trait too.

    Posts are gathered by user before they are cut into words, since they take far less
    room than their traits, which then need no shuffle to be made distinct or to meet
    their user."""
    def named(c: str, value: Column) -> Column:
        return F.concat(F.lit(f"{c}:"), value)

    none = F.array().cast("array<string>")
    words = [F.transform(F.coalesce(tokens(text_or_null(c)), none), partial(named, c)) for c in WORD_TRAITS]
    whole = F.array_compact(F.array(*[named(c, text_or_null(c)) for c in WHOLE_TRAITS], named("region", F.substring_index(text_or_null("place_full_name"), ", ", -1))))
    posts = posts.where(F.col("user_id").isNotNull()).select("user_id", *WHOLE_TRAITS, *WORD_TRAITS)
    return by_user(posts, -(-posts.count() // POSTS_PER_TASK)).select("user_id", F.explode(F.array_distinct(F.concat(whole, *words))).alias("trait")).distinct()


def telling_traits(traits: DataFrame, known: DataFrame, smoothing: float = 10.0, deviations: float = 5.0) -> DataFrame:
    """(``trait``, ``gains``): how much a trait speaks for each state that it occurs in.
    ``traits`` has a row with ``trait`` and ``state`` for each trait of each known user.

    Most words are as common in one state as in another, and their chance differences
    would outweigh the few traits that tell. Those whose log-likelihood ratio against an
    even spread isn't ``deviations`` standard deviations above its mean are left out.

    A trait's share of a state's users is estimated as if ``smoothing`` more users lived
    there who are like those of all states, so small states win nothing by chance."""
    states = known.groupBy("state").agg(F.count(F.lit(1)).alias("users"))
    size = states.agg(F.struct(F.sum("users").alias("users"), (F.count(F.lit(1)) - 1).alias("free"))).scalar()
    seen = traits.groupBy("trait", "state").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(states), "state")
    # At most one entry per state, so it fits a row.
    rows = seen.groupBy("trait").agg(F.sum("n").alias("_with"), F.collect_list(F.struct("state", "n", "users")).alias("_seen")).withColumn("_size", size)
    over_even = lambda s: s["n"] * F.col("_size.users") / F.col("_with")
    ratio = 2 * F.aggregate("_seen", F.lit(0.0), lambda total, s: total + s["n"] * F.log(over_even(s) / s["users"]))
    gains = F.transform("_seen", lambda s: F.struct(s["state"].alias("state"), F.log1p(over_even(s) / smoothing).alias("gain")))
    return rows.where(ratio > F.col("_size.free") + deviations * F.sqrt(2 * F.col("_size.free"))).select("trait", gains.alias("gains"))


def infer_states(traits: DataFrame, known: DataFrame, users: DataFrame, smoothing: float = 10.0, deviations: float = 5.0,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """(``user_id``, ``state_fips``) for each of ``users``, learned from the users in
    ``known`` (``user_id``, ``state``); no rows when nobody is known. Equal scores go to
    the lowest state, and users without a telling trait to the commonest.

    Where no user of a state has a trait, the state's score falls by the same amount for
    each such trait, so only states that a trait occurs in are joined and summed."""
    states = known.groupBy("state").agg(F.count(F.lit(1)).alias("users"))
    bases = states.agg(F.sort_array(F.collect_list(F.struct("state", "users")))).scalar()
    roles = known.select("user_id", "state").join(users.select("user_id", F.lit(True).alias("asked")), "user_id", "full")
    # Users are few beside their traits, which so are neither shuffled nor sorted.
    traits = materialize(traits.join(roles.hint("shuffle_hash"), "user_id"), "known_and_asked_traits")
    gains = materialize(telling_traits(traits.where(F.col("state").isNotNull()), known, smoothing, deviations), "trait_gains")
    asked = traits.where("asked").select("user_id", "trait")
    if fits_broadcast(gains, max_broadcast_rows):
        # Gains are much longer than traits, so they are added where a user's traits are together.
        telling = asked.join(F.broadcast(gains.select("trait")), "trait", "left_semi")
        told = by_user(telling, traits.rdd.getNumPartitions()).join(F.broadcast(gains), "trait")
    else:
        told = skew_safe_join(asked, gains, "trait", max_broadcast_rows, hot_key_rows)
    # The entry without a state counts the traits.
    one = F.array(F.struct(F.lit(None).cast("string").alias("state"), F.lit(1.0).alias("gain")))
    sums = told.select("user_id", F.explode(F.concat("gains", one)).alias("_g")).groupBy("user_id", "_g.state").agg(F.sum("_g.gain").alias("gain"))
    gained = sums.groupBy("user_id").agg(
        F.sum(F.when(F.col("state").isNull(), F.col("gain"))).alias("traits"),
        F.map_from_entries(F.collect_list(F.when(F.col("state").isNotNull(), F.struct("state", "gain")))).alias("gained"))
    rows = users.select("user_id").join(gained, "user_id", "left").withColumn("_states", bases)
    none = F.create_map().cast("map<string,double>")
    score = lambda s: (
        F.log(s["users"]) + F.coalesce("traits", F.lit(0)) * F.log(smoothing / (s["users"] + smoothing))
        + F.coalesce(F.try_element_at(F.coalesce("gained", none), s["state"]), F.lit(0.0)))
    scored = F.transform("_states", lambda s: F.struct(score(s).alias("score"), s["state"].alias("state")))
    best = F.aggregate(F.slice(scored, 2, F.size(scored)), scored[0], lambda a, b: F.when(b["score"] > a["score"], b).otherwise(a))
    return rows.where(F.size("_states") > 0).select("user_id", best["state"].alias("state_fips"))
