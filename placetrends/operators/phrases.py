"""Terms of geocoded posts and the phrase trend fact table.

Unigrams (distinct per post, without stopwords, integers or one-character
tokens) and 2-, 3- and 4-token runs (every occurrence) are built as arrays with
built-in higher-order functions and exploded once. Stopwords and the phrase
dictionary are joined by broadcast on the map side, so the only shuffle is the
final count, which combines partially before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrends.functions.text import is_integer_text, lower, text_or_null
from placetrends.functions.tokens import DEFAULT_NGRAM_SIZES, TOKEN_PATTERN, ngrams, tokens
from placetrends.operators.posts import with_post_time
from placetrends.session import DEFAULT_BROADCAST_ROWS, DEFAULT_HOT_KEY_ROWS, fits_broadcast, materialize, skew_safe_join

GRAM_COLUMNS = ["ngram", "fips", "geonameid", "date", "hour"]
FILTER_BITS = 2**26
PHRASE_COUNT_COLUMNS = ["phrase", "date", "hour", "fips", "count"]


def phrase_dictionary(titles: DataFrame) -> DataFrame:
    """Distinct page titles, lower-cased, with underscores as spaces."""
    return titles.select(F.translate(lower("title"), "_", " ").alias("phrase")).distinct()


def tokenized_posts(geocoded: DataFrame, pattern: str = TOKEN_PATTERN, extra: tuple[str, ...] = ()) -> DataFrame:
    """Geocoded rows with a parsable time and non-missing text, with their
    UTC ``date``, ``hour`` and ``tokens``, and the post columns named in ``extra``."""
    timed = with_post_time(geocoded.withColumn("tweet_text", text_or_null("tweet_text")))
    return timed.where(F.col("created_ts").isNotNull() & F.col("tweet_text").isNotNull()).select(
        "fips", "geonameid", "date", "hour", "created_ts", *extra, tokens("tweet_text", pattern).alias("tokens")
    )


def _unigram_array():
    # Distinct tokens that are not integers and are longer than one character.
    return F.filter(
        F.array_distinct("tokens"),
        lambda t: ~t.rlike(r"^[+-]?[0-9]+$") & (F.length(t) > 1),
    )


def _tagged(arr, n: int):
    return F.transform(arr, lambda g: F.struct(g.alias("ngram"), F.lit(n).alias("n")))


def _gram_rows(tok: DataFrame, unigrams: bool, sizes) -> DataFrame:
    parts = []
    if unigrams:
        parts.append(_tagged(_unigram_array(), 1))
    parts += [_tagged(ngrams("tokens", n), n) for n in sizes]
    grams = parts[0] if len(parts) == 1 else F.concat(*parts)
    keep = [c for c in tok.columns if c != "tokens"]
    out = tok.select(*keep, F.explode(grams).alias("_g"))
    out = out.select(*keep, "_g.ngram", "_g.n")
    return out.where((F.col("n") == 1) | ~is_integer_text("ngram"))


def _drop_stopword_unigrams(grams: DataFrame, stopwords: DataFrame) -> DataFrame:
    # The stopword list is a fixed lookup table of a few hundred words.
    stop = F.broadcast(stopwords.select(F.col("word").alias("_stop")))
    cond = (grams["ngram"] == stop["_stop"]) & (grams["n"] == 1)
    return grams.join(stop, cond, "left_anti")


def post_unigrams(tok: DataFrame, stopwords: DataFrame) -> DataFrame:
    """One row per (post row, distinct non-stopword token)."""
    grams = _gram_rows(tok, True, ())
    return _drop_stopword_unigrams(grams, stopwords).select(*GRAM_COLUMNS)


def post_ngrams(tok: DataFrame, sizes=DEFAULT_NGRAM_SIZES) -> DataFrame:
    """One row per occurrence of every run of ``sizes`` tokens, stopwords kept."""
    return _gram_rows(tok, False, sizes).select(*GRAM_COLUMNS)


def matchable_phrases(dictionary: DataFrame, sizes=DEFAULT_NGRAM_SIZES) -> DataFrame:
    """Distinct phrases, as ``ngram``, that are short enough to be a gram."""
    short = F.size(F.split("phrase", " ")) <= max(1, *sizes)
    return dictionary.where(short).select(F.col("phrase").alias("ngram")).distinct()


def likely_phrases(grams: DataFrame, phrases: DataFrame) -> DataFrame:
    """The rows of ``grams`` that may be among ``phrases``, by a Bloom filter.

    The filter is a table of 2**20 words of 64 bits at most, so it is broadcast
    however large the dictionary is. Each phrase sets one bit. All phrases pass; of
    other grams only the share that meets a set bit, 14% with ten million phrases."""
    bit = F.pmod(F.xxhash64("ngram"), F.lit(FILTER_BITS))
    mask = F.expr("shiftleft(1L, cast(_bit % 64 as int))")
    place = (F.col("_bit") / 64).cast("long")
    words = phrases.select(bit.alias("_bit")).groupBy(place.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    found = grams.withColumn("_bit", bit).withColumn("_word", place).join(F.broadcast(materialize(words, "phrase_filter")), "_word")
    return found.where(F.col("_bits").bitwiseAND(mask) != 0).select(*grams.columns)


def dictionary_grams(tok: DataFrame, stopwords: DataFrame, dictionary: DataFrame,
                     sizes=DEFAULT_NGRAM_SIZES, extra: list[str] | None = None,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Unigrams and n-grams that are dictionary phrases, each gram row once.

    A dictionary too large to broadcast first drops most other grams by a filter.
    What is left is written and joined by shuffle, except for phrases with very many
    mentions, which are few and joined by broadcast. A stream has no such phrases
    split off."""
    phrases = matchable_phrases(dictionary, sizes)
    grams = _drop_stopword_unigrams(_gram_rows(tok, True, sizes), stopwords).select(*GRAM_COLUMNS, *(extra or []))
    if fits_broadcast(phrases, max_broadcast_rows):
        return grams.join(F.broadcast(phrases), "ngram", "left_semi")
    phrases = materialize(phrases, "phrases")
    likely = likely_phrases(grams, phrases)
    if tok.isStreaming:
        return likely.join(phrases, "ngram", "left_semi")
    return skew_safe_join(materialize(likely, "likely_phrases"), phrases, "ngram", max_broadcast_rows, hot_key_rows)


def count_phrases(dict_grams: DataFrame) -> DataFrame:
    """Mentions per (phrase, UTC date, hour, fips) over rows with a county."""
    return (
        dict_grams.where(F.col("fips").isNotNull())
        .groupBy(F.col("ngram").alias("phrase"), "date", "hour", "fips")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(*PHRASE_COUNT_COLUMNS)
    )


def count_dictionary_phrases(tok: DataFrame, stopwords: DataFrame, dictionary: DataFrame, sizes=DEFAULT_NGRAM_SIZES,
                             max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``count_phrases`` of ``dictionary_grams``. A dictionary too large to
    broadcast meets the counts of the grams that pass its filter instead of every
    gram, so no common phrase sends all its mentions to one task."""
    phrases = matchable_phrases(dictionary, sizes)
    grams = _drop_stopword_unigrams(_gram_rows(tok, True, sizes), stopwords)
    if fits_broadcast(phrases, max_broadcast_rows):
        return count_phrases(grams.join(F.broadcast(phrases), "ngram", "left_semi"))
    phrases = materialize(phrases, "phrases")
    return count_phrases(likely_phrases(grams, phrases)).join(phrases.withColumnRenamed("ngram", "phrase"), "phrase", "left_semi").select(*PHRASE_COUNT_COLUMNS)
