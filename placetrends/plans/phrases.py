"""The phrase trend jobs: terms of geocoded posts, the dictionary, the phrase
fact table (phrase, date, hour, fips, count) and every query over it.

The fact table is built from one lazy plan over the posts: filter, broadcast
join to the mapping, tokenise, explode, broadcast anti/semi joins with stopwords
and dictionary, and a single partially-combined count. Queries that read the
fact table more than once get it as a written table in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.operators import collocations, heavy_hitters, maps, trends
from placetrends.operators import phrases as ph
from placetrends.operators.posts import with_post_time
from placetrends.functions.tokens import TOKEN_PATTERN
from placetrends.operators.geocode import geocode_posts
from placetrends.plans.geocoding import GEOCODED_CTES, classes_sql
from placetrends.plans.standardize import Standardization
from placetrends.session import DEFAULT_BROADCAST_ROWS, materialize, run_dir, spread
from placetrends.sources.files import read_stored, replace_partitions, write_tsv
from placetrends.sources.tables import Tables

PHRASE_COUNTS = "phrase string, date date, hour int, fips string, count bigint"
DATES_PER_BATCH = 31


class PhraseRun:
    """The tokenised geocoded posts and phrase counts of one run."""

    def __init__(self, spark: SparkSession, base_dir: str, dates=None):
        self.spark = spark
        self.tables = Tables(spark, base_dir)
        self.run = Standardization(spark, base_dir)
        posts = None
        if dates is not None:
            wanted = [F.lit(d).cast("date") for d in dates]
            base = self.tables.posts
            posts = with_post_time(base).where(F.col("date").isin(*wanted)).select(*base.columns)
        self.geo_run = Standardization(spark, base_dir, posts=posts) if posts is not None else self.run
        self.base_dir = base_dir

    def tokens(self, mapping: DataFrame | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
        m = mapping if mapping is not None else materialize(self.run.mapping, "mapping")
        # Tokenising is the heavy per-row step: re-split an under-split scan first.
        posts = spread(self.geo_run.posts, "tweet_id")
        return ph.tokenized_posts(geocode_posts(posts, m, self.run.zones, DEFAULT_BROADCAST_ROWS), extra=extra)

    def dictionary(self) -> DataFrame:
        return ph.phrase_dictionary(self.tables.titles)

    def dictionary_grams(self, mapping: DataFrame | None = None) -> DataFrame:
        return ph.dictionary_grams(self.tokens(mapping), self.tables.stopwords, self.dictionary())

    def counts(self, mapping: DataFrame | None = None) -> DataFrame:
        return ph.count_dictionary_phrases(self.tokens(mapping), self.tables.stopwords, self.dictionary())


def phrase_fact(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    """The phrase fact table as a written table: the one at ``stored``, a path that
    ``phrase_counts`` wrote, or a new one in the work folder."""
    if stored:
        return read_stored(spark, stored, PHRASE_COUNTS)
    return materialize(PhraseRun(spark, base_dir).counts(), "phrase_counts")


def _counts(spark: SparkSession, base_dir: str, stored: str | None) -> DataFrame:
    """The fact table for a query that reads it once."""
    return phrase_fact(spark, base_dir, stored) if stored else PhraseRun(spark, base_dir).counts()


# --- terms ---------------------------------------------------------------------

def phrase_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds the dictionary and writes it as a lookup table."""
    path = f"{run_dir(spark, 'phrase_dictionary')}/dictionary"
    ph.phrase_dictionary(Tables(spark, base_dir).titles).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def post_unigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    r = PhraseRun(spark, base_dir)
    return ph.post_unigrams(r.tokens(), r.tables.stopwords)


def post_ngrams(spark: SparkSession, base_dir: str) -> DataFrame:
    return ph.post_ngrams(PhraseRun(spark, base_dir).tokens())


def dictionary_ngrams(spark: SparkSession, base_dir: str) -> DataFrame:
    return PhraseRun(spark, base_dir).dictionary_grams()


def dictionary_candidates(spark: SparkSession, base_dir: str, min_users: int = 20) -> DataFrame:
    """Expressions that many users post but the phrase dictionary lacks."""
    r = PhraseRun(spark, base_dir)
    tok = materialize(r.tokens(extra=("user_id",)).select("user_id", "fips", "tokens"), "post_tokens")
    return collocations.dictionary_candidates(tok, r.tables.stopwords, r.dictionary(), min_users)


def phrase_counts(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Builds the fact table, writes it partitioned by date and returns it."""
    path = out_path or f"{run_dir(spark, 'phrase_counts')}/phrase_counts"
    counts = PhraseRun(spark, base_dir).counts().hint("rebalance", "date")
    counts.write.mode("overwrite").partitionBy("date").parquet(path)
    return spark.read.schema(PHRASE_COUNTS).parquet(path).select(*ph.PHRASE_COUNT_COLUMNS)


def post_dates(spark: SparkSession, base_dir: str) -> list:
    """Distinct UTC post dates (a short list, one per day of data)."""
    posts = with_post_time(Tables(spark, base_dir).posts)
    return [r["date"] for r in posts.where(F.col("date").isNotNull()).select("date").distinct().orderBy("date").collect()]


def refresh_phrase_counts(spark: SparkSession, base_dir: str, batches=None,
                          table_path: str | None = None) -> DataFrame:
    """Updates the fact table one batch of UTC dates at a time; each batch is
    recomputed from all posts of its dates and replaces only those date
    partitions, so reruns and any order give the same table; a date without
    phrases any more is emptied. A batch reads the posts once, so by default it has
    up to DATES_PER_BATCH dates."""
    path = table_path or f"{run_dir(spark, 'refresh_phrase_counts')}/phrase_counts"
    run = Standardization(spark, base_dir)
    mapping = materialize(run.mapping, "mapping")
    if batches is None:
        every = post_dates(spark, base_dir)
        batches = [every[k : k + DATES_PER_BATCH] for k in range(0, len(every), DATES_PER_BATCH)]
    for dates in batches:
        names = {str(d) for d in dates}
        counts = PhraseRun(spark, base_dir, dates=sorted(names)).counts(mapping).hint("rebalance", "date")
        replace_partitions(counts, path, ["date"], lambda partition, names=names: partition["date"] in names)
    return read_stored(spark, path, PHRASE_COUNTS).select(*ph.PHRASE_COUNT_COLUMNS)


# --- queries over the fact table ----------------------------------------------------
# ``stored`` names a fact table of an earlier run, which is then read instead of built.

def phrase_daily_series(spark: SparkSession, base_dir: str, phrases=("snow day",), stored: str | None = None) -> DataFrame:
    return trends.phrase_daily_series(_counts(spark, base_dir, stored), phrases)


def sleep_cycle_profile(spark: SparkSession, base_dir: str, groups=trends.SLEEP_CYCLE_GROUPS, stored: str | None = None) -> DataFrame:
    return trends.sleep_cycle_profile(_counts(spark, base_dir, stored), groups)


def top_phrases(spark: SparkSession, base_dir: str, k: int = 100, stored: str | None = None) -> DataFrame:
    return trends.top_phrases(_counts(spark, base_dir, stored), k)


def approx_top_phrases(spark: SparkSession, base_dir: str, k: int = 100, stored: str | None = None) -> DataFrame:
    return heavy_hitters.approx_top_phrases(_counts(spark, base_dir, stored), k)


def phrase_county_totals(spark: SparkSession, base_dir: str, pattern: str = "snow", stored: str | None = None) -> DataFrame:
    return trends.phrase_county_totals(_counts(spark, base_dir, stored), pattern)


def phrase_county_map(spark: SparkSession, base_dir: str, pattern: str = "snow", stored: str | None = None) -> DataFrame:
    """County totals for a phrase pattern (written as sorted TSV) and their classes."""
    totals = materialize(trends.phrase_county_totals(_counts(spark, base_dir, stored), pattern))
    out = run_dir(spark, "phrase_county_map")
    write_tsv(totals, f"{out}/county_totals", order_by=[F.desc("count"), "fips"])
    classes = maps.county_classes(totals, Tables(spark, base_dir).map_regions)
    classes.write.mode("overwrite").parquet(f"{out}/classes")
    return spark.read.parquet(f"{out}/classes")


def trend_frames(spark: SparkSession, base_dir: str, k: int = 100, stored: str | None = None) -> DataFrame:
    return trends.trend_frames(phrase_fact(spark, base_dir, stored), k)


def spatial_divergence(spark: SparkSession, base_dir: str, min_count: int = 20, stored: str | None = None) -> DataFrame:
    return trends.spatial_divergence(phrase_fact(spark, base_dir, stored), min_count)


def county_top_phrases(spark: SparkSession, base_dir: str, k: int = 10, min_count: int = 20, stored: str | None = None) -> DataFrame:
    return trends.county_top_phrases(phrase_fact(spark, base_dir, stored), k, min_count)


def county_phrase_share(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    return trends.county_phrase_share(_counts(spark, base_dir, stored))


def phrase_indicator_correlation(spark: SparkSession, base_dir: str, period: str = "2026-02-01",
                                 min_count: int = 20, stored: str | None = None) -> DataFrame:
    indicators = Tables(spark, base_dir).county_indicators
    return trends.phrase_indicator_correlation(phrase_fact(spark, base_dir, stored), indicators, period, min_count)


def nowcast_indicator(spark: SparkSession, base_dir: str, k: int = 5, train_period: str = "2026-01-01",
                      score_period: str = "2026-02-01", stored: str | None = None) -> DataFrame:
    """Predictions per county; the chosen phrases, a and b are written beside them."""
    indicators = Tables(spark, base_dir).county_indicators
    preds, model = trends.nowcast_indicator(phrase_fact(spark, base_dir, stored), indicators, k, train_period, score_period)
    out = run_dir(spark, "nowcast_indicator")
    model.write.mode("overwrite").parquet(f"{out}/model")
    preds.write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def phrase_burst_hours(spark: SparkSession, base_dir: str, factor: float = 3.0, min_count: int = 1, stored: str | None = None) -> DataFrame:
    """Hours where a phrase's county count jumps above its trailing daily mean."""
    return trends.phrase_burst_hours(_counts(spark, base_dir, stored), factor, min_count)


def phrase_rank_changes(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    """Rising and falling phrases: daily ranks and their change since the day before."""
    return trends.phrase_rank_changes(_counts(spark, base_dir, stored))


def phrase_clustering(spark: SparkSession, base_dir: str, min_count: int = 20, stored: str | None = None) -> DataFrame:
    """Whether the counties that favour a phrase adjoin each other."""
    return trends.phrase_clustering(phrase_fact(spark, base_dir, stored), Tables(spark, base_dir).map_regions, min_count)


# --- reference SQL ---------------------------------------------------------------
# DuckDB statements over the input tables (views under their own names).

_TOKEN_RE = TOKEN_PATTERN.replace("'", "''")

PHRASE_CTES = GEOCODED_CTES + f""",
tok AS (
  SELECT fips, geonameid, CAST(created_ts AS DATE) AS date, CAST(hour(created_ts) AS INTEGER) AS hour,
         regexp_extract_all(lower(tweet_text), '{_TOKEN_RE}') AS toks
  FROM geocoded WHERE created_ts IS NOT NULL
    AND tweet_text IS NOT NULL AND tweet_text <> '' AND tweet_text <> 'NULL'),
unigrams AS (
  SELECT ngram, fips, geonameid, date, hour FROM (
    SELECT unnest(list_distinct(toks)) AS ngram, fips, geonameid, date, hour FROM tok)
  WHERE NOT regexp_full_match(ngram, '[+-]?[0-9]+') AND length(ngram) > 1
    AND ngram NOT IN (SELECT word FROM stopwords)),
ngrams AS (
  SELECT array_to_string(list_slice(toks, i, i + n - 1), ' ') AS ngram, fips, geonameid, date, hour
  FROM (SELECT *, unnest(generate_series(1, len(toks) - n + 1)) AS i
        FROM (SELECT *, unnest([2, 3, 4]) AS n FROM tok))),
dictionary AS (SELECT DISTINCT replace(lower(title), '_', ' ') AS phrase FROM titles),
dict_grams AS (
  SELECT * FROM (SELECT * FROM unigrams UNION ALL SELECT * FROM ngrams)
  WHERE ngram IN (SELECT phrase FROM dictionary)),
fact AS (
  SELECT ngram AS phrase, date, hour, fips, count(*) AS count FROM dict_grams
  WHERE fips IS NOT NULL GROUP BY ALL),
pf AS (SELECT phrase, fips, CAST(sum(count) AS BIGINT) AS c_pf FROM fact GROUP BY ALL),
cp AS (SELECT phrase, CAST(sum(c_pf) AS BIGINT) AS c_p FROM pf GROUP BY ALL),
cf AS (SELECT fips, CAST(sum(c_pf) AS BIGINT) AS c_f FROM pf GROUP BY ALL),
total AS (SELECT CAST(sum(c_f) AS DOUBLE) AS n_all FROM cf),
share AS (SELECT pf.phrase, pf.fips, pf.c_pf AS count, cf.c_f AS county_total,
                 pf.c_pf / CAST(cf.c_f AS DOUBLE) AS share FROM pf JOIN cf ON pf.fips = cf.fips)
"""

PHRASE_DICTIONARY_SQL = "SELECT DISTINCT replace(lower(title), '_', ' ') AS phrase FROM titles"
POST_UNIGRAMS_SQL = PHRASE_CTES + "SELECT * FROM unigrams"
POST_NGRAMS_SQL = PHRASE_CTES + "SELECT * FROM ngrams"
DICTIONARY_NGRAMS_SQL = PHRASE_CTES + "SELECT * FROM dict_grams"
PHRASE_COUNTS_SQL = PHRASE_CTES + "SELECT * FROM fact"
PHRASE_DAILY_SERIES_SQL = PHRASE_CTES + """
SELECT date, CAST(sum(count) AS BIGINT) AS count FROM fact WHERE phrase IN ('snow day')
GROUP BY date HAVING sum(count) > 0 ORDER BY date
"""
SLEEP_CYCLE_PROFILE_SQL = PHRASE_CTES + """
SELECT label, hour, fips, CAST(sum(count) AS BIGINT) AS count FROM (
  SELECT 'morning' AS label, * FROM fact WHERE phrase IN ('good morning')
  UNION ALL SELECT 'night' AS label, * FROM fact WHERE phrase IN ('goodnight', 'good night'))
GROUP BY label, hour, fips HAVING sum(count) > 0
"""
TOP_PHRASES_SQL = PHRASE_CTES + """
SELECT phrase, c_p AS count FROM cp ORDER BY c_p DESC, phrase LIMIT 100
"""
PHRASE_COUNTY_TOTALS_SQL = PHRASE_CTES + """
SELECT fips, CAST(sum(count) AS BIGINT) AS count FROM fact WHERE regexp_matches(phrase, 'snow')
GROUP BY fips HAVING sum(count) > 0 ORDER BY count DESC, fips
"""
PHRASE_COUNTY_MAP_SQL = PHRASE_CTES + classes_sql(
    "SELECT fips, sum(count) AS n FROM fact WHERE regexp_matches(phrase, 'snow') GROUP BY fips", "n")
TREND_FRAMES_SQL = PHRASE_CTES + """
, top AS (SELECT phrase FROM cp ORDER BY c_p DESC, phrase LIMIT 100),
rows AS (SELECT c.*, min(count) OVER (PARTITION BY phrase) AS lo, max(count) OVER (PARTITION BY phrase) AS hi
         FROM fact c WHERE phrase IN (SELECT phrase FROM top))
SELECT phrase, date, hour, fips, count,
       CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor(7 * ln(count + 1) / (ln(hi + 1) - ln(lo + 1)) + 1e-9), 7) END AS INTEGER)
         AS color_class
FROM rows
"""
SPATIAL_DIVERGENCE_SQL = PHRASE_CTES + """
SELECT pf.phrase, cp.c_p AS total, count(*) AS counties,
       greatest(sum((pf.c_pf / CAST(cp.c_p AS DOUBLE)) * ln((pf.c_pf / CAST(cp.c_p AS DOUBLE)) / (cf.c_f / total.n_all))), 0.0)
         AS divergence
FROM pf JOIN cp ON pf.phrase = cp.phrase JOIN cf ON pf.fips = cf.fips CROSS JOIN total
WHERE cp.c_p >= 20 GROUP BY pf.phrase, cp.c_p
"""
COUNTY_TOP_PHRASES_SQL = PHRASE_CTES + """
SELECT fips, rank, phrase, count, pmi FROM (
  SELECT pf.fips, pf.phrase, pf.c_pf AS count,
         ln(pf.c_pf * total.n_all / (CAST(cp.c_p AS DOUBLE) * cf.c_f)) AS pmi,
         CAST(row_number() OVER (PARTITION BY pf.fips ORDER BY
              ln(pf.c_pf * total.n_all / (CAST(cp.c_p AS DOUBLE) * cf.c_f)) DESC, pf.c_pf DESC, pf.phrase) AS INTEGER) AS rank
  FROM pf JOIN cp ON pf.phrase = cp.phrase JOIN cf ON pf.fips = cf.fips CROSS JOIN total
  WHERE cp.c_p >= 20)
WHERE rank <= 10
"""
COUNTY_PHRASE_SHARE_SQL = PHRASE_CTES + "SELECT phrase, fips, count, county_total, share FROM share"


def correlation_sql(period: str = "2026-02-01", min_count: int = 20) -> str:
    """Dense form: every kept phrase against every county of F, zeros filled."""
    return PHRASE_CTES + f"""
, y AS (SELECT fips, first(unemployment_rate) AS y FROM county_indicators
        WHERE period = DATE '{period}' AND unemployment_rate IS NOT NULL GROUP BY fips),
f AS (SELECT y.fips, y.y FROM y JOIN cf ON y.fips = cf.fips WHERE cf.c_f > 0),
ph AS (SELECT phrase FROM cp WHERE c_p >= {min_count}),
dense AS (SELECT ph.phrase, f.fips, f.y, coalesce(s.share, 0.0) AS x FROM ph CROSS JOIN f
          LEFT JOIN share s ON s.phrase = ph.phrase AND s.fips = f.fips)
SELECT ph.phrase, (SELECT count(*) FROM f) AS n,
       CASE WHEN (SELECT count(*) FROM f) < 3 THEN NULL
            WHEN (SELECT min(y) = max(y) FROM f) THEN NULL
            ELSE (SELECT CASE WHEN min(x) = max(x) THEN NULL ELSE corr(x, y) END FROM dense d WHERE d.phrase = ph.phrase)
       END AS r
FROM ph
"""


PHRASE_INDICATOR_CORRELATION_SQL = correlation_sql()

PHRASE_BURST_HOURS_SQL = PHRASE_CTES + """
, h AS (SELECT *, CAST(date_diff('day', DATE '1970-01-01', date) AS BIGINT) * 24 + hour AS hi FROM fact),
b AS (SELECT phrase, fips, date, hour, count,
             coalesce(sum(count) OVER (PARTITION BY phrase, fips ORDER BY hi
                                       RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) / 24.0 AS baseline
      FROM h)
SELECT * FROM b WHERE count > 3.0 * baseline
"""

PHRASE_RANK_CHANGES_SQL = PHRASE_CTES + """
, d AS (SELECT phrase, date, CAST(sum(count) AS BIGINT) AS count FROM fact GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY date ORDER BY count DESC) AS INTEGER) AS rank FROM d)
SELECT r.*, b.rank AS previous_rank, b.rank - r.rank AS rank_change
FROM r LEFT JOIN r b ON b.phrase = r.phrase AND b.date = r.date - 1
"""
# Dense form: every kept phrase against every county, zeros filled.
PHRASE_CLUSTERING_SQL = PHRASE_CTES + """
, f AS (SELECT m.* FROM map_regions m JOIN cf ON m.fips = cf.fips),
nb AS (SELECT a.fips AS f, b.fips AS g FROM f a JOIN f b ON a.fips <> b.fips AND a.min_lon <= b.max_lon
       AND b.min_lon <= a.max_lon AND a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat),
x AS (SELECT cp.phrase, f.fips, coalesce(s.share, 0.0) AS x FROM cp CROSS JOIN f
      LEFT JOIN share s ON s.phrase = cp.phrase AND s.fips = f.fips WHERE cp.c_p >= 20),
v AS (SELECT phrase, avg(x) AS m, min(x) = max(x) AS same FROM x GROUP BY phrase),
d AS (SELECT x.phrase, x.fips, x.x - v.m AS d FROM x JOIN v ON x.phrase = v.phrase),
s AS (SELECT a.phrase, sum(a.d * b.d) AS s FROM nb JOIN d a ON a.fips = nb.f JOIN d b ON b.fips = nb.g AND b.phrase = a.phrase
      GROUP BY a.phrase),
q AS (SELECT phrase, sum(d * d) AS v FROM d GROUP BY phrase)
SELECT cp.phrase, cp.c_p AS total,
       CASE WHEN NOT v.same THEN (SELECT count(*) FROM f) / (SELECT CAST(count(*) AS DOUBLE) FROM nb) * s.s / q.v END AS moran_i
FROM cp LEFT JOIN v ON v.phrase = cp.phrase LEFT JOIN s ON s.phrase = cp.phrase LEFT JOIN q ON q.phrase = cp.phrase
WHERE cp.c_p >= 20
"""

DICTIONARY_CANDIDATES_SQL = PHRASE_CTES + rf"""
, tk AS (
  SELECT user_id, fips, regexp_extract_all(lower(tweet_text), '{_TOKEN_RE}') AS toks FROM geocoded
  WHERE created_ts IS NOT NULL AND tweet_text IS NOT NULL AND tweet_text <> '' AND tweet_text <> 'NULL'),
runs AS (
  SELECT user_id, fips, n, list_slice(toks, i, i + n - 1) AS r
  FROM (SELECT *, unnest(generate_series(1, len(toks) - n + 1)) AS i FROM (SELECT *, unnest([1, 2, 3, 4]) AS n FROM tk))),
c AS (SELECT r, n, count(*) AS c, count(DISTINCT user_id) AS users, count(DISTINCT fips) AS counties FROM runs GROUP BY ALL),
cuts AS (
  SELECT *, unnest(generate_series(1, n - 1)) AS k FROM c
  WHERE n > 1 AND users >= 20 AND regexp_matches(r[1], '\p{{L}}') AND regexp_matches(r[n], '\p{{L}}')
    AND r[1] NOT IN (SELECT word FROM stopwords) AND r[n] NOT IN (SELECT word FROM stopwords)
    AND array_to_string(r, ' ') NOT IN (SELECT phrase FROM dictionary WHERE phrase IS NOT NULL))
SELECT array_to_string(x.r, ' ') AS phrase, x.c AS count, x.users, x.counties,
       min(ln(x.c * (SELECT CAST(sum(len(toks)) AS DOUBLE) FROM tk) / (CAST(a.c AS DOUBLE) * b.c))) AS cohesion
FROM cuts x JOIN c a ON a.r = list_slice(x.r, 1, k) JOIN c b ON b.r = list_slice(x.r, k + 1, x.n)
GROUP BY ALL HAVING cohesion > 0
"""
