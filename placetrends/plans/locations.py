"""Location queries over the tables in a folder: post views, location counts,
lookups and the steps of standardisation, each returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.operators import crowd, place_suggestions
from placetrends.operators import gazetteer as gz
from placetrends.operators import locations as loc
from placetrends.operators import matching as mt
from placetrends.operators import posts as po
from placetrends.plans.standardize import Standardization
from placetrends.session import materialize, run_dir
from placetrends.sources.files import read_review_csv, write_review_csv, write_tsv
from placetrends.sources.tables import Tables


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).posts


def _located(spark, base_dir) -> DataFrame:
    return po.located_posts(_posts(spark, base_dir))


def _located_us(spark, base_dir) -> DataFrame:
    return po.located_posts(po.us_zone_posts(_posts(spark, base_dir)))


# --- post views ------------------------------------------------------------

def typed_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return po.typed_posts(_posts(spark, base_dir)).select(
        "tweet_id", "user_id", "tweet_text", "user_location", "user_time_zone",
        "user_description", "created_ts", "date", "hour",
    )


def located_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _located(spark, base_dir).select("tweet_id", "user_id", "user_location", "user_time_zone", "location")


def us_zone_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return po.us_zone_posts(_posts(spark, base_dir)).select("tweet_id", "user_id", "user_location", "user_time_zone")


def top_raw_locations(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    return po.top_raw_locations(_posts(spark, base_dir), k)


def gps_located_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return po.gps_located_posts(_posts(spark, base_dir)).select("tweet_id", "user_id", "marker", "latitude", "longitude")


def keyword_tagged_posts(spark: SparkSession, base_dir: str, keywords=po.TEMPERATURE_KEYWORDS) -> DataFrame:
    return po.tag_keywords(_posts(spark, base_dir), keywords).select("tweet_id", "keyword")


# --- location counts --------------------------------------------------------

def _published(spark: SparkSession, name: str, counts: DataFrame, count_col: str) -> DataFrame:
    """Write counts as TSV sorted by count descending (then key) under a fresh
    run folder, and return them in the same order."""
    order = [F.desc(count_col), "location"]
    written = materialize(counts, name)
    write_tsv(written, f"{run_dir(spark, name)}/counts", order_by=order)
    return written.orderBy(*order)


def location_post_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per location over all posts; written sorted by post_count."""
    counts = loc.location_post_counts(_located(spark, base_dir))
    return _published(spark, "location_post_counts", counts, "post_count")


def location_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per location over all posts; written sorted by user_count."""
    counts = loc.location_user_counts(_located(spark, base_dir))
    return _published(spark, "location_user_counts", counts, "user_count")


def us_location_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per location over US-zone posts; written sorted by user_count."""
    counts = loc.location_user_counts(_located_us(spark, base_dir))
    return _published(spark, "us_location_user_counts", counts, "user_count")


def folded_location_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return loc.folded_location_user_counts(_located_us(spark, base_dir))


def approx_location_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return loc.approx_location_user_counts(_located_us(spark, base_dir))


def total_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return loc.total_users(loc.location_user_counts(_located(spark, base_dir)))


def modal_time_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    return loc.modal_time_zone(_located_us(spark, base_dir))


def modal_display_string(spark: SparkSession, base_dir: str) -> DataFrame:
    return loc.modal_display_string(_located(spark, base_dir))


def location_long_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    return loc.location_long_tail(loc.location_user_counts(_located_us(spark, base_dir)))


# --- lookups ------------------------------------------------------------------

def populated_places(spark: SparkSession, base_dir: str, country: str = "US") -> DataFrame:
    return gz.populated_places(Tables(spark, base_dir).places, country)


def dedupe_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return Standardization(spark, base_dir).deduped


def gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds the gazetteer and writes it as a reusable Parquet lookup table."""
    path = f"{run_dir(spark, 'gazetteer')}/gazetteer"
    Standardization(spark, base_dir).gaz.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def place_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return gz.place_aliases(Standardization(spark, base_dir).gaz_named)


def largest_place_per_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return gz.largest_place_per_name(Standardization(spark, base_dir).gaz)


def region_blocklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds the blocklist and writes it as a lookup table."""
    path = f"{run_dir(spark, 'region_blocklist')}/blocklist"
    t = Tables(spark, base_dir)
    gz.region_blocklist(t.countries, t.states).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def crowd_plurality(spark: SparkSession, base_dir: str) -> DataFrame:
    return Standardization(spark, base_dir).plurality


def crowd_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds the consensus and writes it as a location-to-id table."""
    path = f"{run_dir(spark, 'crowd_consensus')}/consensus"
    Standardization(spark, base_dir).consensus.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- matching -------------------------------------------------------------------

def match_city_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return Standardization(spark, base_dir).city_state


def match_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return Standardization(spark, base_dir).city


def match_crowd(spark: SparkSession, base_dir: str) -> DataFrame:
    return Standardization(spark, base_dir).crowd


def merge_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    return Standardization(spark, base_dir).merged


def drop_region_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return Standardization(spark, base_dir).mapping


def unique_location_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.unique_location_mapping(Standardization(spark, base_dir).mapping)


def unmatched_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return Standardization(spark, base_dir).unmatched


def suggest_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """A place for each unresolved location that contains the spelling of one, so
    that the crowd need not be asked."""
    run = Standardization(spark, base_dir, checkpoint=True)
    open_locations = run.unmatched.join(F.broadcast(run.blocklist), "location", "left_anti")
    return place_suggestions.suggest_places(open_locations, run.gaz_named)


def crowd_worker_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each crowd worker agrees with others on the same task."""
    return crowd.worker_quality(Tables(spark, base_dir).votes)


def review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    return Standardization(spark, base_dir, checkpoint=True).queue


def review_batch_export(spark: SparkSession, base_dir: str, k: int = 8000,
                        markers=mt.PHONE_MARKERS) -> DataFrame:
    """Cuts the review batch, writes it as one quoted CSV file and returns it."""
    batch = Standardization(spark, base_dir, checkpoint=True).batch(k, markers)
    path = f"{run_dir(spark, 'review_batch_export')}/review_batch"
    write_review_csv(batch, path)
    back = read_review_csv(spark, path, batch.schema)
    return back.orderBy(F.desc("user_count"), "location")


def county_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per county from the final mapping; also written as sorted TSV."""
    counts = materialize(Standardization(spark, base_dir).county_counts, "county_counts")
    write_tsv(counts, f"{run_dir(spark, 'county_user_counts')}/county_counts",
              order_by=[F.desc("user_count"), "fips"], single_file=True)
    return counts


def place_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    run = Standardization(spark, base_dir)
    return mt.place_user_counts(run.mapping, run.gaz)


# --- reference SQL ---------------------------------------------------------------
# Independent DuckDB formulations over the input tables registered as views under
# their own names; the tests compare each query with its statement.

US_ZONES_SQL_LIST = ", ".join("'" + z + "'" for z in po.US_TIME_ZONES)
_PRESENT = "({c} IS NOT NULL AND {c} <> '' AND {c} <> 'NULL')"

LOCATED_POSTS_SQL = f"""
SELECT tweet_id, user_id, user_location, user_time_zone, lower(user_location) AS location
FROM posts WHERE {_PRESENT.format(c='user_location')}
"""

US_ZONE_POSTS_SQL = f"""
SELECT tweet_id, user_id, user_location, user_time_zone FROM posts
WHERE user_time_zone IN ({US_ZONES_SQL_LIST})
"""

LOCATION_POST_COUNTS_SQL = f"""
SELECT location, count(*) AS post_count FROM ({LOCATED_POSTS_SQL}) GROUP BY location
"""

LOCATION_USER_COUNTS_SQL = f"""
SELECT lower(user_location) AS location, count(*) AS user_count
FROM (SELECT DISTINCT user_location, user_id FROM posts
      WHERE {_PRESENT.format(c='user_location')} AND user_id IS NOT NULL)
GROUP BY 1
"""

US_LOCATION_USER_COUNTS_SQL = f"""
SELECT lower(user_location) AS location, count(*) AS user_count
FROM (SELECT DISTINCT user_location, user_id FROM posts
      WHERE {_PRESENT.format(c='user_location')} AND user_id IS NOT NULL
        AND user_time_zone IN ({US_ZONES_SQL_LIST}))
GROUP BY 1
"""

FOLDED_LOCATION_USER_COUNTS_SQL = f"""
SELECT lower(user_location) AS location, count(DISTINCT user_id) AS user_count
FROM posts WHERE {_PRESENT.format(c='user_location')} AND user_id IS NOT NULL
  AND user_time_zone IN ({US_ZONES_SQL_LIST})
GROUP BY 1
"""

TOTAL_USERS_SQL = f"""
SELECT CAST(coalesce(sum(user_count), 0) AS BIGINT) AS total_users FROM ({LOCATION_USER_COUNTS_SQL})
"""

MODAL_TIME_ZONE_SQL = f"""
SELECT location, time_zone FROM (
  SELECT location, user_time_zone AS time_zone,
         row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, user_time_zone) AS rn
  FROM ({LOCATED_POSTS_SQL}) WHERE user_time_zone IN ({US_ZONES_SQL_LIST})
  GROUP BY location, user_time_zone) WHERE rn = 1
"""

MODAL_DISPLAY_STRING_SQL = f"""
SELECT location, display_string FROM (
  SELECT location, user_location AS display_string,
         row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, user_location) AS rn
  FROM ({LOCATED_POSTS_SQL}) GROUP BY location, user_location) WHERE rn = 1
"""

LOCATION_LONG_TAIL_SQL = f"""
WITH c AS ({US_LOCATION_USER_COUNTS_SQL}),
h AS (SELECT user_count, count(*) AS locations, user_count * count(*) AS users FROM c GROUP BY user_count)
SELECT user_count, locations, users,
       (SELECT CAST(sum(users) AS DOUBLE) FROM h h2 WHERE h2.user_count >= h.user_count)
         / (SELECT CAST(sum(users) AS DOUBLE) FROM h) AS cumulative_share
FROM h
"""

TOP_RAW_LOCATIONS_SQL = f"""
SELECT user_location, count(*) AS post_count FROM posts WHERE {_PRESENT.format(c='user_location')}
GROUP BY user_location ORDER BY post_count DESC, user_location LIMIT 100
"""

KEYWORD_TAGGED_POSTS_SQL = """
SELECT tweet_id, 'cold' AS keyword FROM posts WHERE regexp_matches(lower(tweet_text), 'cold')
UNION ALL
SELECT tweet_id, 'warm' AS keyword FROM posts WHERE regexp_matches(lower(tweet_text), 'warm')
"""

GPS_LOCATED_POSTS_SQL = r"""
WITH m AS (
  SELECT tweet_id, user_id,
         regexp_extract(user_location, '(?i)^\s*(ÜT|iPhone): *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)), *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', ['marker', 'lat', 'lon']) AS g
  FROM posts)
SELECT tweet_id, user_id, CASE WHEN lower(g.marker) = 'iphone' THEN 'iphone' ELSE 'ut' END AS marker,
       CAST(g.lat AS DOUBLE) AS latitude, CAST(g.lon AS DOUBLE) AS longitude
FROM m WHERE g.marker <> '' AND CAST(g.lat AS DOUBLE) BETWEEN -90 AND 90
  AND CAST(g.lon AS DOUBLE) BETWEEN -180 AND 180
"""

# Lookups and matching.
POPULATED_PLACES_SQL = """
SELECT geonameid, name, latitude, longitude, country_code, cc2, admin1_code AS state_code,
       admin2_code AS county, population
FROM places WHERE country_code = 'US' AND starts_with(feature_code, 'PPL') AND population > 0
"""

DEDUPE_PLACES_SQL = f"""
SELECT geonameid, name, latitude, longitude, country_code, cc2, state_code, county, population FROM (
  SELECT *, row_number() OVER (PARTITION BY name, state_code ORDER BY geonameid) AS rn
  FROM ({POPULATED_PLACES_SQL})) WHERE rn = 1
"""

_GAZ_NAMED_SQL = f"""
SELECT d.*, coalesce(f.fips, CASE WHEN d.county IS NOT NULL AND trim(d.county) <> ''
                                  THEN s.state_fips || d.county END) AS fips,
       lower(d.name || ', ' || d.state_code) AS std_location,
       lower(d.name || ', ' || s.state_name) AS std_full_location, s.state_name
FROM ({DEDUPE_PLACES_SQL}) d JOIN states s ON d.state_code = s.state_code
LEFT JOIN county_fixes f ON d.geonameid = f.geonameid
"""

GAZETTEER_SQL = f"""
SELECT geonameid, name, latitude, longitude, country_code, cc2, state_code, county, population,
       fips, std_location, std_full_location FROM ({_GAZ_NAMED_SQL})
"""

PLACE_ALIASES_SQL = f"""
SELECT DISTINCT alias, geonameid FROM (
  SELECT unnest([lower(name) || ', ' || lower(state_code), lower(name) || ',' || lower(state_code),
                 lower(name) || ' ' || lower(state_code), lower(name) || ', ' || lower(state_name),
                 lower(name) || ',' || lower(state_name), lower(name) || ' ' || lower(state_name)]) AS alias,
         geonameid
  FROM ({_GAZ_NAMED_SQL})) WHERE alias IS NOT NULL
"""

LARGEST_PLACE_PER_NAME_SQL = f"""
SELECT geonameid, name, latitude, longitude, country_code, cc2, state_code, county, population,
       fips, std_location, std_full_location FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY population DESC, geonameid) AS rn
  FROM ({GAZETTEER_SQL})) WHERE rn = 1
"""

REGION_BLOCKLIST_SQL = """
SELECT DISTINCT location FROM (
  SELECT lower(country) AS location FROM countries UNION ALL SELECT lower(state_name) FROM states)
WHERE location IS NOT NULL AND location NOT IN ('district of columbia', 'new york')
"""

CROWD_PLURALITY_SQL = r"""
WITH a AS (SELECT input_location AS location, coalesce(answer_geonameid, '') AS answer, count(*) AS n
           FROM votes WHERE answer_category = 'city' GROUP BY 1, 2),
w AS (SELECT location, regexp_replace(answer, '^\s+|\s+$', '', 'g') AS answer FROM (
        SELECT *, row_number() OVER (PARTITION BY location ORDER BY n DESC, answer) AS rn FROM a) WHERE rn = 1)
SELECT location, TRY_CAST(answer AS BIGINT) AS geonameid FROM w
WHERE regexp_full_match(answer, '[+-]?[0-9]+') AND TRY_CAST(answer AS BIGINT) IS NOT NULL
"""

CROWD_CONSENSUS_SQL = f"""
SELECT p.location, coalesce(o.geonameid, p.geonameid) AS geonameid
FROM ({CROWD_PLURALITY_SQL}) p LEFT JOIN overrides o ON p.location = o.location
WHERE o.geonameid IS NULL OR o.geonameid <> 0
"""

_MAPPING_CTES = f"""
WITH counts AS ({US_LOCATION_USER_COUNTS_SQL}),
gaz AS ({_GAZ_NAMED_SQL}),
aliases AS ({PLACE_ALIASES_SQL}),
largest AS ({LARGEST_PLACE_PER_NAME_SQL}),
consensus AS ({CROWD_CONSENSUS_SQL}),
city_state AS (
  SELECT DISTINCT c.location, g.std_location, c.user_count, g.geonameid, g.population, g.fips
  FROM counts c JOIN aliases a ON c.location = a.alias JOIN gaz g ON a.geonameid = g.geonameid),
city AS (
  SELECT c.location, l.std_location, c.user_count, l.geonameid, l.population, l.fips
  FROM counts c JOIN largest l ON c.location = lower(l.name)),
crowd AS (
  SELECT c.location, g.std_location, c.user_count, g.geonameid, g.population, g.fips
  FROM counts c JOIN consensus k ON c.location = k.location JOIN gaz g ON k.geonameid = g.geonameid),
merged AS (
  SELECT * FROM city_state UNION ALL SELECT * FROM city
  UNION ALL SELECT * FROM crowd WHERE location NOT IN (SELECT location FROM city_state UNION SELECT location FROM city)),
blocklist AS ({REGION_BLOCKLIST_SQL}),
mapping AS (SELECT * FROM merged WHERE location NOT IN (SELECT location FROM blocklist)),
unmatched AS (SELECT location, user_count FROM counts WHERE location NOT IN (SELECT location FROM mapping)),
queue AS (
  SELECT u.location, d.display_string, t.time_zone, u.user_count
  FROM unmatched u JOIN ({MODAL_TIME_ZONE_SQL}) t ON u.location = t.location
  JOIN ({MODAL_DISPLAY_STRING_SQL}) d ON u.location = d.location)
"""

MATCH_CITY_STATE_SQL = _MAPPING_CTES + "SELECT * FROM city_state"
MATCH_CITY_SQL = _MAPPING_CTES + "SELECT * FROM city"
MATCH_CROWD_SQL = _MAPPING_CTES + "SELECT * FROM crowd"
MERGE_MAPPINGS_SQL = _MAPPING_CTES + "SELECT * FROM merged"
DROP_REGION_NAMES_SQL = _MAPPING_CTES + "SELECT * FROM mapping"
UNIQUE_LOCATION_MAPPING_SQL = _MAPPING_CTES + """
SELECT location, std_location, user_count, geonameid, population, fips FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY population DESC, geonameid) AS rn
  FROM mapping) WHERE rn = 1
"""
UNMATCHED_LOCATIONS_SQL = _MAPPING_CTES + "SELECT * FROM unmatched"
REVIEW_QUEUE_SQL = _MAPPING_CTES + "SELECT * FROM queue ORDER BY user_count DESC, location"
REVIEW_BATCH_EXPORT_SQL = _MAPPING_CTES + """
SELECT * FROM queue WHERE NOT contains(location, 'üt:') ORDER BY user_count DESC, location LIMIT 8000
"""
COUNTY_USER_COUNTS_SQL = _MAPPING_CTES + """
SELECT fips, CAST(sum(user_count) AS BIGINT) AS user_count FROM mapping WHERE fips IS NOT NULL
GROUP BY fips ORDER BY user_count DESC, fips
"""
PLACE_USER_COUNTS_SQL = _MAPPING_CTES + """
SELECT m.geonameid, g.name, g.state_code, CAST(sum(m.user_count) AS BIGINT) AS user_count
FROM mapping m LEFT JOIN gaz g ON m.geonameid = g.geonameid
GROUP BY m.geonameid, g.name, g.state_code ORDER BY user_count DESC, m.geonameid
"""

TYPED_POSTS_SQL = r"""
WITH t AS (
  SELECT *, try_strptime(regexp_extract(tweet_created_at,
            '^\S+ (\S+ \d{1,2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4})$', 1), '%b %d %H:%M:%S %z %Y') AS ts
  FROM posts)
SELECT tweet_id, user_id,
       CASE WHEN tweet_text <> '' AND tweet_text <> 'NULL' THEN tweet_text END AS tweet_text,
       CASE WHEN user_location <> '' AND user_location <> 'NULL' THEN user_location END AS user_location,
       CASE WHEN user_time_zone <> '' AND user_time_zone <> 'NULL' THEN user_time_zone END AS user_time_zone,
       CASE WHEN user_description <> '' AND user_description <> 'NULL' THEN user_description END AS user_description,
       ts AS created_ts, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour
FROM t
"""
CROWD_WORKER_QUALITY_SQL = """
WITH a AS (SELECT DISTINCT assignment_id, hit_id, worker_id, epoch_us(submit_time) - epoch_us(accept_time) AS us,
                  coalesce(answer_category, '') AS category,
                  CASE WHEN answer_category = 'city' THEN trim(coalesce(answer_geonameid, '')) END AS place FROM votes),
p AS (SELECT a.worker_id, count(*) AS pairs,
             count(*) FILTER (a.category = b.category AND a.place IS NOT DISTINCT FROM b.place) AS agreeing
      FROM a JOIN a b ON a.hit_id = b.hit_id AND a.worker_id <> b.worker_id GROUP BY a.worker_id)
SELECT a.worker_id, count(*), coalesce(any_value(pairs), 0), coalesce(any_value(agreeing), 0),
       any_value(agreeing) / any_value(pairs), avg(us) / 1e6
FROM a LEFT JOIN p ON a.worker_id = p.worker_id GROUP BY a.worker_id
"""
