"""Typed access to the input tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schema of each input table. Reading with a declared schema pins the
# layout the operators rely on, skips schema inference, and lets the scan prune
# every column a query does not use.
TABLE_SCHEMAS: dict[str, str] = {
    "posts": (
        "tweet_id bigint, user_screen_name string, tweet_created_at string, tweet_text string, "
        "user_id bigint, user_name string, user_description string, user_profile_image_url string, "
        "user_url string, user_followers_count int, user_friends_count int, user_statuses_count int, "
        "user_location string, user_lang string, user_time_zone string, place_id string, "
        "place_name string, place_full_name string, place_type string, place_country_code string, "
        "place_bounding_box_coordinates string"
    ),
    "raw_posts": "file_name string, line_no bigint, value string",
    "votes": (
        "assignment_id string, hit_id string, worker_id string, accept_time timestamp, "
        "submit_time timestamp, input_location string, input_display_string string, "
        "input_time_zone string, input_user_count bigint, answer_category string, "
        "answer_geonameid string, answer_comment string"
    ),
    "places": (
        "geonameid bigint, name string, asciiname string, alternatenames string, latitude double, "
        "longitude double, feature_class string, feature_code string, country_code string, "
        "cc2 string, admin1_code string, admin2_code string, admin3_code string, admin4_code string, "
        "population bigint, elevation int, dem int, timezone string, modification_date date"
    ),
    "states": "state_fips string, state_code string, state_name string, state_ns string",
    "countries": (
        "iso string, iso3 string, iso_numeric int, fips string, country string, capital string, "
        "area_sq_km double, population bigint, continent string, tld string, currency_code string, "
        "currency_name string, phone string, postal_code_format string, postal_code_regex string, "
        "languages string, geonameid bigint, neighbours string, equivalent_fips_code string"
    ),
    "map_regions": (
        "fips string, name string, state_code string, min_lon double, min_lat double, "
        "max_lon double, max_lat double, ring_lon array<double>, ring_lat array<double>"
    ),
    "county_indicators": "fips string, period date, unemployment_rate double, labor_force bigint",
    "titles": "title string, norm_title string, page_from bigint, page_to bigint",
    "stopwords": "word string",
    "overrides": "location string, geonameid bigint",
    "county_fixes": "geonameid bigint, fips string",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared columns."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy, per-folder access to the input tables: ``Tables(spark, d).posts``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.base_dir, name)
        return self._read[name]
