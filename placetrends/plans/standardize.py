"""The location standardisation job.

Counts US-zone profile locations, matches them to gazetteer places exactly and
through the crowd, drops region names, and publishes the final mapping, county
user counts and the next review batch.

Only three relations touch the posts: user counts per location, modal time zone
and modal spelling. All three are computed from one pre-aggregated activity
summary (one row per user, spelling and zone), which the job checkpoints to the
shared work folder; everything after it works on one row per location.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrends.operators import crowd, gazetteer, locations, matching
from placetrends.operators.posts import US_TIME_ZONES, located_posts, with_post_time
from placetrends.session import materialize, run_dir
from placetrends.sources.delimited import TextTables
from placetrends.sources.files import write_review_csv, write_tsv
from placetrends.sources.tables import Tables


class Standardization:
    """Every relation of one standardisation run, built lazily from the tables
    in the folder ``tables`` or from tables that were read already. ``posts``
    replaces the stored post table, ``dates`` keeps only posts of those UTC dates."""

    def __init__(self, spark: SparkSession, tables: str | Tables | TextTables, posts: DataFrame | None = None,
                 zones=US_TIME_ZONES, country: str = "US", dates=None,
                 checkpoint: bool = False):
        self.spark = spark
        self.tables = Tables(spark, tables) if isinstance(tables, str) else tables
        self.zones = tuple(zones)
        self.country = country
        self._posts = posts
        self.dates = dates
        self.checkpoint = checkpoint

    @cached_property
    def posts(self) -> DataFrame:
        p = self._posts if self._posts is not None else self.tables.posts
        if self.dates is not None:
            wanted = [F.lit(d).cast("date") for d in self.dates]
            p = with_post_time(p).where(F.col("date").isin(*wanted)).select(*p.columns)
        return p

    # --- location counts -------------------------------------------------
    @cached_property
    def activity(self) -> DataFrame:
        """Located posts; when the run checkpoints, their summary per (spelling,
        user, zone) written to the work folder, which all three location
        counts then read instead of the posts."""
        located = located_posts(self.posts)
        if not self.checkpoint:
            return located
        return materialize(locations.location_activity(located), "location_activity")

    @cached_property
    def us_activity(self) -> DataFrame:
        return self.activity.where(F.col("user_time_zone").isin(list(self.zones)))

    @cached_property
    def counts(self) -> DataFrame:
        """User counts per US-zone location: the input of every matcher."""
        return locations.location_user_counts(self.us_activity)

    @cached_property
    def time_zones(self) -> DataFrame:
        return locations.modal_time_zone(self.us_activity)

    @cached_property
    def displays(self) -> DataFrame:
        return locations.modal_display_string(self.activity)

    # --- lookups -----------------------------------------------------------
    @cached_property
    def places(self) -> DataFrame:
        return gazetteer.populated_places(self.tables.places, self.country)

    @cached_property
    def deduped(self) -> DataFrame:
        return gazetteer.dedupe_places(self.places)

    @cached_property
    def gaz_named(self) -> DataFrame:
        return gazetteer.gazetteer_with_state_names(self.deduped, self.tables.states, self.tables.county_fixes)

    @cached_property
    def gaz(self) -> DataFrame:
        return self.gaz_named.select(*gazetteer.GAZETTEER_COLUMNS)

    @cached_property
    def blocklist(self) -> DataFrame:
        return gazetteer.region_names(self.tables.countries, self.tables.states)

    @cached_property
    def plurality(self) -> DataFrame:
        return crowd.crowd_plurality(self.tables.votes)

    @cached_property
    def consensus(self) -> DataFrame:
        return crowd.apply_overrides(self.plurality, self.tables.overrides)

    # --- matching ---------------------------------------------------------
    @cached_property
    def city_state(self) -> DataFrame:
        return matching.match_city_state(self.counts, self.gaz_named)

    @cached_property
    def city(self) -> DataFrame:
        return matching.match_city(self.counts, self.gaz)

    @cached_property
    def crowd(self) -> DataFrame:
        return matching.match_crowd(self.counts, self.consensus, self.gaz)

    @cached_property
    def merged(self) -> DataFrame:
        return matching.resolve_locations(self.counts, self.gaz_named, self.consensus)

    @cached_property
    def mapping(self) -> DataFrame:
        """The final location mapping (not unique by location)."""
        m = matching.drop_region_names(self.merged, self.blocklist)
        return materialize(m, "mapping") if self.checkpoint else m

    def publish_mapping(self, path: str) -> DataFrame:
        """Write the mapping sorted by population descending to ``path``; the
        run then reads its mapping from there."""
        m = matching.drop_region_names(self.merged, self.blocklist)
        m.orderBy(F.desc("population"), "location", "geonameid").write.mode("overwrite").parquet(path)
        self.__dict__["mapping"] = self.spark.read.schema(m.schema).parquet(path)
        return self.mapping

    @cached_property
    def unmatched(self) -> DataFrame:
        return matching.unmatched_locations(self.counts, self.mapping)

    @cached_property
    def queue(self) -> DataFrame:
        return matching.review_queue(self.unmatched, self.time_zones, self.displays)

    def batch(self, k: int = 8000, markers=matching.PHONE_MARKERS) -> DataFrame:
        return matching.review_batch(self.queue, k, markers)

    @cached_property
    def county_counts(self) -> DataFrame:
        return matching.county_user_counts(self.mapping)


def run_standardization(spark: SparkSession, tables: str | Tables | TextTables, out_dir: str,
                        posts_path: str | None = None, dates=None, k: int = 8000,
                        markers=matching.PHONE_MARKERS) -> dict[str, str]:
    """Run the whole job and publish its outputs under ``out_dir``:

    * ``mapping``       - the final mapping, Parquet, sorted by population descending
    * ``county_counts`` - fips and user count, TSV, sorted by user count descending
    * ``review_batch``  - the next ``k`` unresolved locations, one quoted CSV file

    ``tables`` is a folder of Parquet tables, or ``TextTables`` with the path of
    each delimited text file. ``posts_path`` names another Parquet post table;
    ``dates`` keeps only posts of those UTC dates.
    """
    posts = spark.read.parquet(posts_path) if posts_path else None
    run = Standardization(spark, tables, posts=posts, dates=dates, checkpoint=True)
    out = {
        "mapping": f"{out_dir}/mapping",
        "county_counts": f"{out_dir}/county_counts",
        "review_batch": f"{out_dir}/review_batch",
    }
    run.publish_mapping(out["mapping"])
    write_tsv(run.county_counts, out["county_counts"], order_by=[F.desc("user_count"), "fips"])
    write_review_csv(run.batch(k, markers), out["review_batch"])
    return out


def standardize_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the standardisation job on the tables in ``base_dir`` and returns
    the published mapping."""
    out = run_standardization(spark, base_dir, run_dir(spark, "standardize_locations"))
    return spark.read.parquet(out["mapping"])


def standardize_text_files(spark: SparkSession, out_dir: str, *, posts: str, places: str, states: str, countries: str,
                           votes: str, overrides: str, county_fixes: str) -> DataFrame:
    """Runs the standardisation job on delimited text files (``sources.delimited``)
    and returns the mapping that it publishes under ``out_dir``."""
    tables = TextTables(spark, posts=posts, places=places, states=states, countries=countries, votes=votes,
                        overrides=overrides, county_fixes=county_fixes)
    return spark.read.parquet(run_standardization(spark, tables, out_dir)["mapping"])
