"""Incremental crowd updates: fold batches of votes into the consensus and the
final mapping without recomputing the exact matches.

State lives in tables under one folder: the location counts and exact matches
of a standardisation run, the votes received so far (partitioned by batch, so a
rerun batch replaces itself), and versions of the consensus and the crowd-derived
mapping rows. Each batch recomputes the plurality only for the locations it
touches, from all stored votes of those locations, and replaces their consensus
and crowd rows. The result after any order or repetition of batches equals a
full recomputation. A version counts once both its tables are complete, so a
store opened again goes on from the last one that is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placetrends.operators import crowd, matching
from placetrends.plans.standardize import Standardization
from placetrends.session import materialize, run_dir
from placetrends.sources.files import complete_tables, read_stored, replace_partitions

CONSENSUS = "location string, geonameid bigint"
VERSION = "v{:09d}"


class CrowdMappingStore:
    """The mapping of one standardisation run kept up to date with crowd votes.
    ``folder`` is new, or holds the state that an earlier session left."""

    def __init__(self, run: Standardization, folder: str):
        self.run = run
        self.spark = run.spark
        self.folder = folder
        self.vote_schema = StructType(list(run.tables.votes.schema)).add("batch", "string")
        if "exact" not in complete_tables(self.spark, folder):
            exact = matching.exact_lookup(run.gaz_named)
            self._write(run.counts, "counts")
            matched = self._read("counts", run.counts.schema)
            self._write(
                matched.join(F.broadcast(exact), matched["location"] == F.col("_key")).select(*matching.MAPPING_COLUMNS),
                "exact",
            )
        self.mapping_schema = self.spark.read.parquet(f"{folder}/exact").schema
        done = complete_tables(self.spark, f"{folder}/consensus") & complete_tables(self.spark, f"{folder}/crowd_rows")
        self.version = max((int(name[1:]) for name in done), default=-1)
        if self.version < 0:
            self._publish(self.spark.createDataFrame([], CONSENSUS), self.spark.createDataFrame([], self.mapping_schema))

    def _write(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}")

    def _read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _publish(self, consensus: DataFrame, crowd_rows: DataFrame) -> None:
        following = VERSION.format(self.version + 1)
        self._write(consensus, f"consensus/{following}")
        self._write(crowd_rows, f"crowd_rows/{following}")
        self.version += 1

    @property
    def exact(self) -> DataFrame:
        return self._read("exact", self.mapping_schema)

    @property
    def consensus(self) -> DataFrame:
        return self._read(f"consensus/{VERSION.format(self.version)}", CONSENSUS)

    @property
    def crowd_rows(self) -> DataFrame:
        return self._read(f"crowd_rows/{VERSION.format(self.version)}", self.mapping_schema)

    def apply_batch(self, batch_id, votes: DataFrame) -> None:
        """Store the batch's votes (replacing an earlier run of the same batch),
        then replace consensus and crowd rows of the locations that it touches, or
        that only its earlier run did."""
        earlier = read_stored(self.spark, f"{self.folder}/votes", self.vote_schema).where(F.col("batch") == str(batch_id))
        touched = materialize(earlier.drop("batch").unionByName(votes).select(F.col("input_location").alias("location")).distinct(), "touched_locations")
        replace_partitions(votes.withColumn("batch", F.lit(str(batch_id))), f"{self.folder}/votes", ["batch"],
                           covered=lambda values: values["batch"] == str(batch_id))
        stored = self._read("votes", self.vote_schema)
        fresh = crowd.apply_overrides(
            crowd.crowd_plurality(stored.join(touched.withColumnRenamed("location", "input_location"),
                                              "input_location", "left_semi")),
            self.run.tables.overrides,
        )
        gaz = self.run.gaz.select("geonameid", "std_location", "population", "fips")
        counts = self._read("counts", self.run.counts.schema).join(touched, "location", "left_semi")
        rows = matching.match_crowd(counts, fresh, gaz).join(self.exact.select("location"), "location", "left_anti")
        self._publish(
            self.consensus.join(touched, "location", "left_anti").unionByName(fresh),
            self.crowd_rows.join(touched, "location", "left_anti").unionByName(rows),
        )

    def mapping(self) -> DataFrame:
        """The final mapping: exact rows, crowd rows, minus region names."""
        return matching.drop_region_names(self.exact.unionByName(self.crowd_rows), self.run.blocklist)


def vote_batches(votes: DataFrame, n: int) -> list[DataFrame]:
    """Split votes into ``n`` batches by a hash of the task (hit) id."""
    part = F.pmod(F.xxhash64("hit_id"), F.lit(n))
    return [votes.where(part == i) for i in range(n)]


def upsert_crowd_mapping(spark: SparkSession, base_dir: str, n_batches: int = 3, order=None) -> DataFrame:
    """Folds the votes in ``n_batches`` batches (in ``order``, repeats allowed;
    default each once, then the first again to show a rerun changes nothing)
    and returns the final mapping."""
    run = Standardization(spark, base_dir)
    store = CrowdMappingStore(run, run_dir(spark, "upsert_crowd_mapping"))
    batches = vote_batches(run.tables.votes, n_batches)
    for i in order if order is not None else [*range(n_batches), 0]:
        store.apply_batch(i, batches[i])
    return store.mapping()
