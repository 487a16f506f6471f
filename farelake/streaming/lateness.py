"""Route incoming rows by lateness instead of dropping late data with a watermark."""

from contextlib import ExitStack
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.bronze import deduplicate_raw_rows
from farelake.operators.ordering import preceding
from farelake.plans.manifest import collect_file_names
from farelake.schemas import ARRIVAL_SCHEMA, PICKUP, RAW_TRIP_SCHEMA, TEXT, TIME, schema
from farelake.scratch import materialize
from farelake.sources.datasets import Dataset, repartition_for_write
from farelake.sources.paths import LakePath
from farelake.sources.warehouse import Warehouse
from farelake.streaming.arrivals import Batch, TripStream

OUTPUTS = ("on_time", "late", "bad_clock")

_ROUTED_TRIP_SCHEMA = schema(RAW_TRIP_SCHEMA, cutoff=TIME)


def _has_valid_event_time() -> Column:
    return F.col(PICKUP) <= F.col("arrived_at")


class LateTripRouter(TripStream):
    """Route each deduplicated row to exactly one output: `on_time`, `late` or `bad_clock`.

    A row goes to `bad_clock` if its pickup time is null or after its file's arrival time. It is
    `late` if its pickup is more than `allowance` before the latest valid pickup in files that
    arrived earlier.
    `listing` is a Parquet table of `file_name` and `arrived_at`; unlisted files are ignored.
    Files can be processed in any order: an out-of-order file causes affected files to be rerouted.
    """

    name = "lateness"
    allowance = timedelta(days=10)

    def __init__(self, warehouse: Warehouse, listing: LakePath):
        super().__init__(warehouse)
        self.listing = listing
        self.outputs = {
            name: self.dataset(f"rows/output={name}", _ROUTED_TRIP_SCHEMA)
            for name in OUTPUTS
        }
        self.files = self.dataset(
            "files", schema(source_file=TEXT, arrived_at=TIME, latest=TIME)
        )
        self.applied_cutoffs = Dataset(
            self.home / "cutoffs", schema(source_file=TEXT, cutoff=TIME)
        )

    def process(self, batch: Batch) -> None:
        self._note_latest_pickups(batch)
        cutoffs_df = materialize(self._cutoffs())
        stale_cutoffs_df = self.applied_cutoffs.read_or_empty().subtract(
            cutoffs_df.drop("arrived_at")
        )
        files_to_reroute = sorted(
            set(collect_file_names(stale_cutoffs_df)) - set(batch.files)
        )
        existing_dfs = [
            output.read_or_empty(files_to_reroute).drop("cutoff")
            for output in self.outputs.values()
        ]
        trips_df = reduce(DataFrame.unionByName, existing_dfs, batch.rows)
        self._route(
            deduplicate_raw_rows(trips_df).join(cutoffs_df, "source_file"),
            batch.files + files_to_reroute,
        )
        self.applied_cutoffs.replace(cutoffs_df)

    def result(self) -> DataFrame:
        """Return each file's cutoff and row count per output."""
        output_dfs = [
            dataset.read_or_empty().withColumn("output", F.lit(name))
            for name, dataset in self.outputs.items()
        ]
        counts = [
            F.count_if(F.col("output") == name).alias(f"{name}_rows")
            for name in OUTPUTS
        ]
        return (
            reduce(DataFrame.unionByName, output_dfs)
            .groupBy("source_file", "cutoff")
            .agg(*counts)
        )

    def _route(self, df: DataFrame, files: list[str]) -> None:
        """Overwrite the partitions for `files` in all three outputs with a single write."""
        output = (
            F.when(_has_valid_event_time() & (F.col(PICKUP) < F.col("cutoff")), "late")
            .when(_has_valid_event_time(), "on_time")
            .otherwise("bad_clock")
        )
        routed_df = df.select(*_ROUTED_TRIP_SCHEMA.names, output.alias("output"))
        writer = repartition_for_write(routed_df, "source_file", files).write.mode(
            "overwrite"
        )
        writer.partitionBy("output", "source_file").option(
            "partitionOverwriteMode", "dynamic"
        )
        with ExitStack() as stack:
            for dataset in self.outputs.values():
                stack.enter_context(dataset.overwriting(files))
            writer.parquet((self.home / "rows").uri)

    def _note_latest_pickups(self, batch: Batch) -> None:
        listing_df = self.warehouse.spark.read.schema(ARRIVAL_SCHEMA).parquet(
            self.listing.literal_glob
        )
        with_arrival_df = batch.rows.join(
            listing_df.toDF("source_file", "arrived_at"), "source_file"
        )
        latest_pickup = F.max(F.when(_has_valid_event_time(), F.col(PICKUP))).alias(
            "latest"
        )
        per_file_df = with_arrival_df.groupBy("source_file", "arrived_at").agg(
            latest_pickup
        )
        self.files.replace_partitions(per_file_df, batch.files)

    def _cutoffs(self) -> DataFrame:
        """Compute each file's cutoff. The window runs over one row per arrival time, not per trip."""
        files_df = self.files.read_or_empty()
        per_arrival_df = files_df.groupBy("arrived_at").agg(
            F.max("latest").alias("latest")
        )
        cutoff = F.max("latest").over(preceding(order=["arrived_at"])) - F.lit(
            self.allowance
        )
        cutoffs_df = per_arrival_df.select("arrived_at", cutoff.alias("cutoff"))
        return files_df.join(cutoffs_df, "arrived_at").select(
            "source_file", "arrived_at", "cutoff"
        )
