"""Expire old trips from bronze and silver while preserving their monthly aggregates in gold."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import pickup_month
from farelake.operators.matching import with_part
from farelake.plans import checks, manifest, publish
from farelake.schemas import PICKUP, TIME
from farelake.scratch import checkpoint
from farelake.sources.datasets import Dataset, Partition, partition_values
from farelake.sources.frames import create_local_df
from farelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def expire_trips(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Delete trips picked up before `cutoff` from bronze and silver, keeping null pickup times.

    Returns the `expired_trips` count per `month`. Gold and the manifest are unchanged. An expired
    month is computed from its stored totals from then on, and late-arriving trips still add to it.
    Only Parquet files that contain an expired trip are rewritten.
    """
    publish.publish_incremental(warehouse)
    cutoff_ts = F.lit(cutoff.isoformat()).cast(TIME)
    expired_trips = warehouse.trips().filter(F.col(PICKUP) < cutoff_ts)
    counts = checkpoint(
        expired_trips.groupBy(pickup_month().alias("month"), "source_file").count()
    )

    def delete_expired_rows(
        layer: Dataset, partitions: list[Partition], pickup_col: str
    ) -> None:
        part_files = layer.parts_of(
            with_part(layer.read(partitions)).filter(F.col(pickup_col) < cutoff_ts)
        )
        retained = layer.scan(part_files).filter(
            F.col(pickup_col).isNull() | (F.col(pickup_col) >= cutoff_ts)
        )
        layer.replace_parts(retained, part_files)

    if files := manifest.collect_file_names(counts.select("source_file").distinct()):
        expiry_record = create_local_df(
            warehouse.spark, [(cutoff,)], warehouse.expiries.schema
        )
        warehouse.expiries.append(expiry_record)
        months = partition_values(counts, F.col("month"))
        with publish.rewriting_silver(warehouse, months):
            delete_expired_rows(warehouse.silver_trips, months, "pickup_datetime")
        checks.invalidate_fault_counts(warehouse, files)
        delete_expired_rows(warehouse.bronze_trips, files, PICKUP)
    checks.count_new_files(warehouse)
    log.info("expired the trips before %s from %d files", cutoff, len(files))
    return counts.groupBy("month").agg(F.sum("count").alias("expired_trips"))
