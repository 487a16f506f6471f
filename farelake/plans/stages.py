"""Batch pipeline entry point: run one stage, or all of them in order."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Row

from farelake.operators.silver import clean_zones
from farelake.overlap import run_concurrently
from farelake.plans import checks, ingest, landing, publish
from farelake.sources.lake import Lake
from farelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("queue", "bronze", "silver", "gold", "quality", "all")


def run_stage(lake: Lake, stage: str) -> list[Row]:
    """Run one of `STAGES`. Return quality metrics for `quality` and `all`, otherwise an empty list.

    `queue` is a manual override that overwrites raw files of the same name, while `all` lands only
    new file names. A stage raises if its input is missing, which stops the downstream stages.
    """
    warehouse = lake.warehouse
    match stage:
        case "queue":
            landing.land_all_with_overwrite(lake.queue, lake.raw)
        case "bronze":
            load_bronze(lake)
        case "silver":
            publish.rebuild_silver(warehouse)
        case "gold":
            publish.rebuild_gold(warehouse)
        case "quality":
            return report_quality(checks.check_quality(warehouse))
        case "all":
            landing.land_new_files(lake.queue, lake.raw)
            load_bronze(lake)
            publish.rebuild_all(warehouse)
            return report_quality(checks.check_quality(warehouse))
        case _:
            raise ValueError(f"stage must be one of {', '.join(STAGES)}, not {stage!r}")
    return []


def run_incremental_update(
    lake: Lake, landing_plan: landing.Outcomes | None = None
) -> list[Row]:
    """Produce the same result as the `all` stage, processing only changes. For large warehouses."""
    landing.land_new_files(lake.queue, lake.raw, landing_plan)
    load_bronze(lake)
    return publish_loaded(lake.warehouse)


def run_gated_update(lake: Lake, waived: Collection[str] = ()) -> DataFrame:
    """Run an update that loads only files that pass the quality gate. Return the gate results."""
    landing.land_new_files(lake.queue, lake.raw)
    ingest.load_lookup(lake.warehouse, lake.raw, **lake.lookup_dialect)
    zones = clean_zones(lake.warehouse.bronze_lookup.read())
    gate_results = ingest.load_trips_with_quality_gate(
        lake.warehouse, lake.raw, zones, waived
    )
    publish.retract_files(lake.warehouse, lake.warehouse.rejected_files.partitions())
    publish_loaded(lake.warehouse)
    return gate_results


def publish_loaded(warehouse: Warehouse) -> list[Row]:
    """Bring silver, gold and the quality metrics up to date with bronze. Return the metrics."""
    run_concurrently(
        warehouse.spark,
        lambda: publish.publish_incremental(warehouse),
        lambda: checks.count_new_files(warehouse),
    )
    return report_quality(checks.check_quality_from_counts(warehouse))


def load_bronze(lake: Lake) -> list[str]:
    """Overwrite the bronze lookup, load the new trip files and return their names."""
    _, loaded_files = run_concurrently(
        lake.warehouse.spark,
        lambda: ingest.load_lookup(lake.warehouse, lake.raw, **lake.lookup_dialect),
        lambda: ingest.load_trips(lake.warehouse, lake.raw),
    )
    return loaded_files


def report_quality(check_results: DataFrame) -> list[Row]:
    """Log and return the four quality metrics. A threshold violation warns but does not raise."""
    metrics = check_results.collect()
    for row in metrics:
        level = logging.INFO if row.passed else logging.WARNING
        log.log(
            level,
            "quality: %s is %d, expected %s",
            row.metric,
            row.value,
            row.threshold,
        )
    return metrics
