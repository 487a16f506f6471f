"""Trigger a run when files are queued. Call `poll_queue` from any scheduler.

Each run writes two JSON records: one before moving any files and one on completion. A failed run
has already emptied the queue, so the next poll relies on its start record to resume it.
"""

import hashlib
import json
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.plans.checks import read_fault_counts
from farelake.plans.landing import filter_names_by_outcome, plan_landing
from farelake.plans.stages import run_incremental_update
from farelake.product import THRESHOLDS
from farelake.schemas import DATE, LONG, TEXT, schema
from farelake.sources.frames import create_local_df
from farelake.sources.lake import Lake
from farelake.sources.paths import LakePath
from farelake.sources.warehouse import Warehouse

RUN_KEY_SEPARATOR = "|"

_RUN_SCHEMA = schema(
    poll_date=DATE,
    run_key=TEXT,
    files_landed=LONG,
    files_discarded=LONG,
    rows_added=LONG,
    bronze_rows=LONG,
    **dict.fromkeys(THRESHOLDS, LONG),
)


def _started_runs_path(warehouse: Warehouse) -> LakePath:
    return warehouse.base / "_metadata/started_runs"


def _finished_runs_path(warehouse: Warehouse) -> LakePath:
    return warehouse.base / "_metadata/finished_runs"


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per finished run with its file counts, row counts and final quality counters."""
    runs_path = _finished_runs_path(warehouse)
    if not runs_path.visible_names():
        return create_local_df(warehouse.spark, [], _RUN_SCHEMA)
    return warehouse.spark.read.schema(_RUN_SCHEMA).json(runs_path.literal_glob)


def poll_queue(lake: Lake, poll_date: date) -> str | None:
    """Resume failed runs, then start a run for the queued files. Returns its key, or None if skipped.

    The run key is built from the sorted file names, and each key triggers at most one run.
    """
    started_path = _started_runs_path(lake.warehouse)
    finished_path = _finished_runs_path(lake.warehouse)
    for failed_run in set(started_path.visible_names()) - set(
        finished_path.visible_names()
    ):
        _finish_run(lake, failed_run)

    plan = plan_landing(lake.queue, lake.raw)
    run_key = RUN_KEY_SEPARATOR.join(
        filter_names_by_outcome(plan, "landed", "discarded")
    )
    record_path = started_path / f"{hashlib.sha256(run_key.encode()).hexdigest()}.json"
    if not run_key or record_path.exists():
        return None
    record_path.write_text(
        json.dumps(
            {"poll_date": poll_date.isoformat(), "run_key": run_key, "plan": plan}
        )
    )
    _finish_run(lake, record_path.name)
    return run_key


def _finish_run(lake: Lake, record_name: str) -> None:
    warehouse = lake.warehouse
    run = json.loads((_started_runs_path(warehouse) / record_name).read_text())
    run |= {row.metric: row.value for row in run_incremental_update(lake, run["plan"])}

    landed = filter_names_by_outcome(run["plan"], "landed")
    is_landed = F.col("source_file").isin(landed)
    row_counts = Counter(
        dict(read_fault_counts(warehouse).groupBy(is_landed).sum("trip_rows").collect())
    )
    run |= {
        "files_landed": len(landed),
        "files_discarded": len(filter_names_by_outcome(run["plan"], "discarded")),
        "rows_added": row_counts[True],
        "bronze_rows": row_counts.total(),
    }
    (_finished_runs_path(warehouse) / record_name).write_text(json.dumps(run))
