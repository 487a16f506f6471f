"""A local test lake, with helpers to add input files and inject job failures."""

import csv
import shutil
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelake.schemas import GOLD_KEY, GOLD_METRICS, LOOKUP_FILE
from farelake.sources.datasets import Dataset
from farelake.sources.lake import Lake
from farelake.sources.paths import SUCCESS_MARKER, LakePath
from farelake.sources.warehouse import FOLDERS
from tests.support import list_data_files, collect_sorted_rows, write_parquet


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


class LocalLake:
    def __init__(self, spark: SparkSession, root: Path):
        self.root = root
        self.queue = root / "queue"
        self.raw = root / "raw"
        self.base = root / "warehouse"
        self.queue.mkdir(parents=True)
        self.raw.mkdir()
        self.lake = Lake.at(spark, str(self.queue), str(self.raw), str(self.base))
        self.warehouse = self.lake.warehouse
        self.set_lookup("1,North,Quay,Core", "2,South,Market,Core")

    def copy_to(self, root: Path) -> "LocalLake":
        clone = LocalLake(self.warehouse.spark, root)
        shutil.copytree(self.root, root, dirs_exist_ok=True)
        return clone

    def set_lookup(self, *lines: str) -> None:
        text = "\n".join(["LocationID,Borough,Zone,service_zone", *lines])
        (self.raw / LOOKUP_FILE).write_text(text, encoding="utf-8")

    def put_raw(self, name: str, *rows: dict) -> None:
        write_parquet(self.raw / name, rows)

    def put_queued(self, name: str, *rows: dict) -> None:
        write_parquet(self.queue / name, rows)

    def files(self, dataset: str) -> set[Path]:
        return list_data_files(self.base / FOLDERS[dataset])

    def manifest(self) -> list[str]:
        return [
            name
            for (name,) in collect_sorted_rows(
                self.warehouse.manifest.read(), "source_file"
            )
        ]

    def gold(self) -> list[tuple]:
        """Return the gold rows without IDs, with the month formatted as yyyy-MM."""
        rows = collect_sorted_rows(self.warehouse.gold(), *GOLD_KEY, *GOLD_METRICS)
        return [(f"{month:%Y-%m}", *rest) for month, *rest in rows]

    def contents(self) -> dict[str, list[tuple]]:
        """Return each layer's rows without load timestamps. NaN becomes "NaN" to compare equal."""
        rows_by_layer = {}
        for name, dataset in self.warehouse.layers().items():
            rows = collect_sorted_rows(
                dataset.read().drop("load_timestamp", "processed_at")
            )
            rows_by_layer[name] = [
                tuple("NaN" if x != x else x for x in row) for row in rows
            ]
        return rows_by_layer


def create_lake_from_export(spark: SparkSession, export_dir: Path, root: Path) -> Lake:
    """Create a lake under `root` by writing the export's rows back out as source files."""
    for table, subdir in {
        "raw": "raw",
        "queued": "queue",
        "archive": "archive",
    }.items():
        trips = pq.read_table(export_dir / f"{table}_trips.parquet")
        for name in trips["source_file"].unique().to_pylist():
            path = root / subdir / name
            path.mkdir(parents=True)
            file_trips = trips.filter(pc.field("source_file") == name).drop_columns(
                "source_file"
            )
            pq.write_table(file_trips, path / "part-0.parquet")
            (path / SUCCESS_MARKER).touch()

    null_marker = "<no value>"
    lookup_pdf = pq.read_table(export_dir / "zone_lookup.parquet").to_pandas()
    lookup_pdf.to_csv(
        root / "raw" / LOOKUP_FILE,
        index=False,
        na_rep=null_marker,
        quoting=csv.QUOTE_ALL,
    )
    return Lake.below(LakePath(spark, root), nullValue=null_marker, multiLine="true")


def crash_at_write(allowed_calls: int) -> AbstractContextManager:
    """Allow `allowed_calls` dataset writes, then raise `SimulatedCrash` on the next one."""
    return _crash_at_call(Dataset, "_write", allowed_calls)


def crash_at_move(allowed_calls: int) -> AbstractContextManager:
    """Allow `allowed_calls` renames, then raise `SimulatedCrash` on the next one."""
    return _crash_at_call(LakePath, "move_to", allowed_calls)


def _crash_at_call(
    target_class: type, method: str, allowed_calls: int
) -> AbstractContextManager:
    original = getattr(target_class, method)
    call_counter = count()

    def call_or_crash(*args) -> None:
        if next(call_counter) == allowed_calls:
            raise SimulatedCrash
        original(*args)

    return patch.object(target_class, method, call_or_crash)


@contextmanager
def planned_writes(dataset: Dataset) -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written to `dataset`."""
    original, plans = Dataset._write, []

    def capture_plan_and_write(target: Dataset, df: DataFrame, *args) -> None:
        if target.folder.uri == dataset.folder.uri:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        original(target, df, *args)

    with patch.object(Dataset, "_write", capture_plan_and_write):
        yield plans
