"""Data lake layout: the landing directories and the warehouse built from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from farelake.schemas import LOOKUP_FILE
from farelake.sources.lookup_csv import read_lookup_by_header
from farelake.sources.paths import LakePath
from farelake.sources.trip_files import TripFolder
from farelake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Lake:
    """A lake's storage locations and any extra CSV reader options for its zone lookup."""

    queue: LakePath
    raw: LakePath
    archive: LakePath
    warehouse: Warehouse
    lookup_dialect: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        queue_path: str,
        raw_path: str,
        base_path: str,
        archive_path: str | None = None,
        **lookup_dialect: str,
    ) -> Lake:
        """Create a lake from explicit paths. The archive defaults to a sibling of `raw_path`."""
        queue, raw, base = (
            LakePath(spark, path) for path in (queue_path, raw_path, base_path)
        )
        archive = (
            LakePath(spark, archive_path) if archive_path else raw.parent / "archive"
        )
        return cls(queue, raw, archive, Warehouse(base), lookup_dialect)

    @classmethod
    def below(cls, root: LakePath, **lookup_dialect: str) -> Lake:
        """Create a lake using the default directory layout under `root`."""
        warehouse = Warehouse(root / "warehouse")
        return cls(
            root / "queue", root / "raw", root / "archive", warehouse, lookup_dialect
        )

    def queued_trips(self) -> DataFrame:
        return TripFolder(self.queue).read_everything()

    def pending_trips(self) -> DataFrame:
        queue_folder = TripFolder(self.queue)
        return queue_folder.read_examined(queue_folder.examine(queue_folder.names()))

    def raw_trips(self) -> DataFrame:
        return TripFolder(self.raw).read()

    def archived_trips(self) -> list[DataFrame]:
        archive_folder = TripFolder(self.archive)
        return archive_folder.read_by_layout(archive_folder.names())

    def lookup_records(self) -> DataFrame:
        return read_lookup_by_header(self.raw / LOOKUP_FILE, **self.lookup_dialect)

    def manifest(self) -> DataFrame:
        return self.warehouse.manifest.read()

    def trips(self) -> DataFrame:
        return self.warehouse.trips()

    def zones(self) -> DataFrame:
        return self.warehouse.zones()

    def gold(self) -> DataFrame:
        return self.warehouse.gold()

    def stored_gold(self) -> DataFrame:
        return self.gold()
