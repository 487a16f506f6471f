"""Common source interface that lets every report run on either a lake or a table export."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.exports import Export
from farelake.sources.lake import Lake


class Source(Protocol):
    def queued_trips(self) -> DataFrame:
        """Return rows from all queued files, regardless of file name."""

    def pending_trips(self) -> DataFrame:
        """Return rows from the current feed's trip files that are delivered but not yet loaded."""

    def raw_trips(self) -> DataFrame:
        """Return rows from the landed trip files, including duplicates."""

    def archived_trips(self) -> list[DataFrame]:
        """Return rows from trip files with legacy schemas, one DataFrame per schema."""

    def lookup_records(self) -> DataFrame:
        """Return the raw zone lookup."""

    def manifest(self) -> DataFrame:
        """Return the loaded files and their load timestamps."""

    def trips(self) -> DataFrame:
        """Return persisted bronze trips where available to avoid deduplicating again, else raw trips."""

    def zones(self) -> DataFrame:
        """Return the cleaned zone lookup."""

    def gold(self) -> DataFrame:
        """Return the monthly zone-pair metrics."""

    def stored_gold(self) -> DataFrame:
        """Like `gold`, but always read from Parquet, as a downstream consumer would."""


Data = str | Lake
"""A `Lake`, or the path to a lake or table export."""


def open_source(spark: SparkSession, data: Data) -> Source:
    """Open `data` as a lake if it contains `raw` or `warehouse`, otherwise as a table export."""
    if isinstance(data, Lake):
        return data
    export = Export(spark, data)
    lake = Lake.below(export.folder)
    return lake if lake.raw.exists() or lake.warehouse.base.exists() else export
