"""Dataset locations and partitioning under the warehouse base path."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farelake import schemas
from farelake.operators.gold import FILE_TOTALS_SCHEMA
from farelake.schemas import INT, TEXT, TIME, schema
from farelake.sources.datasets import FileContributionsDataset, Dataset
from farelake.sources.paths import LakePath

# Relative paths of the layers and the manifest. Downstream consumers depend on these.
FOLDERS = {
    "bronze_trips": "bronze/yellow_taxi_raw",
    "manifest": "_metadata/processed_files",
    "bronze_lookup": "bronze/taxi_zone_lookup_raw",
    "silver_trips": "silver/yellow_taxi_clean",
    "silver_lookup": "silver/taxi_zone_lookup",
    "gold_metrics": "gold/taxi_metrics",
}

_INVALID_TRIP_SCHEMA = schema(
    schemas.RAW_TRIP_SCHEMA, raw_trip_id=TEXT, reason=TEXT, rules_broken=INT
)
_QUARANTINED_FILE_SCHEMA = schema(
    source_file=TEXT, reason=TEXT, moved_to=TEXT, since=TIME
)


class Warehouse:
    """The persisted warehouse datasets.

    Bronze is partitioned by source file, so files are loaded, reloaded or withdrawn independently.
    Silver and gold are partitioned by pickup month, so new trips only affect their own months.
    `route_totals` stores each file's unrounded contribution to gold. All gold updates go through
    it, which prevents one job from overwriting another's changes.
    """

    def __init__(self, base: LakePath):
        self.base = base
        self.spark = base.spark

        def create_layer(
            name: str,
            table_schema: StructType,
            id_column: str | None,
            partition_by: str | None = None,
        ):
            return Dataset(base / FOLDERS[name], table_schema, partition_by, id_column)

        def create_metadata(name: str, table_schema: StructType) -> Dataset:
            return Dataset(base / f"_metadata/{name}", table_schema)

        def create_quarantine(
            name: str, table_schema: StructType, partition_by: str
        ) -> Dataset:
            return Dataset(base / f"quarantine/{name}", table_schema, partition_by)

        self.bronze_trips = create_layer(
            "bronze_trips", schemas.BRONZE_TRIP_SCHEMA, "raw_trip_id", "source_file"
        )
        self.manifest = create_layer("manifest", schemas.MANIFEST_SCHEMA, "source_file")
        self.bronze_lookup = create_layer(
            "bronze_lookup", schemas.BRONZE_LOOKUP_SCHEMA, "raw_lookup_id"
        )
        self.silver_trips = create_layer(
            "silver_trips", schemas.SILVER_TRIP_SCHEMA, "trip_id", "pickup_month"
        )
        self.silver_lookup = create_layer(
            "silver_lookup", schemas.SILVER_LOOKUP_SCHEMA, None
        )
        self.gold_metrics = create_layer(
            "gold_metrics", schemas.GOLD_SCHEMA, "gold_record_id", "month"
        )
        self.zone_history = Dataset(
            base / "silver/taxi_zone_history", schemas.ZONE_VERSION_SCHEMA
        )

        self.route_totals = FileContributionsDataset(
            base / "_metadata/route_totals", FILE_TOTALS_SCHEMA
        )
        self.totalled_files = create_metadata("totalled_files", schemas.MANIFEST_SCHEMA)
        self.published_files = create_metadata(
            "published_files", schemas.MANIFEST_SCHEMA
        )
        self.fault_counts = create_metadata("fault_counts", schemas.FAULT_COUNTS_SCHEMA)
        self.withdrawn_files = create_metadata(
            "withdrawn_files", schema(source_file=TEXT, since=TIME)
        )
        self.set_aside_files = create_metadata(
            "set_aside_files", _QUARANTINED_FILE_SCHEMA
        )
        self.expiries = create_metadata("expiries", schema(cutoff=TIME))
        self.months_in_rewrite = create_metadata(
            "months_in_rewrite", schema(month=TEXT)
        )

        self.rejected_files = create_quarantine(
            "rejected_files", schemas.RAW_TRIP_SCHEMA, "source_file"
        )
        self.invalid_trips = create_quarantine(
            "invalid_trips", _INVALID_TRIP_SCHEMA, "reason"
        )

    def layers(self) -> dict[str, Dataset]:
        """Return the layer and manifest datasets, keyed by name."""
        return {name: getattr(self, name) for name in FOLDERS}

    def trips(self) -> DataFrame:
        return self.bronze_trips.read()

    def zones(self) -> DataFrame:
        return self.silver_lookup.read()

    def gold(self) -> DataFrame:
        return self.gold_metrics.read()
