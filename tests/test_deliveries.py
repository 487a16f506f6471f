"""Test ingestion of source files with type drift, corruption, unusual names or changed headers."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.plans import corrections, ingest, polling
from farelake.plans.stages import run_gated_update, run_incremental_update
from farelake.schemas import LOOKUP_FILE
from farelake.sources.lookup_csv import InvalidLookupHeaderError
from farelake.sources.trip_files import TripFolder, UnreadableFileError
from tests.support import (
    FEBRUARY_FILE,
    JANUARY_FILE,
    MARCH_FILE,
    collect_sorted_rows,
    trip,
)

# Synthetic corrupt file contents for these tests.
CORRUPT_BYTES = b"this is not a Parquet file"
FILE_NAME_WITH_COLON = "yellow_tripdata_2025-01 [10:30].parquet"


def write_file_with_type_drift(path, amount: int) -> None:
    timestamps = dict.fromkeys(
        ["TPEP_PICKUP_DATETIME", "tpep_dropoff_datetime"], [datetime(2025, 1, 9)]
    )
    drifted_columns = {
        "VendorID": [1],
        "passenger_count": [2.0],
        "PULocationID": [1.0],
        "dolocationid": ["2"],
    }
    pq.write_table(
        pa.table(timestamps | drifted_columns | {"total_amount": [amount]}), path
    )


def test_every_job_loads_files_with_type_drift(site):
    site.put_queued("yellow_tripdata_usual.parquet", trip())
    write_file_with_type_drift(site.queue / JANUARY_FILE, 100)
    run_incremental_update(site.lake)
    write_file_with_type_drift(site.queue / FEBRUARY_FILE, 1000)
    polling.poll_queue(site.lake, date(2025, 3, 1))
    write_file_with_type_drift(site.queue / MARCH_FILE, 10000)
    run_gated_update(site.lake)
    write_file_with_type_drift(site.queue / JANUARY_FILE, 200)
    corrections.reload_files(site.warehouse, site.lake.queue)
    assert site.gold() == [("2025-01", "Quay", "Market", 4, 11210.0, 2.0)]


def test_unreadable_files_are_quarantined_without_blocking_ingestion(site):
    nested_file = "yellow_tripdata_nested.parquet"
    site.put_queued(JANUARY_FILE, trip())
    site.put_queued(FILE_NAME_WITH_COLON, trip())
    (site.queue / FEBRUARY_FILE).write_bytes(CORRUPT_BYTES)
    valid_bytes = (site.queue / JANUARY_FILE).read_bytes()
    (site.queue / MARCH_FILE).write_bytes(
        valid_bytes[:4] + b"\xff" * 200 + valid_bytes[204:]
    )
    pq.write_table(pa.table({"total_amount": [[1.0]]}), site.queue / nested_file)

    assert polling.poll_queue(site.lake, date(2025, 3, 1))

    reasons = dict(
        collect_sorted_rows(
            site.warehouse.set_aside_files.read(), "source_file", "reason"
        )
    )
    assert reasons.keys() == {
        FILE_NAME_WITH_COLON,
        FEBRUARY_FILE,
        MARCH_FILE,
        nested_file,
    }
    assert all(reasons.values())
    assert {
        file.name for file in (site.root / "set_aside").glob("*/*")
    } == reasons.keys()
    assert site.manifest() == TripFolder(site.lake.raw).names() == [JANUARY_FILE]

    site.put_queued(FEBRUARY_FILE, trip())
    assert polling.poll_queue(site.lake, date(2025, 3, 2)) == FEBRUARY_FILE
    assert site.gold() == [("2025-01", "Quay", "Market", 2, 20.0, 2.0)]

    (site.queue / JANUARY_FILE).write_bytes(CORRUPT_BYTES)
    with pytest.raises(UnreadableFileError, match=JANUARY_FILE):
        corrections.reload_files(site.warehouse, site.lake.queue)


def test_loads_parquet_directory_with_colon_in_name(site):
    site.put_raw(f"{FILE_NAME_WITH_COLON}/part-0.parquet", trip())
    (site.raw / FILE_NAME_WITH_COLON / "_SUCCESS").touch()
    assert ingest.load_trips(site.warehouse, site.lake.raw) == [FILE_NAME_WITH_COLON]


def test_lookup_columns_resolve_by_name_and_missing_column_raises(site):
    site.put_raw(JANUARY_FILE, trip())
    (site.raw / LOOKUP_FILE).write_text(
        "note,ZONE,Borough,service_zone,locationid\nx,Quay,East,,1"
    )
    run_incremental_update(site.lake)
    contents_before = site.contents()
    assert site.gold() == [("2025-01", "Quay", None, 1, 10.0, 2.0)]

    (site.raw / LOOKUP_FILE).write_text("LocationID,Borough,service_zone\n1,North,Core")
    with pytest.raises(InvalidLookupHeaderError, match=": zone$"):
        run_incremental_update(site.lake)
    assert site.contents() == contents_before
