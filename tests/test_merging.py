"""Tests for distinguishing new trips from existing ones without shuffling full rows."""

from datetime import datetime

from farelake.operators.silver import clean_trips
from farelake.plans import ingest, publish
from tests.lakes import LocalLake
from tests.support import JANUARY_FILE, MARCH_FILE, collect_sorted_rows, trip


def load(site: LocalLake, name: str, *rows: dict) -> None:
    site.put_raw(name, *rows)
    ingest.load_trips(site.warehouse, site.lake.raw)


def test_merge_inserts_all_rows_for_new_silver_partitions(site):
    for file_name, month in {JANUARY_FILE: 1, MARCH_FILE: 3}.items():
        load(site, file_name, trip(datetime(2025, month, 1)))
        publish.merge_into_silver(site.warehouse, [file_name])
    expected_df = clean_trips(site.warehouse.trips())
    assert collect_sorted_rows(
        site.warehouse.silver_trips.read()
    ) == collect_sorted_rows(expected_df)
