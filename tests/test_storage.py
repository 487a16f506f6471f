"""Tests for the on-disk size and cross-engine compatibility of stored trips."""

import shutil

import duckdb
import pyarrow.parquet as pq

from farelake.operators.silver import clean_trips
from farelake.plans import ingest, publish
from tests.support import collect_sorted_rows, trip, make_trips_df, make_random_trips_df


def test_id_columns_use_just_over_32_bytes_per_row(spark, site):
    ingest.load_rows(site.warehouse, make_random_trips_df(spark, 10_000))
    publish.rebuild_silver_trips(site.warehouse)
    for layer, id_column in {"bronze": "raw_trip_id", "silver": "trip_id"}.items():
        [footer] = map(pq.read_metadata, (site.base / layer).rglob("part-*.parquet"))
        column_chunk = footer.row_group(0).column(footer.schema.names.index(id_column))
        assert 32 < column_chunk.total_compressed_size / 10_000 < 33


def test_pyarrow_and_duckdb_read_stored_trips_unchanged(spark, site, tmp_path):
    time_edge_cases = [
        trip("2025-01-31 23:59:59.999999", 10**9),
        trip(tpep_dropoff_datetime=None),
    ]
    id_edge_cases = [
        trip(pulocationid=location_id) for location_id in (-(2**31), None, 2**31 - 1)
    ]
    trips_df = clean_trips(
        make_random_trips_df(spark, 500).union(
            make_trips_df(spark, time_edge_cases + id_edge_cases)
        )
    )
    site.warehouse.silver_trips.replace(trips_df.coalesce(1))
    [part_file] = (site.base / "silver").rglob("part-*.parquet")
    copied_file = shutil.copy(part_file, tmp_path)
    arrow_rows = [
        tuple(row.values()) for row in pq.ParquetFile(copied_file).read().to_pylist()
    ]
    duckdb_rows = duckdb.read_parquet(copied_file).fetchall()
    assert sorted(arrow_rows) == sorted(duckdb_rows) == collect_sorted_rows(trips_df)
