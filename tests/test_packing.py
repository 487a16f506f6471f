"""Tests that packing numeric columns is lossless and reduces shuffle size."""

import pytest
from pyspark.sql import DataFrame

from farelake.functions.packing import shuffle_packed
from farelake.operators import bronze
from farelake.plans import ingest
from farelake.schemas import DOUBLE, INT, LONG, schema
from farelake.sources.datasets import Dataset
from farelake.sources.frames import create_local_df
from tests.support import collect_sorted_rows, trip, make_trips_df, make_random_trips_df

AMOUNTS = [
    None,
    0.0,
    -0.0,
    0.07,
    0.1 + 0.2,
    0.005,
    327.67,
    327.68,
    -327.67,
    -327.69,
    5e-324,
    1e308,
]
AMOUNTS += [float("nan"), float("inf"), float("-inf")]
CODES = [None, 0, -1, 32767, 32768, -32768, -(2**31)]


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the bytes written by its last shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    stage = execution.executedPlan().finalPhysicalPlan().collectLeaves().head()
    while stage.nodeName() != "ShuffleQueryStage":
        stage = stage.plan().collectLeaves().head()
    return stage.plan().metrics().apply("shuffleBytesWritten").value()


@pytest.mark.parametrize("columns", [[], ["amount"], ["amount", "code", "serial"]])
def test_packing_is_lossless(spark, columns):
    rows = [
        (amount, code, serial)
        for amount in AMOUNTS
        for code in CODES
        for serial in (7, None, -(2**63))
    ]
    input_df = create_local_df(
        spark, rows, schema(amount=DOUBLE, code=INT, serial=LONG)
    )
    shuffled_df = shuffle_packed(
        input_df, columns, lambda packed_df: packed_df.repartition(3)
    ).select(input_df.columns)
    assert shuffled_df.dtypes == input_df.dtypes
    assert sorted(map(repr, shuffled_df.collect())) == sorted(
        map(repr, input_df.collect())
    )


def test_load_preserves_row_ids_when_values_cannot_be_packed(spark, site):
    edge_case_trips = [
        trip(tip_amount=tip, pulocationid=code) for tip in AMOUNTS for code in CODES
    ]
    trips_df = make_trips_df(spark, edge_case_trips * 2)
    ingest.load_rows(site.warehouse, trips_df)
    stored_ids = collect_sorted_rows(site.warehouse.trips(), "raw_trip_id")
    assert len(stored_ids) == len(edge_case_trips)
    assert stored_ids == collect_sorted_rows(
        bronze.deduplicate_trips_with_id(trips_df), "raw_trip_id"
    )


def test_load_shuffles_fewer_bytes_than_unpacked_baseline(spark, site, monkeypatch):
    trips_df = make_random_trips_df(spark, 10_000)
    written_dfs = []
    monkeypatch.setattr(Dataset, "_write", lambda _, df, *args: written_dfs.append(df))
    ingest.write_bronze_trips(site.warehouse, trips_df, [])
    assert measure_shuffle_bytes(*written_dfs) < 0.85 * measure_shuffle_bytes(
        bronze.repartition_by_file_and_time(trips_df)
    )
