"""Helpers for building test data and comparing results."""

import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.plain_sql import with_layer_ctes
from farelake.schemas import RAW_TRIP_SCHEMA, SILVER_LOOKUP_SCHEMA, TRIP_SCHEMA
from farelake.sources.frames import create_local_df

JANUARY_FILE = "yellow_tripdata_2025-01.parquet"
FEBRUARY_FILE = "yellow_tripdata_2025-02.parquet"
MARCH_FILE = "yellow_tripdata_2025-03.parquet"


def trip(
    at: str | datetime | None = "2025-01-15 10:00", minutes: float = 10, **changes
) -> dict:
    """Build a default raw trip row with pickup time `at` and column overrides from `changes`."""
    pickup = datetime.fromisoformat(at) if isinstance(at, str) else at
    row = dict.fromkeys(TRIP_SCHEMA.names, 0.0) | {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup and pickup + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
        "source_file": JANUARY_FILE,
    }
    assert changes.keys() <= row.keys()
    return row | changes


def make_trips_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_local_df(
        spark,
        [tuple(row[name] for name in RAW_TRIP_SCHEMA.names) for row in rows],
        RAW_TRIP_SCHEMA,
    )


def make_random_trips_df(spark: SparkSession, count: int) -> DataFrame:
    """Generate unsorted synthetic trips for a single day, with random routes and amounts."""
    randrange = random.Random(0).randrange
    measure_columns = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
    rows = [
        trip(
            datetime(2025, 1, 15) + timedelta(seconds=randrange(86_400)),
            randrange(1, 60),
            pulocationid=randrange(1, 266),
            dolocationid=randrange(1, 266),
            **{name: randrange(5000) / 100 for name in measure_columns},
        )
        for _ in range(count)
    ]
    return make_trips_df(spark, rows)


def make_zones_df(
    spark: SparkSession, zones: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(
        spark,
        [(id_, "Centre", name, "Core") for id_, name in zones],
        SILVER_LOOKUP_SCHEMA,
    )


def write_parquet(
    path: Path, rows: Iterable[dict], schema: StructType = TRIP_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def list_data_files(data_dir: Path) -> set[Path]:
    """List the Parquet part files under a directory. Every write generates new file names."""
    return {path.relative_to(data_dir) for path in data_dir.rglob("part-*.parquet")}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def reference_sessions(rows: Iterable[dict], gap: timedelta) -> list[tuple]:
    """Sessionize pickups per location with a sequential scan, as a reference implementation."""
    pickups = [(row["pulocationid"], row["tpep_pickup_datetime"]) for row in rows]
    sessions = []
    for location, pickup_time in sorted(
        pickup for pickup in pickups if pickup[0] is not None
    ):
        if (
            sessions
            and sessions[-1][0] == location
            and pickup_time - sessions[-1][2] <= gap
        ):
            sessions[-1] = (location, sessions[-1][1], pickup_time, sessions[-1][3] + 1)
        else:
            sessions.append((location, pickup_time, pickup_time, 1))
    return sessions


def query_sql_layers(query: str, data_dir: str | Path, **sources: str) -> list[tuple]:
    """Run a query against the SQL definitions of the lake layers and return its rows."""
    return _table_to_tuples(run_sql(with_layer_ctes(query, **sources), data_dir))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str | Path) -> int:
    """Assert that column names, types and rows match the SQL result. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names, expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sort_rows(_table_to_tuples(actual)), _sort_rows(_table_to_tuples(expected))
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    return actual.num_rows


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
