from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake.schemas import INT, LOOKUP_FILE, TIME, schema
from farelake.scratch import CHECKPOINT_SETTING, materialize, new_scratch_path
from farelake.sources.datasets import Dataset, MissingDatasetError, partition_values
from farelake.sources.frames import create_local_df
from farelake.sources.lookup_csv import read_lookup_csv
from farelake.sources.paths import LakePath
from farelake.sources.queries import trip_file_preview
from farelake.sources.trip_files import TripFolder
from tests.awkward import RAW_FILES
from tests.lakes import SimulatedCrash, crash_at_move
from tests.support import (
    FEBRUARY_FILE,
    JANUARY_FILE,
    MARCH_FILE,
    list_data_files,
    query_sql_layers,
    collect_sorted_rows,
    trip,
    write_parquet,
)

COLUMNS = schema(month=TIME, value=INT)
JAN = datetime(2025, 1, 1)
FEB = datetime(2025, 2, 1)


@pytest.fixture(params=["month", None])
def dataset(request, spark, tmp_path) -> Dataset:
    return Dataset(LakePath(spark, tmp_path / "data"), COLUMNS, request.param)


@pytest.fixture
def monthly(spark, tmp_path) -> Dataset:
    dataset = Dataset(LakePath(spark, tmp_path / "data"), COLUMNS, "month")
    dataset.replace(create_local_df(spark, [(JAN, 1), (FEB, 2), (None, 3)], COLUMNS))
    return dataset


def test_missing_dataset_raises_or_reads_as_empty(dataset):
    with pytest.raises(MissingDatasetError):
        dataset.read()
    assert dataset.read_or_empty().collect() == []


def test_replace_accepts_df_derived_from_same_dataset(spark, dataset):
    dataset.append(create_local_df(spark, [(JAN, 1), (FEB, 2), (None, 3)], COLUMNS))
    dataset.replace(
        dataset.read().filter("value = 1").withColumn("value", F.col("value") + 10)
    )
    assert collect_sorted_rows(dataset.read()) == [(JAN, 11)]


@pytest.mark.parametrize("write", [Dataset.replace, Dataset.append])
def test_failed_write_preserves_existing_rows(spark, dataset, write):
    dataset.replace(create_local_df(spark, [(JAN, 1)], COLUMNS))
    with pytest.raises(Exception, match="task died"):
        write(
            dataset,
            dataset.read().withColumn("value", F.raise_error("task died").cast(INT)),
        )
    assert collect_sorted_rows(dataset.read()) == [(JAN, 1)]


@pytest.mark.parametrize("renames_done, survivor", [(0, (JAN, 1)), (1, (FEB, 2))])
def test_interrupted_replace_leaves_one_complete_version(
    spark, tmp_path, renames_done, survivor
):
    dataset = Dataset(LakePath(spark, tmp_path / "data"), COLUMNS)
    dataset.replace(create_local_df(spark, [(JAN, 1)], COLUMNS))
    with crash_at_move(renames_done), pytest.raises(SimulatedCrash):
        dataset.replace(create_local_df(spark, [(FEB, 2)], COLUMNS))
    assert collect_sorted_rows(dataset.read()) == [survivor]
    dataset.replace(create_local_df(spark, [(None, 3)], COLUMNS))
    assert collect_sorted_rows(dataset.read()) == [(None, 3)]


def test_append_does_not_commit_files_from_failed_job(spark, monthly, tmp_path):
    # Simulate output from a completed task whose job never committed.
    pending_dir = (
        tmp_path / "data/_temporary/0/task_1_0001_m_000000" / monthly.partitions()[None]
    )
    write_parquet(pending_dir / "part-0.parquet", [{"value": 4}], schema(value=INT))
    monthly.append(create_local_df(spark, [(None, 4)], COLUMNS))
    assert collect_sorted_rows(monthly.read(), "value") == [(1,), (2,), (3,), (4,)]


def test_rows_spread_across_tasks_produce_one_file_per_partition(spark, tmp_path):
    dataset = Dataset(LakePath(spark, tmp_path / "data"), COLUMNS, "month")
    df = create_local_df(
        spark, [(datetime(2025, 1 + n % 12, 1), n) for n in range(120)], COLUMNS
    )
    dataset.replace_partitions(df.repartition(4), partition_values(df, F.col("month")))
    assert len(list_data_files(tmp_path / "data")) == 12


def test_emptied_dataset_remains_valid_parquet_and_accepts_appends(
    spark, dataset, tmp_path
):
    dataset.replace(create_local_df(spark, [(JAN, 1)], COLUMNS))
    dataset.replace(dataset.empty())
    assert dataset.read_as_stored().columns == COLUMNS.names
    assert dataset.read().collect() == []
    dataset.append(create_local_df(spark, [(FEB, 2)], COLUMNS))
    assert collect_sorted_rows(dataset.read()) == [(FEB, 2)]
    assert pq.read_table(tmp_path / "data").num_rows == 1


def test_replace_partitions_preserves_others_and_retires_emptied_ones(
    spark, monthly, tmp_path
):
    january_files = {
        path for path in list_data_files(tmp_path / "data") if "2025-01" in str(path)
    }
    affected_partitions = partition_values(
        monthly.read().filter("value > 1"), F.col("month")
    )
    monthly.replace_partitions(
        create_local_df(spark, [(FEB, 20)], COLUMNS), affected_partitions
    )
    assert collect_sorted_rows(monthly.read()) == [(JAN, 1), (FEB, 20)]
    assert january_files < list_data_files(tmp_path / "data")
    assert len(list_data_files(tmp_path / "_retired")) == 1


def test_read_scans_only_requested_partitions(monthly):
    df = monthly.read([None, "2025-02-01 00:00:00", "2030-01-01 00:00:00"])
    assert collect_sorted_rows(df) == [(None, 3), (FEB, 2)]
    assert len(df.inputFiles()) == 2


def test_move_raises_if_target_exists(spark, tmp_path):
    source = LakePath(spark, tmp_path / "a")
    target = LakePath(spark, tmp_path / "b")
    source.touch()
    target.touch()
    with pytest.raises(FileExistsError):
        source.move_to(target)


def test_source_file_column_contains_basename(site):
    ignored = [
        "Yellow_tripdata_1.parquet",
        "yellow_tripdata_1.parquet.tmp",
        "shuttle.parquet",
    ]
    for name in RAW_FILES + ignored:
        site.put_raw(name, trip())
    assert collect_sorted_rows(TripFolder(site.lake.raw).read(), "source_file") == [
        (n,) for n in sorted(RAW_FILES)
    ]


def test_multipart_directory_reads_as_one_file_once_success_marker_exists(site):
    site.put_raw(f"{JANUARY_FILE}/part-0.parquet", trip())
    site.put_raw(f"{JANUARY_FILE}/part-1.parquet", trip())
    trip_folder = TripFolder(site.lake.raw)
    assert trip_folder.names() == []
    (site.raw / JANUARY_FILE / "_SUCCESS").touch()
    assert collect_sorted_rows(trip_folder.read(), "source_file") == [
        (JANUARY_FILE,),
        (JANUARY_FILE,),
    ]


def test_columns_match_case_insensitively_and_missing_columns_are_null(site):
    columns = {
        "VendorID": pa.array([2], pa.int32()),
        "RatecodeID": pa.array([5], pa.int32()),
    }
    pq.write_table(
        pa.table(columns | {"Airport_fee": [1.75], "remark": ["x"]}),
        site.raw / JANUARY_FILE,
    )
    df = TripFolder(site.lake.raw).read()
    assert collect_sorted_rows(
        df, "vendorid", "ratecodeid", "airport_fee", "extra"
    ) == [(2, 5, 1.75, None)]


def test_each_file_is_read_with_its_own_schema(site):
    pq.write_table(pa.table({"PULocationID": [" 07", "N/A"]}), site.raw / JANUARY_FILE)
    pq.write_table(
        pa.table({"a.b": [1], "pulocationid": [8.9]}), site.raw / FEBRUARY_FILE
    )
    site.put_raw(MARCH_FILE, trip(pulocationid=9))
    df = TripFolder(site.lake.raw).read([JANUARY_FILE, FEBRUARY_FILE, MARCH_FILE])
    expected = [
        (JANUARY_FILE, None),
        (JANUARY_FILE, 7),
        (FEBRUARY_FILE, 8),
        (MARCH_FILE, 9),
    ]
    assert collect_sorted_rows(df, "source_file", "pulocationid") == expected


def test_lookup_csv_handles_quotes_blanks_and_ragged_rows(site):
    expected_by_line = {
        '1,"North","Market, Lower", Core ': ("1", "North", "Market, Lower", " Core "),
        '2,"",,N/A': ("2", None, None, "N/A"),
        '3, "Quay",NULL': ("3", ' "Quay"', "NULL", None),
        '4,Żelvoń,"a\\\\b",c,surplus': ("4", "Żelvoń", "a\\\\b", "c"),
        "LocationID,Borough,Zone,service_zone": (
            "LocationID",
            "Borough",
            "Zone",
            "service_zone",
        ),
    }
    site.set_lookup("", *expected_by_line, "   ")
    assert collect_sorted_rows(read_lookup_csv(site.lake.raw / LOOKUP_FILE)) == list(
        expected_by_line.values()
    )


def test_preview_returns_five_unmodified_source_rows(spark, sample_export):
    source_rows = query_sql_layers(
        f"FROM raw_trips WHERE source_file = '{MARCH_FILE}'", sample_export
    )
    preview_rows = collect_sorted_rows(
        trip_file_preview(spark, sample_export, MARCH_FILE)
    )
    assert len(preview_rows) == 5
    assert set(preview_rows) <= set(source_rows)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_retire_children_moves_many_files_and_raises_on_failed_rename(spark, tmp_path):
    names = [f"part-{index:03d}" for index in range(300)]
    (tmp_path / "data").mkdir()
    for name in names:
        (tmp_path / "data" / name).touch()
    folder = LakePath(spark, tmp_path / "data")

    folder.retire_children(names[1:])

    assert folder.names() == names[:1]
    assert (
        sorted(file.name for file in tmp_path.glob("_retired/data/*/part-*"))
        == names[1:]
    )
    with pytest.raises(FileExistsError):
        folder.retire_children(names[:1] * 2)
