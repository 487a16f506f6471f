"""Tests that partitioned writes stream rows without buffering them in memory."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import sizing
from farelake.sources.datasets import Dataset
from farelake.sources.paths import LakePath
from tests.costs import measured
from tests.support import collect_sorted_rows


def create_interleaved_df(spark: SparkSession, num_files: int) -> DataFrame:
    """Return a single-partition DataFrame with rows assigned round-robin to `num_files` source files."""
    source_file = F.concat(F.lit("file "), (F.col("id") % num_files).cast("string"))
    return spark.range(2000, numPartitions=1).withColumn("source_file", source_file)


def test_partitioned_write_avoids_sort(spark, tmp_path):
    df = create_interleaved_df(spark, 12)
    dataset = Dataset(LakePath(spark, tmp_path / "rows"), df.schema, "source_file")
    with measured(spark) as baseline_metrics:
        df.write.partitionBy("source_file").parquet(str(tmp_path / "default"))
    with measured(spark) as metrics:
        dataset.replace(df)
    assert metrics.memory == 0 < baseline_metrics.memory
    assert collect_sorted_rows(dataset.read()) == collect_sorted_rows(df)


def test_task_can_write_more_files_than_open_file_limit(spark, tmp_path):
    df = create_interleaved_df(spark, sizing.MAX_OPEN_FILES + 8)
    dataset = Dataset(LakePath(spark, tmp_path / "rows"), df.schema, "source_file")
    dataset.replace(df)
    assert len(list((tmp_path / "rows").rglob("part-*"))) == sizing.MAX_OPEN_FILES + 8
    assert collect_sorted_rows(dataset.read()) == collect_sorted_rows(df)


@pytest.mark.parametrize("own", [None, "0", "5"])
def test_user_open_file_limit_is_preserved_or_restored(spark, own):
    session = spark.newSession()
    if own:
        session.conf.set(sizing.OPEN_FILES_SETTING, own)
    with pytest.raises(ZeroDivisionError), sizing.lean_writes(session):
        with sizing.lean_writes(session):
            pass
        effective_limit = session.conf.get(sizing.OPEN_FILES_SETTING)
        raise ZeroDivisionError
    assert effective_limit == ("5" if own == "5" else str(sizing.MAX_OPEN_FILES))
    assert session.conf.get(sizing.OPEN_FILES_SETTING, None) == own
