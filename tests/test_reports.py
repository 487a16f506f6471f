"""Tests common to all reports: empty input, running against a lake, and query plan checks."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelake.operators.gold import gold_from_silver
from farelake.operators.silver import clean_trips
from farelake.plain_sql import build_sql_statement
from farelake.plans import publish
from farelake.plans.stages import load_bronze
from farelake.reports import REPORTS
from farelake.sources.inputs import open_source
from farelake.sources.lake import Lake
from farelake.sources.warehouse import Warehouse
from tests.lakes import create_lake_from_export
from tests.support import assert_matches_sql
from tests.test_plain_sql import PACKAGES, REPORTS_WITH_SQL

MODELS_REQUIRING_TRAINING_DATA = {"trip_duration_model", "cash_payment_model"}


@pytest.fixture(scope="module")
def empty_export(awkward_export, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("empty")
    shutil.copytree(awkward_export, export_dir, dirs_exist_ok=True)
    for table_path in Path(export_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(table_path).empty_table(), table_path)
    return str(export_dir)


@pytest.fixture(scope="module")
def lake(spark, awkward_export, tmp_path_factory) -> Lake:
    seeded_lake = create_lake_from_export(
        spark, Path(awkward_export), tmp_path_factory.mktemp("lake")
    )
    load_bronze(seeded_lake)
    publish.rebuild_all(seeded_lake.warehouse)
    seeded_lake.warehouse.manifest.replace(
        open_source(spark, awkward_export).manifest()
    )
    return seeded_lake


@pytest.fixture
def warehouse(lake) -> Warehouse:
    return lake.warehouse


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_on_lake_matches_reference_sql_on_export(
    spark, lake, awkward_export, plan_of, name
):
    report_df = REPORTS[name](spark, lake)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", plan_of(report_df)
    )
    assert assert_matches_sql(
        report_df, build_sql_statement(PACKAGES[name], name), awkward_export
    )


def test_directory_with_warehouse_is_opened_as_lake(spark, lake):
    assert "raw_trip_id" in open_source(spark, lake.raw.parent.uri).trips().columns


def test_cleaning_stored_bronze_does_not_shuffle(warehouse, plan_of):
    plan = plan_of(clean_trips(warehouse.trips()))
    assert "Exchange" not in plan
    assert "tip_amount" not in plan


def test_gold_prunes_columns_and_aggregates_before_join(warehouse, plan_of):
    plan = plan_of(gold_from_silver(warehouse.silver_trips.read(), warehouse.zones()))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert "EqualTo(is_valid_record,true)" in plan
    assert "trip_id" not in plan
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("BroadcastHashJoin")
    )
