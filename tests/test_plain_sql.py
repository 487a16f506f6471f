"""Compare every report that has a plain SQL equivalent against that reference query."""

from importlib.resources import files

import pytest

from farelake.operators.bronze import deduplicate_trips_with_id
from farelake.plain_sql import build_sql_statement
from farelake.plans import queries as stages
from farelake.reports import REPORTS
from tests.support import assert_matches_sql

PACKAGES = {
    name: report.__module__.rpartition(".")[0] for name, report in REPORTS.items()
}
REPORTS_WITH_SQL = [
    name
    for name, package in PACKAGES.items()
    if files(package).joinpath(f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, export, name):
    assert assert_matches_sql(
        REPORTS[name](spark, export), build_sql_statement(PACKAGES[name], name), export
    )


@pytest.mark.parametrize(
    "build, layer",
    [
        (stages.silver_lookup_build, "silver_lookup"),
        (stages.silver_trips_build, "silver_trips"),
        (stages.gold_metrics_build, "gold_metrics"),
    ],
)
def test_layer_matches_reference_sql(spark, export, build, layer):
    assert assert_matches_sql(
        build(spark, export), build_sql_statement("farelake.operators", layer), export
    )
