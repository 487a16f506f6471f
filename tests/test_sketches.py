from pathlib import Path

import pytest

from farelake.schemas import TRIP_SCHEMA
from farelake.sketches import distinct, membership, queries
from tests.support import query_sql_layers, collect_sorted_rows, trip, make_trips_df

TRIP_ROW_SIGNATURE = f"row({', '.join(TRIP_SCHEMA.names)})"


def test_approx_distinct_counts_are_within_five_percent(spark, export):
    exact_counts = query_sql_layers(
        f"""
        SELECT coalesce(period, 'all'), count(*), count(DISTINCT {TRIP_ROW_SIGNATURE}),
            count(DISTINCT pulocationid || '>' || dolocationid)
        FROM (SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS period FROM raw_trips)
        WHERE period IS NOT NULL GROUP BY ROLLUP (period) ORDER BY 1
        """,
        export,
    )
    assert collect_sorted_rows(queries.approx_distinct_counts(spark, export)) == [
        (
            period,
            row_count,
            *[pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts],
        )
        for period, row_count, *distinct_counts in exact_counts
    ]


def test_sketches_from_separate_loads_are_mergeable(spark):
    loads = [
        [trip(), trip(vendorid=2, pulocationid=None)],
        [trip(source_file="other"), trip(None)],
    ]
    first_df, second_df = (
        distinct.build_monthly_sketches(make_trips_df(spark, rows)) for rows in loads
    )
    assert collect_sorted_rows(
        distinct.estimate_distinct(first_df.union(second_df))
    ) == [
        ("2025-01", 3, 2, 1),
        ("all", 3, 2, 1),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, export):
    signatures_sql = (
        f"SELECT raw_trip_id, {TRIP_ROW_SIGNATURE} AS trip FROM bronze_trips"
    )
    is_resent = dict(
        query_sql_layers(
            f"""
            SELECT raw_trip_id, EXISTS (FROM raw_trips WHERE {TRIP_ROW_SIGNATURE} IS NOT DISTINCT FROM trip)
            FROM ({signatures_sql})
            """,
            export,
            trips="FROM queued_trips",
        )
    )
    maybe_resent = dict(
        collect_sorted_rows(
            queries.approx_resent_trip_screen(spark, export),
            "raw_trip_id",
            "maybe_resent",
        )
    )
    false_positive_flags = [
        maybe_resent[key] for key in is_resent if not is_resent[key]
    ]
    assert maybe_resent.keys() == is_resent.keys()
    assert 0 < len(false_positive_flags) < len(is_resent)
    assert all(maybe_resent[key] for key in is_resent if is_resent[key])
    assert sum(false_positive_flags) <= max(5, 0.01 * len(false_positive_flags))


def test_bloom_filter_is_much_smaller_than_trip_history(spark, sample_export, tmp_path):
    queries.approx_resent_trip_screen(spark, sample_export, str(tmp_path / "filter"))
    filter_bytes = sum(
        path.stat().st_size for path in (tmp_path / "filter").glob("*.parquet")
    )
    assert filter_bytes < (Path(sample_export) / "raw_trips.parquet").stat().st_size / 5


def test_empty_bloom_filter_matches_no_trips(spark):
    result_df = membership.probe_bloom_filter(
        make_trips_df(spark, [trip()]),
        membership.build_bloom_filter(make_trips_df(spark, [])),
    )
    assert collect_sorted_rows(result_df, "maybe_resent") == [(False,)]
