from datetime import date
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.plans import checks, corrections, ingest, polling, publish
from farelake.plans.stages import (
    publish_loaded,
    run_gated_update,
    run_stage,
    run_incremental_update,
)
from farelake.scratch import checkpoint
from farelake.sources.datasets import MissingDatasetError
from tests.lakes import SimulatedCrash, LocalLake, crash_at_write
from tests.support import (
    FEBRUARY_FILE,
    JANUARY_FILE,
    MARCH_FILE,
    collect_sorted_rows,
    trip,
)

# Deliberately corrupt synthetic file contents. Any job that reads them fails.
CORRUPT_BYTES = b"this is not a Parquet file"

DAY = date(2025, 4, 1)
INITIAL_GOLD_ROWS = [
    ("2025-01", "Quay", "Market", 1, 10.0, 2.0),
    ("2025-02", "Quay", "Market", 1, 10.0, 2.0),
]
MARCH_ROWS = [
    trip("2025-03-05 08:00"),
    trip("2025-02-27 08:00", trip_distance=2.01),
    trip(minutes=-1),
]


def deliver(site: LocalLake) -> LocalLake:
    site.put_raw(
        JANUARY_FILE,
        trip(),
        trip(),
        trip(None),
        trip(total_amount=-10.0, pulocationid=9),
    )
    site.put_raw(FEBRUARY_FILE, trip("2025-02-10 08:00"))
    return site


@pytest.fixture
def delivered(site) -> LocalLake:
    return deliver(site)


@pytest.fixture(scope="module")
def built_once(spark, tmp_path_factory) -> LocalLake:
    site = deliver(LocalLake(spark, tmp_path_factory.mktemp("lake")))
    run_stage(site.lake, "all")
    return site


@pytest.fixture
def built(built_once, tmp_path) -> LocalLake:
    return built_once.copy_to(tmp_path / "moved lake [2]")


def test_full_pipeline_ingests_queued_files_and_reports_quality_metrics(delivered):
    delivered.put_queued(MARCH_FILE, *MARCH_ROWS)
    metrics = run_stage(delivered.lake, "all")
    assert delivered.gold() == [
        ("2025-01", "Quay", "Market", 1, 10.0, 2.0),
        ("2025-02", "Quay", "Market", 2, 20.0, 2.01),
        ("2025-03", "Quay", "Market", 1, 10.0, 2.0),
    ]
    assert {row.metric: (row.value, row.passed) for row in metrics} == {
        "invalid_time_records": (1, True),
        "negative_values": (1, True),
        "missing_location_lookup": (1, False),
        "invalid_records_silver": (3, True),
    }
    assert (
        collect_sorted_rows(checks.check_schemas(delivered.warehouse), "status")
        == [("ok",)] * 22
    )


@pytest.mark.parametrize("stage", ["silver", "gold", "quality"])
def test_stage_raises_when_input_is_missing(site, stage):
    with pytest.raises(MissingDatasetError):
        run_stage(site.lake, stage)


@pytest.mark.parametrize("stage", ["platinum", "", None])
def test_unknown_stage_raises_value_error(site, stage):
    with pytest.raises(ValueError, match="stage must be"):
        run_stage(site.lake, stage)


def test_corrupt_file_is_quarantined_without_changing_data(built):
    (built.queue / MARCH_FILE).write_bytes(CORRUPT_BYTES)
    contents = built.contents()
    run_stage(built.lake, "all")
    assert built.contents() == contents
    assert collect_sorted_rows(
        built.warehouse.set_aside_files.read(), "source_file"
    ) == [(MARCH_FILE,)]


def test_empty_input_publishes_empty_layers(site):
    site.put_raw(JANUARY_FILE)
    assert [row.value for row in run_stage(site.lake, "all")] == [0, 0, 0, 0]
    assert site.manifest() == []
    assert site.gold() == []
    site.put_raw(JANUARY_FILE, trip())
    run_incremental_update(site.lake)
    assert site.gold() == INITIAL_GOLD_ROWS[:1]


def test_incremental_update_rewrites_only_partitions_with_new_valid_trips(built):
    silver_files = built.files("silver_trips")
    gold_files = built.files("gold_metrics")
    built.put_raw(MARCH_FILE, *MARCH_ROWS)
    ingest.load_trips(built.warehouse, built.lake.raw)

    assert sorted(publish.publish_incremental(built.warehouse)) == [
        "2025-02-01 00:00:00",
        "2025-03-01 00:00:00",
    ]

    assert silver_files < built.files("silver_trips")
    unchanged_files = gold_files & built.files("gold_metrics")
    assert [path.parent.name for path in unchanged_files] == ["period=2025-01"]
    assert publish.publish_incremental(built.warehouse) == []
    publish.merge_into_silver(built.warehouse, [MARCH_FILE])
    updated_contents = built.contents()
    run_stage(built.lake, "all")
    assert built.contents() == updated_contents


@pytest.mark.parametrize("stages_before", [(), ("bronze", "silver")])
def test_lookup_change_rebuilds_all_gold_partitions(built, stages_before):
    files_before = built.files("bronze_trips"), built.files("manifest")
    built.set_lookup("1,North,Harbour,Core")
    for stage in stages_before:
        run_stage(built.lake, stage)
    run_incremental_update(built.lake)
    assert built.gold() == [
        (month, "Harbour", None, 1, 10.0, 2.0) for month in ("2025-01", "2025-02")
    ]
    assert (built.files("bronze_trips"), built.files("manifest")) == files_before


def test_withdrawn_file_is_deleted_from_all_layers_and_not_reingested(built):
    contents_before = built.contents()
    built.put_raw(MARCH_FILE, trip(), trip(None), trip("2025-03-05 08:00"))
    run_incremental_update(built.lake)

    assert corrections.withdraw_file(built.warehouse, MARCH_FILE)

    expected = contents_before | {
        "manifest": [(JANUARY_FILE,), (FEBRUARY_FILE,), (MARCH_FILE,)]
    }
    assert built.contents() == expected
    assert not corrections.withdraw_file(built.warehouse, MARCH_FILE)
    run_stage(built.lake, "all")
    assert built.contents() == expected


def test_reload_replaces_rows_with_corrected_version(built):
    retained_rows = collect_sorted_rows(
        built.warehouse.trips().filter("tpep_pickup_datetime IS NULL")
    )
    built.put_queued(JANUARY_FILE, trip(None), trip("2024-12-31 23:00"))
    built.put_queued(MARCH_FILE, *MARCH_ROWS)

    changes_df = corrections.reload_files(built.warehouse, built.lake.queue)

    assert [change for (change,) in collect_sorted_rows(changes_df, "change")] == [
        "deleted",
        "deleted",
        "inserted",
        "kept",
    ]
    assert (
        collect_sorted_rows(
            built.warehouse.trips().filter("tpep_pickup_datetime IS NULL")
        )
        == retained_rows
    )
    assert built.gold() == [
        ("2024-12", "Quay", "Market", 1, 10.0, 2.0),
        INITIAL_GOLD_ROWS[1],
    ]
    processed_at = dict(collect_sorted_rows(built.warehouse.manifest.read()))
    assert built.manifest() == [JANUARY_FILE, FEBRUARY_FILE]
    assert processed_at[JANUARY_FILE] != processed_at[FEBRUARY_FILE]

    contents = built.contents()
    rerun_changes_df = corrections.reload_files(built.warehouse, built.lake.queue)
    assert collect_sorted_rows(rerun_changes_df, "change") == [("kept",), ("kept",)]
    assert built.contents() == contents


def test_quality_metrics_update_incrementally_without_rereading_old_files(built):
    def get_verified_metrics() -> list[tuple]:
        incremental_metrics = sorted(publish_loaded(built.warehouse))
        assert incremental_metrics == collect_sorted_rows(
            checks.check_quality(built.warehouse)
        )
        return incremental_metrics

    initial_metrics = get_verified_metrics()
    built.put_raw(MARCH_FILE, *MARCH_ROWS)
    built.set_lookup("9,West,Depot,Outer")
    assert (
        sorted(run_incremental_update(built.lake))
        == get_verified_metrics()
        != initial_metrics
    )

    built.put_queued(FEBRUARY_FILE, trip(None), trip(pulocationid=None))
    corrections.reload_files(built.warehouse, built.lake.queue)
    corrections.withdraw_file(built.warehouse, JANUARY_FILE)
    final_metrics = get_verified_metrics()

    for part_file in (built.base / "bronze/yellow_taxi_raw").rglob("part-*"):
        part_file.write_bytes(CORRUPT_BYTES)
    assert sorted(publish_loaded(built.warehouse)) == final_metrics


def test_backfill_casts_legacy_schema_and_is_idempotent(built, tmp_path):
    legacy_data = {
        "tpep_pickup_datetime": [
            "2025-01-02 10:00:00",
            "2025-01-02 10:00:00 ",
            "no clock",
        ],
        "tpep_dropoff_datetime": ["2025-01-02 10:30:00"] * 3,
        "pulocationid": ["1", "001", "1"],
        "dolocationid": ["2"] * 3,
        "total_amount": [5.0] * 3,
    }
    (built.root / "archive").mkdir()
    pq.write_table(
        pa.table(legacy_data),
        built.root / "archive" / "yellow_tripdata_2024-12.parquet",
    )
    archive_dir = built.lake.raw.parent / "archive"

    assert ingest.load_trips(built.warehouse, archive_dir) == [
        "yellow_tripdata_2024-12.parquet"
    ]
    assert ingest.load_trips(built.warehouse, archive_dir) == []
    publish.publish_incremental(built.warehouse)
    assert built.gold() == [
        ("2025-01", "Quay", "Market", 2, 15.0, 2.0),
        INITIAL_GOLD_ROWS[1],
    ]


def test_quality_gate_rejects_file_until_checks_pass(built):
    unknown_zone_file = "yellow_tripdata_2025-04.parquet"
    built.put_raw(MARCH_FILE, *MARCH_ROWS)
    built.put_raw(unknown_zone_file, trip(), trip(pulocationid=3))

    gate_results_df = ingest.load_trips_with_quality_gate(
        built.warehouse, built.lake.raw
    )

    assert collect_sorted_rows(gate_results_df) == [
        (MARCH_FILE, 3, 1, 0, 0, 1, True),
        (unknown_zone_file, 2, 0, 0, 1, 0, False),
    ]
    assert built.manifest() == [JANUARY_FILE, FEBRUARY_FILE, MARCH_FILE]
    assert unknown_zone_file not in built.warehouse.bronze_trips.partitions()
    assert built.warehouse.rejected_files.read().count() == 2
    assert ingest.load_trips(built.warehouse, built.lake.raw) == []

    built.set_lookup("1,North,Quay,Core", "3,East,Mill,Outer")
    ingest.load_lookup(built.warehouse, built.lake.raw)
    publish.publish_incremental(built.warehouse)
    gate_results_df = ingest.load_trips_with_quality_gate(
        built.warehouse, built.lake.raw
    )
    assert collect_sorted_rows(gate_results_df, "accepted") == [(True,)]
    assert built.warehouse.rejected_files.read().count() == 0


def test_gated_update_bootstraps_empty_lake_and_accepts_waived_file(site):
    site.put_queued(JANUARY_FILE, trip())
    site.put_queued(FEBRUARY_FILE, trip(pulocationid=3))
    gate_results_df = run_gated_update(site.lake)
    assert collect_sorted_rows(gate_results_df, "source_file", "accepted") == [
        (JANUARY_FILE, True),
        (FEBRUARY_FILE, False),
    ]
    assert site.gold() == INITIAL_GOLD_ROWS[:1]
    run_gated_update(site.lake, waived=[FEBRUARY_FILE])
    assert site.gold() == [
        ("2025-01", None, "Market", 1, 10.0, 2.0),
        INITIAL_GOLD_ROWS[0],
    ]


def test_quarantine_is_idempotent(built):
    for _ in range(2):
        quarantined_df = checks.quarantine_invalid_trips(
            built.warehouse, built.warehouse.trips()
        )
        assert collect_sorted_rows(quarantined_df, "reason", "rules_broken") == [
            ("missing_pickup", 2),
            ("negative_amount", 1),
        ]


def test_poll_triggers_one_run_per_set_of_file_names(built):
    (built.queue / ".gitkeep").touch()
    assert polling.poll_queue(built.lake, DAY) is None
    for expected_key in (f"{JANUARY_FILE}|{MARCH_FILE}", None):
        built.put_queued(MARCH_FILE, *MARCH_ROWS)
        built.put_queued(JANUARY_FILE, trip())
        assert polling.poll_queue(built.lake, DAY) == expected_key
    assert collect_sorted_rows(polling.read_run_log(built.warehouse)) == [
        (DAY, f"{JANUARY_FILE}|{MARCH_FILE}", 1, 1, 3, 7, 1, 1, 1, 3)
    ]


def test_poll_resumes_failed_run_even_if_file_is_resent(built):
    built.put_queued(MARCH_FILE, *MARCH_ROWS)
    with crash_at_write(0), pytest.raises(SimulatedCrash):
        polling.poll_queue(built.lake, DAY)
    assert collect_sorted_rows(polling.read_run_log(built.warehouse)) == []
    built.put_queued(MARCH_FILE, trip())
    assert polling.poll_queue(built.lake, date(2025, 4, 2)) is None
    assert collect_sorted_rows(
        polling.read_run_log(built.warehouse), "poll_date", "rows_added"
    ) == [(DAY, 3)]


def poll_with_a_new_lookup(site: LocalLake) -> None:
    site.set_lookup("1,North,Harbour,Core")
    polling.poll_queue(site.lake, DAY)


@pytest.mark.parametrize(
    "job",
    [
        pytest.param(lambda site: run_incremental_update(site.lake), id="update"),
        pytest.param(poll_with_a_new_lookup, id="poll"),
        pytest.param(
            lambda site: corrections.withdraw_file(site.warehouse, JANUARY_FILE),
            id="withdraw",
        ),
        pytest.param(
            lambda site: corrections.reload_files(site.warehouse, site.lake.queue),
            id="reload",
        ),
    ],
)
def test_job_recovers_on_rerun_after_crash_at_any_write(built, tmp_path, job):
    built.put_queued(MARCH_FILE, *MARCH_ROWS)
    built.put_queued(JANUARY_FILE, trip(None), trip("2025-02-01 00:00"))

    baseline = built.copy_to(tmp_path / "undisturbed")
    job(baseline)
    expected = baseline.contents()
    assert expected != built.contents()

    for write_index in count():
        site = built.copy_to(tmp_path / f"stopped-{write_index}")
        try:
            with crash_at_write(write_index):
                job(site)
        except SimulatedCrash:
            assert site.gold()
            job(site)
            assert site.contents() == expected
        else:
            assert write_index >= 3
            break
