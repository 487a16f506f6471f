import pyarrow.parquet as pq
import pytest

from farelake.cli import main
from tests.support import JANUARY_FILE, MARCH_FILE, trip


@pytest.fixture
def command(site):
    path_options = {
        "--queue-path": site.queue,
        "--raw-path": site.raw,
        "--base-path": site.base,
    }
    return lambda *args: main(
        [*args, *[f"{option}={path}" for option, path in path_options.items()]]
    )


@pytest.mark.parametrize(
    "words",
    [
        ["run"],
        ["run", "--stage", "platinum"],
        ["stream", "lateness"],
        ["withdraw", MARCH_FILE],
        ["report", "zone_demand_forecast", "--set", "start=soon"],
    ],
)
def test_invalid_commands_exit_with_error(command, words):
    with pytest.raises(SystemExit) as exc_info:
        command(*words)
    assert exc_info.value.code


def test_report_runs_on_export(spark, awkward_export, capsys):
    main(["report", "file_period_audit", "--export", awkward_export])
    assert JANUARY_FILE in capsys.readouterr().out


def test_saved_model_scores_queued_trips(site, command, awkward_export, tmp_path):
    model_path = str(tmp_path / "model")
    scores_path = str(tmp_path / "scores")
    settings = ["--set", f"model_path={model_path}", "--set", "score_from=2025-03-01"]
    command("report", "trip_duration_model", "--export", awkward_export, *settings)
    site.put_queued(MARCH_FILE, trip(), trip(minutes=-1))
    command("score", "duration", model_path, "--output", scores_path)
    assert pq.read_table(scores_path)["actual_minutes"].to_pylist() == [10]


def test_unreadable_file_can_be_withdrawn_before_ingestion(site, command):
    # Synthetic corrupt file contents for this test.
    (site.raw / MARCH_FILE).write_bytes(b"this is not a Parquet file")
    site.put_raw(JANUARY_FILE, trip())
    command("withdraw", MARCH_FILE)
    command("run", "--stage", "bronze")
    assert site.manifest() == [JANUARY_FILE]
