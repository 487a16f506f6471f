"""Command-line interface for the taxi trip data lake jobs."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Row

from farelake.audits import lookup
from farelake.models import anomalies, duration, payment
from farelake.operators.silver import clean_zones
from farelake.plans import (
    checks,
    corrections,
    ingest,
    inspection,
    maintenance,
    manifest,
    polling,
    publish,
    release,
    retention,
    zone_history,
)
from farelake.plans.stages import (
    STAGES,
    publish_loaded,
    run_gated_update,
    run_stage,
    run_incremental_update,
)
from farelake.reports import REPORTS, describe_reports, parse_settings
from farelake.schemas import BOOLEAN, LONG, LOOKUP_FILE, TEXT, TRIP_FILE_PATTERN, schema
from farelake.session import get_spark_session
from farelake.sources.frames import create_local_df
from farelake.sources.lake import Lake
from farelake.sources.lookup_csv import read_lookup_by_header
from farelake.sources.paths import LakePath
from farelake.sources.trip_files import TripFolder, preview_file
from farelake.streaming.lateness import LateTripRouter
from farelake.streaming.rollups import BusySpells, DemandWindows, GoldUpsert
from farelake.streaming.rows import (
    BronzeIngest,
    FirstSightings,
    LakeUpdate,
    QualityCounters,
    SilverWithZones,
)

Result = DataFrame | dict[str, DataFrame] | None
"""A command's output: a DataFrame, a dict of named DataFrames, or None."""

_MAX_DISPLAY_ROWS = 50
_COUNTERS_SCHEMA = schema(metric=TEXT, value=LONG, threshold=TEXT, passed=BOOLEAN)
_MODELS = {
    "duration": duration.score,
    "payment": payment.score,
    "anomaly": anomalies.score_with,
}
_STREAMS = {
    job.name: job
    for job in (
        LakeUpdate,
        BronzeIngest,
        SilverWithZones,
        GoldUpsert,
        QualityCounters,
        FirstSightings,
        DemandWindows,
        BusySpells,
        LateTripRouter,
    )
}


def _open_lake(options: Namespace) -> Lake:
    paths = (
        options.queue_path,
        options.raw_path,
        options.base_path,
        options.archive_path,
    )
    return Lake.at(get_spark_session(), *paths)


def _write_or_show(result: Result, output_path: str | None) -> None:
    """Write Parquet to `output_path` (a subfolder per named table), or show the first rows if unset."""
    if isinstance(result, dict):
        for name, df in result.items():
            _write_or_show(df, output_path and f"{output_path}/{name}")
    elif result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.orderBy(result.columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _counters_to_df(counters: list[Row]) -> Result:
    return (
        create_local_df(get_spark_session(), counters, _COUNTERS_SCHEMA)
        if counters
        else None
    )


def _run(options: Namespace) -> Result:
    """run one stage or all stages, with a full rebuild of silver and gold"""
    return _counters_to_df(run_stage(_open_lake(options), options.stage))


def _update(options: Namespace) -> Result:
    """run all stages incrementally, rewriting only data affected by new files or a new lookup"""
    return _counters_to_df(run_incremental_update(_open_lake(options)))


def _poll(options: Namespace) -> Result:
    """update the lake if files are queued, once per distinct set of file names"""
    lake = _open_lake(options)
    run_key = polling.poll_queue(lake, date.today())
    print(f"ran for {run_key}" if run_key else "no run started")
    return polling.read_run_log(lake.warehouse) if options.output else None


def _gate(options: Namespace) -> Result:
    """update the lake, excluding files that fail a quality threshold"""
    return run_gated_update(_open_lake(options), options.waive)


def _backfill(options: Namespace) -> Result:
    """load and publish the trip files in the archive folder"""
    lake = _open_lake(options)
    ingest.load_trips(lake.warehouse, lake.archive)
    return _counters_to_df(publish_loaded(lake.warehouse))


def _reload(options: Namespace) -> Result:
    """reload files from the raw folder, replacing their data in every layer"""
    lake = _open_lake(options)
    changes_df = corrections.reload_files(lake.warehouse, lake.raw, options.files)
    return changes_df.groupBy("source_file", "change").count()


def _withdraw(options: Namespace) -> None:
    """remove a file's data from every layer and block the file from future loads"""
    lake = _open_lake(options)
    if corrections.withdraw_file(lake.warehouse, options.file):
        print("withdrawn")
    elif (lake.raw / options.file).exists():
        manifest.block_file(lake.warehouse, options.file)
        print("no rows of that file are stored, and no load will take it")
    else:
        raise SystemExit(f"neither bronze nor the raw folder has {options.file}")


def _readmit(options: Namespace) -> None:
    """unblock a withdrawn file and publish its current version from the raw folder"""
    lake = _open_lake(options)
    loaded = corrections.readmit_file(lake.warehouse, lake.raw, options.file)
    print(
        "readmitted"
        if loaded
        else "the name is not barred, but there was nothing to load"
    )


def _set_aside(options: Namespace) -> Result:
    """list files quarantined as unreadable, with the reason and current location"""
    return _open_lake(options).warehouse.set_aside_files.read_or_empty()


def _expire(options: Namespace) -> Result:
    """delete old trips from bronze and silver, leaving gold unchanged"""
    return retention.expire_trips(_open_lake(options).warehouse, options.before)


def _release(options: Namespace) -> Result:
    """publish the data product contract for consumers and show its columns and counters"""
    return release.release_product(_open_lake(options).warehouse)


def _zone_history(options: Namespace) -> Result:
    """aggregate trips by zone version; --since first records the current lookup"""
    lake = _open_lake(options)
    if options.since or not lake.warehouse.zone_history.exists():
        zone_history.update_zone_history(
            lake.warehouse, lake.lookup_records(), options.since
        )
    trips_df = lake.warehouse.bronze_trips.read_or_empty()
    return zone_history.aggregate_trips_by_zone_version(
        lake.warehouse.zone_history.read(), trips_df
    )


def _quarantine(options: Namespace) -> Result:
    """copy invalid bronze trips, with their failure reasons, to the quarantine folder"""
    warehouse = _open_lake(options).warehouse
    return (
        checks.quarantine_invalid_trips(warehouse, warehouse.trips())
        .groupBy("reason")
        .count()
    )


def _inspect(options: Namespace) -> Result:
    """show the size of each dataset and check the published schemas"""
    warehouse = _open_lake(options).warehouse
    return {
        "datasets": inspection.inventory(warehouse),
        "columns": checks.check_schemas(warehouse),
    }


def _repair(options: Namespace) -> Result:
    """rebuild the silver and gold months that are inconsistent with bronze"""
    job = maintenance.verify_months if options.dry_run else maintenance.repair_months
    return job(_open_lake(options).warehouse).filter(
        "NOT silver_ok OR wrong_gold_rows > 0"
    )


def _compact(options: Namespace) -> Result:
    """compact the small silver files created by late-arriving trips"""
    return maintenance.compact_silver(_open_lake(options).warehouse).filter(
        "files_before > files_after"
    )


def _compare_lookup(options: Namespace) -> Result:
    """preview the impact of a revised zone lookup before it is added to the raw folder"""
    lake = _open_lake(options)
    revised_lookup_df = read_lookup_by_header(
        LakePath(lake.warehouse.spark, options.csv_path)
    )
    return {
        "changes": lookup.revision_changes(
            lake.zones(), clean_zones(revised_lookup_df), lake.trips()
        ),
        "collisions": lookup.id_collisions(revised_lookup_df).filter(
            "sharing_records > 1"
        ),
    }


def _preview(options: Namespace) -> Result:
    """show five rows of a raw file"""
    return preview_file(
        TripFolder(_open_lake(options).raw).read([options.file]), options.file
    )


def _stream(options: Namespace) -> Result:
    """ingest trip files as they arrive in the raw folder"""
    if (options.job == LateTripRouter.name) != bool(options.listing):
        raise SystemExit(
            f"--listing goes with the job {LateTripRouter.name}, and only with it"
        )
    lake = _open_lake(options)
    if not lake.warehouse.silver_lookup.exists() and (lake.raw / LOOKUP_FILE).exists():
        ingest.write_bronze_lookup(lake.warehouse, lake.lookup_records())
        publish.rebuild_silver_lookup(lake.warehouse)
    listing_args = (
        [LakePath(lake.warehouse.spark, options.listing)] if options.listing else []
    )
    job_class = _STREAMS[options.job]
    job = (
        LakeUpdate(lake)
        if job_class is LakeUpdate
        else job_class(lake.warehouse, *listing_args)
    )
    folder = TripFolder(lake.raw, options.pattern)
    job.start(folder, options.every, options.files_per_batch).awaitTermination()
    return job.result() if options.output else None


def _report(options: Namespace) -> Result:
    """run an audit, analysis or model on the lake or on a table export"""
    try:
        settings = parse_settings(options.name, options.settings)
    except ValueError as error:
        raise SystemExit(str(error)) from None
    source = options.export or _open_lake(options)
    return REPORTS[options.name](get_spark_session(), source, **settings)


def _score(options: Namespace) -> Result:
    """score the queued trips with a model saved by a report"""
    return _MODELS[options.model](
        _open_lake(options).queued_trips(), options.model_path
    )


def _parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--queue-path", default="data/queue", help="where files are delivered"
    )
    common_parser.add_argument(
        "--raw-path", default="data/raw", help="where landed files are kept"
    )
    common_parser.add_argument(
        "--base-path", default="data/warehouse", help="where the layers are stored"
    )
    common_parser.add_argument(
        "--archive-path", help="files of past layouts; archive beside raw if unset"
    )
    common_parser.add_argument(
        "--output",
        help=f"write all rows to this new Parquet folder; else {_MAX_DISPLAY_ROWS} are shown",
    )

    parser = ArgumentParser(prog="farelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Namespace], None], **parser_kwargs
    ) -> ArgumentParser:
        help_kwargs = {"help": action.__doc__, "description": action.__doc__}
        subparser = subparsers.add_parser(
            name, parents=[common_parser], **help_kwargs, **parser_kwargs
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("run", _run).add_argument("--stage", required=True, choices=STAGES)
    add_command("update", _update)
    add_command("poll", _poll)
    add_command("gate", _gate).add_argument(
        "--waive", action="append", default=[], metavar="FILE"
    )
    add_command("backfill", _backfill)
    add_command("reload", _reload).add_argument("files", nargs="+")
    add_command("withdraw", _withdraw).add_argument("file")
    add_command("readmit", _readmit).add_argument("file")
    add_command("set-aside", _set_aside)
    add_command("expire", _expire).add_argument(
        "--before", required=True, type=datetime.fromisoformat
    )
    add_command("release", _release)
    add_command("zone-history", _zone_history).add_argument(
        "--since", type=datetime.fromisoformat
    )
    add_command("quarantine", _quarantine)
    add_command("inspect", _inspect)
    add_command("repair", _repair).add_argument(
        "--dry-run", action="store_true", help="only report"
    )
    add_command("compact", _compact)
    add_command("compare-lookup", _compare_lookup).add_argument("csv_path")
    add_command("preview", _preview).add_argument("file")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", help='keep watching at this interval, such as "1 minute"'
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--pattern", default=TRIP_FILE_PATTERN, help="the file names to take in"
    )
    stream_parser.add_argument(
        "--listing", help="Parquet table of file_name and arrived_at"
    )

    report_parser = add_command(
        "report",
        _report,
        epilog=describe_reports(),
        formatter_class=RawDescriptionHelpFormatter,
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of the reports below"
    )
    report_parser.add_argument(
        "--export", help="read this folder of tables instead of the lake"
    )
    report_parser.add_argument(
        "--set", dest="settings", action="append", default=[], metavar="KEY=VALUE"
    )

    score_parser = add_command("score", _score)
    score_parser.add_argument("model", choices=_MODELS)
    score_parser.add_argument("model_path")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    _write_or_show(options.action(options), options.output)
