"""Quarantine unreadable source files so they do not block the rest of the batch.

An unreadable file is moved to a dated subdirectory of `set_aside`, next to its source directory,
and the reason is recorded in the warehouse. Its name can be reused, so a repaired version is
ingested like any new file.
"""

import logging
from collections.abc import Callable, Collection
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.schemas import TEXT, schema
from farelake.sources.frames import create_local_df
from farelake.sources.trip_files import FilesBySchema, TripFolder
from farelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_FOLDER = "set_aside"
_QUARANTINE_RECORD_SCHEMA = schema(source_file=TEXT, reason=TEXT, moved_to=TEXT)

Result = TypeVar("Result")


def run_on_readable_files(
    warehouse: Warehouse,
    folder: TripFolder,
    file_names: Collection[str],
    job: Callable[[DataFrame, list[str]], Result],
) -> Result:
    """Quarantine unreadable files and run an idempotent `job` on the other files' rows and names.

    Most errors are detected from the Parquet footer. Files are only reread if the job still fails.
    """

    def quarantine_and_run(validation: FilesBySchema) -> Result:
        _quarantine_files(warehouse, folder, validation.faults)
        return job(folder.read_examined(validation), validation.readable)

    footer_validation = folder.examine(file_names)
    try:
        return quarantine_and_run(footer_validation)
    except (PySparkException, Py4JJavaError):
        full_validation = folder.examine(footer_validation.readable, thorough=True)
        if not full_validation.faults:
            raise
    return quarantine_and_run(full_validation)


def _quarantine_files(
    warehouse: Warehouse, folder: TripFolder, errors: dict[str, str]
) -> None:
    if not errors:
        return
    quarantine_dir = (folder.path.parent / QUARANTINE_FOLDER).dated_child()
    records = [
        (name, reason, (quarantine_dir / name).uri) for name, reason in errors.items()
    ]
    records_df = create_local_df(warehouse.spark, records, _QUARANTINE_RECORD_SCHEMA)
    warehouse.set_aside_files.append(records_df.withColumn("since", F.localtimestamp()))
    for name, reason in errors.items():
        (folder.path / name).move_to(quarantine_dir / name)
        log.warning("set %s aside: %s", name, reason)
