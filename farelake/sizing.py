"""Bound task size so that more data produces more tasks rather than larger ones."""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

ROWS_PER_TASK = 400_000
MAX_SCAN_BYTES = 32 * 2**20
SCAN_SETTING = "spark.sql.files.maxPartitionBytes"
MAX_OPEN_FILES = 32
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Fewer rows than this do not justify a separate task and output file, even if a core is idle.
_MIN_ROWS_PER_TASK = 20_000

_lock = Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks for `row_count` trips: enough to use all cores and fit in memory."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, math.ceil(row_count / ROWS_PER_TASK))


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit each scan partition to `MAX_SCAN_BYTES`, or one row group if larger."""
    get_max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes
    return _override_setting(
        spark, SCAN_SETTING, MAX_SCAN_BYTES, lambda: get_max_bytes() > MAX_SCAN_BYTES
    )


@contextmanager
def lean_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that partitioned writes skip the sort.

    By default Spark sorts a task's entire input first, and trips take ten times their on-disk size
    in memory. With concurrent writers, a task sorts its remaining rows only after reaching
    `MAX_OPEN_FILES` open files, and the scan partition limit bounds the size of that sort.
    """
    get_max_writers = (
        spark._jsparkSession.sessionState().conf().maxConcurrentOutputFileWriters
    )
    with limit_scan_partition_size(spark), _override_setting(
        spark, OPEN_FILES_SETTING, MAX_OPEN_FILES, lambda: get_max_writers() <= 0
    ):
        yield


@contextmanager
def _override_setting(
    spark: SparkSession, name: str, value: int, is_needed: Callable[[], bool]
) -> Iterator[None]:
    """Temporarily override a session setting if `is_needed()` is true.

    Contexts may overlap across threads; the last one to exit restores the original value.
    """
    setting_key = spark, name
    with _lock:
        if is_needed():
            _original_settings[setting_key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _override_ref_counts[setting_key] += 1
    try:
        yield
    finally:
        with _lock:
            _override_ref_counts[setting_key] -= 1
            if not _override_ref_counts[setting_key]:
                del _override_ref_counts[setting_key]
                _restore_setting(spark, name)


def _restore_setting(spark: SparkSession, name: str) -> None:
    if (spark, name) not in _original_settings:
        return
    if original_value := _original_settings.pop((spark, name)):
        spark.conf.set(name, original_value)
    else:
        spark.conf.unset(name)
