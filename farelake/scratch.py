"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.paths import LakePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode may fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    scratch_root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not scratch_root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_root = tempfile.mkdtemp(prefix="farelake-")
    if not checkpoint_dir:
        context.setCheckpointDir(scratch_root)
    return scratch_root


def new_scratch_path(spark: SparkSession, prefix: str) -> LakePath:
    """Return a unique path in the shared scratch directory."""
    return LakePath(spark, _get_scratch_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, path: str | None, prefix: str) -> LakePath:
    """Return `path` if given, otherwise a new path in the shared scratch directory."""
    return LakePath(spark, path) if path else new_scratch_path(spark, prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. Cheaper than `materialize` inside loops."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` as a Parquet table and read it back. If given, `path` must not already exist.

    Unlike a checkpoint, a table has size statistics. Spark broadcasts it in a join while it is
    under `spark.sql.autoBroadcastJoinThreshold` and shuffles beyond that, so no hint is needed.
    """
    output_path = resolve_output_path(df.sparkSession, path, "table")
    df.write.parquet(output_path.uri)
    return df.sparkSession.read.schema(df.schema).parquet(output_path.literal_glob)
