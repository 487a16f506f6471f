"""Spark session setup for the CLI. The library itself works in any session."""

from pyspark.sql import SparkSession

# A larger codegen cache, shared by all sessions, avoids recompiling generated code for every
# micro-batch. Recording the call site of each column expression only slows planning down.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session() -> SparkSession:
    """Return the active session or create one. `spark-submit` sets master, memory and directories."""
    builder = SparkSession.builder.appName("farelake").config(map=SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()
