"""Spark session setup for the CLI, and task size defaults for reading trips in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs run the same steps for each month, so keep generated code cached for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down query construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Bound per-task memory regardless of table size. Spark has no per-read or per-write option for these settings.
TASK_SIZE_DEFAULTS = {
    # A trip takes about 20 bytes on disk and ten times that in a sort. Smaller splits keep tasks
    # from spilling, and a low open cost allows splits as small as 512 KB when cores would otherwise be idle.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    # Each task writes partitions for only a few source files, so concurrent writers can avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Tuning defaults for trip data. Cluster and spark-submit settings take precedence.
TUNING_DEFAULTS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **TASK_SIZE_DEFAULTS,
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Cluster size, shuffle partitions and memory are left to spark-submit."""
    builder = SparkSession.builder.appName("curbside").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_defaults(spark, TUNING_DEFAULTS)
    return spark


def configure_task_sizes(spark: SparkSession) -> None:
    """Apply session-wide defaults that limit how many trips each task sorts, preserving explicit settings."""
    _set_defaults(spark, TASK_SIZE_DEFAULTS)


def _set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
