"""Working storage that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from curbside.errors import CurbsideError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Hex IDs dominate the size of a stored trip. zstd halves them, while Spark's default codec does not shrink them.
COMPRESSION = "zstd"

_setup_lock = threading.Lock()


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, initializing it from the session config if unset.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise CurbsideError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="curbside-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared checkpoint directory."""
    base_dir = spark.conf.get(CHECKPOINT_SETTING, None) or ensure_checkpoint_folder(
        spark
    )
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss. Unlike `checkpoint`, it is columnar,
    so downstream reads benefit from column pruning and predicate pushdown.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    writer = df.write.option("compression", compression) if compression else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
