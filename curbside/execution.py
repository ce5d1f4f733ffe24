"""Helpers for running Spark actions concurrently, with retries, and with result size limits."""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside.errors import CurbsideError, SizeLimitError

log = logging.getLogger(__name__)

T = TypeVar("T")

MAX_COLLECTED_ROWS = 1_000_000


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Returns the results in input order. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def with_retries(
    step: Callable[[], T], max_retries: int = 2, pause_seconds: float = 1.0
) -> T:
    """Run an idempotent step, retrying with linear backoff on any exception except `CurbsideError`."""
    for attempt in range(1, max_retries + 1):
        try:
            return step()
        except CurbsideError:
            raise
        except Exception:
            log.warning(
                "Step failed; retry %d of %d follows",
                attempt,
                max_retries,
                exc_info=True,
            )
            time.sleep(pause_seconds * attempt)
    return step()


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect metadata or model parameters to the driver, raising `SizeLimitError` above `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(f"More than {limit:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
