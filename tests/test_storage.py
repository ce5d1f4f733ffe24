"""Tests for table storage, scratch space and Spark action helpers."""

from contextlib import nullcontext
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from curbside.errors import CurbsideError, MissingMonthError, SizeLimitError
from curbside.execution import collect_bounded, run_concurrently, with_retries
from curbside.functions.calendar import month_range
from curbside.plans.progress import Progress, ProgressLog
from curbside.sources.filesystem import Location
from curbside.sources.scratch import ensure_checkpoint_folder, materialize
from curbside.sources.table import Table, publish
from tests.compare import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with six rows across three partitions."""
    numbers = Table(
        Location(spark, str(tmp_path)), "numbers", "value bigint, part bigint", ["part"]
    )
    numbers.overwrite(spark.range(6).selectExpr("id AS value", "id % 3 AS part"))
    return numbers


def test_replace_where_clears_only_matching_partitions(spark, table):
    table.replace_where(
        spark.sql("SELECT 9L AS value, 0L AS part"),
        lambda partition: partition["part"] != "2",
    )
    assert_same_rows(spark.read.parquet(table.location.uri), [(9, 0), (2, 2), (5, 2)])


@pytest.mark.parametrize(
    "write",
    [
        lambda table, df: table.replace_where(df, lambda _: True),
        lambda table, df: table.add_partition(7, df),
        lambda table, df: table.migrate(df, table.folder / "backup"),
    ],
)
def test_failed_write_leaves_table_unchanged(spark, table, write):
    original_rows = table.read().collect()
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS value", "0L AS part"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        write(table, failing_df)
    assert_same_rows(table.read(), original_rows)
    assert not [
        name
        for name in table.folder.list_names() + table.location.list_names()
        if "draft" in name
    ]


def test_add_partition_rejects_existing_partition(spark, table):
    with pytest.raises(FileExistsError):
        table.add_partition(1, spark.sql("SELECT 9L AS value"))
    assert table.read().count() == 6


def test_publish_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    publish(spark.range(5), str(tmp_path), "extract")
    assert publish(spark.range(2), str(tmp_path), "extract").count() == 2
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(CurbsideError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_progress_is_persisted_only_on_successful_update(spark, tmp_path):
    folder = Location(spark, str(tmp_path / "progress"))
    with ProgressLog(folder).update() as progress:
        progress.files_awaiting_fact.add(-(2**63))
        progress.skipped_trips[5] = 2
    with pytest.raises(KeyboardInterrupt), ProgressLog(folder).update() as progress:
        progress.files_awaiting_fact.clear()
        raise KeyboardInterrupt
    assert ProgressLog(folder).read() == Progress(
        files_awaiting_fact={-(2**63)}, skipped_trips={5: 2}
    )


@pytest.mark.parametrize(
    ("error", "failures", "calls"),
    [(OSError, 2, 3), (OSError, 9, 3), (MissingMonthError, 9, 1)],
)
def test_step_is_retried_twice_except_on_input_errors(error, failures, calls):
    attempts = []

    def flaky_step():
        attempts.append(len(attempts))
        if len(attempts) <= failures:
            raise error

    with pytest.raises(error) if failures >= calls else nullcontext():
        with_retries(flaky_step, pause_seconds=0)
    assert len(attempts) == calls


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "rows", limit=3)) == 3
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(4), "rows", limit=3)


def test_month_range_crosses_years():
    assert month_range("2024-11", "2025-02") == [
        "2024-11",
        "2024-12",
        "2025-01",
        "2025-02",
    ]
    assert month_range("2025-02", "2025-01") == []
