"""Tests for the shuffles and storage size of fact table writes."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from curbside.fleets import YELLOW
from curbside.plans.corrections import (
    apply_reissues,
    merge_files,
    get_replaced_file_keys,
)
from curbside.plans.fact_table import (
    append_fact,
    rebuild_fact,
    sync_schema,
    prepare_fact_rows,
)
from curbside.plans.loading import load_raw
from curbside.sources.dataset import Dataset
from curbside.sources.landing import TableLanding
from curbside.streaming.fact import FactUpsert
from tests.builders import add_trips, make_reissue, make_trip, write_dataset


@pytest.fixture
def dataset(spark, tmp_path):
    """Build a dataset with two trips in one file, one duplicated, and a reissue that corrects the other's tip."""
    first = make_trip("2025-03-05 08:00")
    second = make_trip("2025-03-06 08:00")
    trips = [
        first,
        first,
        second,
        first | {"reissue_id": 1},
        second | {"reissue_id": 1, "tip_amount": 9.0},
    ]
    return Dataset(
        spark,
        write_dataset(tmp_path, trips, reissues=[make_reissue(1, YELLOW, "2025-03")]),
    )


@pytest.fixture
def fact_shuffles(monkeypatch):
    """Record the shuffle partitioning types in the physical plan of each write of fact rows."""
    original_write = DataFrameWriter.parquet
    shuffles = []

    def record_and_write(writer, *args, **kwargs):
        if {"trip_id", "fare_amount"} <= set(writer._df.columns):
            shuffles.append(
                re.findall(
                    r"Exchange (\w+)",
                    writer._df._jdf.queryExecution().executedPlan().toString(),
                )
            )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffles


def test_rebuild_shuffles_once_and_merge_writes_without_shuffle(
    warehouse, dataset, fact_shuffles
):
    load_raw(warehouse, TableLanding(dataset))
    rebuild_fact(warehouse, warehouse.raw_rows())
    changes_df = merge_files(
        warehouse, get_replaced_file_keys(apply_reissues(warehouse, dataset))
    )
    assert [
        (change.action, change.new_tip_amount) for change in changes_df.collect()
    ] == [("update", 9)]
    assert warehouse.fact.read().count() == 2
    assert fact_shuffles == [["rangepartitioning"], []]


def test_trip_ids_are_compressed_on_disk(spark, warehouse, tmp_path):
    trips = [make_trip(vendorid=vendor_id) for vendor_id in range(2_000)]
    rebuild_fact(warehouse, Dataset(spark, write_dataset(tmp_path, trips)).raw())
    id_chunks = [
        pq.read_metadata(file).row_group(0).column(0)
        for file in tmp_path.glob("warehouse/fact_trips/**/*.parquet")
    ]
    assert sum(chunk.num_values for chunk in id_chunks) == len(trips)
    assert sum(chunk.total_compressed_size for chunk in id_chunks) < 24 * len(trips)


def test_incremental_load_shuffles_once(warehouse, dataset, fact_shuffles):
    append_fact(warehouse, dataset.raw().filter("pickup_datetime < '2025-03-06'"))
    append_fact(warehouse, dataset.raw())
    assert sorted(row.load_run for row in warehouse.fact.read().collect()) == [1, 2]
    assert fact_shuffles == [["rangepartitioning"]] * 2


def test_schema_change_rewrites_fact_without_shuffle(warehouse, dataset, fact_shuffles):
    old_schema_df = prepare_fact_rows(warehouse, dataset.raw()).selectExpr(
        "*", "1 AS load_run"
    )
    replace(warehouse.fact, schema=old_schema_df.schema.toNullable().toDDL()).overwrite(
        old_schema_df
    )
    assert sync_schema(warehouse).removed == ("source_file",)
    assert warehouse.fact.read().count() == 2
    assert fact_shuffles == [["rangepartitioning"], []]


def test_streaming_upsert_shuffles_new_partitions_once(
    dataset, tmp_path, fact_shuffles
):
    job = FactUpsert(dataset, str(tmp_path / "output")).run()
    assert job.fact.read().count() == 2
    assert [
        partitioning
        for write_shuffles in fact_shuffles
        for partitioning in write_shuffles
    ] == ["rangepartitioning"]


def test_micro_batch_upserts_into_existing_and_new_partitions(dataset, tmp_path):
    job = FactUpsert(dataset, str(tmp_path / "output")).run()
    duplicates = [
        make_trip("2025-03-05 08:00", tip_amount=1.0),
        make_trip("2025-03-06 08:00", tip_amount=9.0),
    ]
    add_trips(
        tmp_path,
        [*duplicates, make_trip("2025-03-06 09:00"), make_trip("2025-03-07 08:00")],
    )
    actual = sorted(
        (row.pickup_day.day, row.pickup_hour, row.tip_amount)
        for row in job.run().fact.read().collect()
    )
    assert actual == [(5, 8, 2), (6, 8, 9), (6, 9, 2), (7, 8, 2)]
