"""Tests that merging reissued files matches a full rebuild from the corrected data."""

import pyarrow.parquet as pq
import pytest

from curbside.fleets import FLEET_NAMES, YELLOW
from curbside.operators.fact import FACT_COLUMNS, fact_trips
from curbside.operators.quality import filter_valid_trips
from curbside.plans.corrections import apply_reissues, apply_corrections
from curbside.plans.loading import load_raw
from curbside.plans.publishing import build_warehouse, refresh_marts
from curbside.plans.warehouse import Warehouse
from curbside.queries import warehouse as queries
from curbside.queries.statements import statement
from curbside.sources.dataset import Dataset
from curbside.sources.landing import TableLanding
from curbside.sources.table import Table
from tests.builders import make_reissue, make_trip, write_dataset
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    assert_same_tables,
    connect,
    sql_records,
    collect_table_rows,
)


def write_corrected_dataset(data_dir, output_dir):
    """Write the input tables with each file replaced by its latest accepted version."""
    with connect(data_dir) as connection:
        connection.sql(statement("file_editions")).filter(
            "reissue_id IS NOT NULL"
        ).create_view("accepted")
        pq.write_table(
            connection.sql("FROM zone_lookup").to_arrow_table(),
            output_dir / "zone_lookup.parquet",
        )
        for fleet in FLEET_NAMES:
            rows = connection.sql(f"""
                WITH editions AS (SELECT source_file, reissue_id FROM accepted WHERE taxi_type = '{fleet}')
                SELECT * FROM {fleet}_trips ANTI JOIN editions USING (source_file)
                UNION ALL BY NAME
                SELECT * EXCLUDE (reissue_id) FROM {fleet}_reissues JOIN editions USING (reissue_id)
            """)
            pq.write_table(rows.to_arrow_table(), output_dir / f"{fleet}_trips.parquet")
    return str(output_dir)


def load_and_build(warehouse, dataset):
    load_raw(warehouse, TableLanding(dataset))
    build_warehouse(warehouse, warehouse.raw_rows(), dataset.zone_lookup())


def test_reported_changes_match_fact_table_diff(spark, data_dir, tmp_path):
    before, after = (
        {row["trip_id"]: row for row in sql_records(input_dir, "fact_trips")}
        for input_dir in (data_dir, write_corrected_dataset(data_dir, tmp_path))
    )
    expected = []
    for trip_id, row in (before | after).items():
        old, new = before.get(trip_id, {}), after.get(trip_id, {})
        if old != new:
            action = "update" if old and new else "delete" if old else "insert"
            amounts = [
                version.get(name)
                for name in ("tip_amount", "total_amount")
                for version in (old, new)
            ]
            expected.append(
                (trip_id, action, row["taxi_type"], row["pickup_date"], *amounts)
            )
    assert {change[1] for change in expected} == {"insert", "update", "delete"}
    assert_same_rows(queries.upsert_fact_corrections(spark, data_dir), expected)


def test_refreshed_mart_matches_rebuild_from_corrected_data(spark, data_dir, tmp_path):
    refreshed_df = queries.refresh_marts_after_reload(spark, data_dir)
    assert_matches_sql(
        refreshed_df,
        statement("agg_daily_zone"),
        write_corrected_dataset(data_dir, tmp_path),
    )


@pytest.mark.parametrize(
    "query", [queries.upsert_fact_corrections, queries.refresh_marts_after_reload]
)
def test_corrected_fact_is_consistent_with_raw_tables(
    spark, warehouse, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(queries, "scratch_warehouse", lambda _: warehouse)
    query(spark, odd_dir)
    assert_same_rows(
        warehouse.fact.content(),
        fact_trips(filter_valid_trips(warehouse.raw_rows())).select(*FACT_COLUMNS),
    )


def test_interrupted_merge_is_resumable_and_idempotent(
    spark, warehouse, odd_dir, tmp_path, monkeypatch
):
    dataset = Dataset(spark, odd_dir)
    corrected_dataset = Dataset(spark, write_corrected_dataset(odd_dir, tmp_path))
    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "rebuilt"))
    build_warehouse(
        rebuilt_warehouse, corrected_dataset.raw(), corrected_dataset.zone_lookup()
    )
    load_and_build(warehouse, dataset)
    apply_reissues(warehouse, dataset)

    def fail_after_partial_write(table, df, _):
        table.overwrite_partitions(
            df.filter("pickup_month <= '2025-02-01' OR load_run > 1")
        )
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace_where", fail_after_partial_write)
        apply_corrections(warehouse)
    apply_corrections(warehouse)
    assert_same_tables(warehouse, collect_table_rows(rebuilt_warehouse))

    files_before = warehouse.fact.read().inputFiles()
    apply_reissues(warehouse, dataset)
    assert apply_corrections(warehouse).count() == 0
    assert sorted(warehouse.fact.read().inputFiles()) == sorted(files_before)


def test_mart_partition_lost_during_swap_is_fully_recomputed(
    spark, warehouse, tmp_path
):
    load_and_build(
        warehouse,
        Dataset(
            spark,
            write_dataset(tmp_path, [make_trip("2025-03-05"), make_trip("2025-03-06")]),
        ),
    )
    with warehouse.progress.update() as progress:
        progress.stale_dates.add("2025-03-06")
    warehouse.daily.overwrite(warehouse.daily.read_partitions([]))
    refresh_marts(warehouse)
    assert warehouse.daily.read().count() == warehouse.hourly.read().count() == 2


def test_only_partitions_with_changed_trips_are_rewritten(spark, warehouse, tmp_path):
    unchanged_trips = [
        make_trip("2025-01-05 08:00", file_month="2025-03"),
        make_trip("2025-03-05 08:00"),
    ]
    deleted_trips = [
        make_trip("2025-02-05 08:00", file_month="2025-03"),
        make_trip("2025-03-06 08:00"),
    ]
    trips = [
        *unchanged_trips,
        *deleted_trips,
        make_trip("2025-04-05 08:00"),
        *(row | {"reissue_id": 1} for row in unchanged_trips),
    ]
    dataset = Dataset(
        spark,
        write_dataset(tmp_path, trips, reissues=[make_reissue(1, YELLOW, "2025-03")]),
    )
    load_and_build(warehouse, dataset)
    files_before = set(warehouse.daily.read().inputFiles())

    apply_reissues(warehouse, dataset)
    apply_corrections(warehouse)
    daily_df = warehouse.daily.read()
    assert sorted(str(row.pickup_date) for row in daily_df.collect()) == [
        "2025-01-05",
        "2025-03-05",
        "2025-04-05",
    ]
    assert {
        file for file in files_before if "2025-01" in file or "2025-04" in file
    } == files_before & set(daily_df.inputFiles())
