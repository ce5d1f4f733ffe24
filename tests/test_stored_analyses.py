"""Tests that results from a persisted warehouse match queries over the source data."""

import pytest

from curbside.operators.scopes import sample_trips
from curbside.plans.loading import load_raw
from curbside.plans.publishing import build_warehouse
from curbside.plans.reporting import write_annual_report
from curbside.plans.warehouse import scratch_warehouse
from curbside.queries.index import all_queries
from curbside.queries.statements import statement, list_statement_names
from curbside.sources.dataset import Dataset
from curbside.sources.landing import TableLanding
from tests.builders import make_trip, write_dataset
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def stored(spark, odd_dir, tmp_path_factory):
    """Build a warehouse from the edge-case dataset, which must fully overwrite a previous build."""
    warehouse = scratch_warehouse(spark)
    stale_trips = [
        make_trip("2024-06-01 10:00"),
        make_trip("2024-06-01 11:00", fare_amount=0.0),
    ]
    for folder in (
        write_dataset(tmp_path_factory.mktemp("earlier"), stale_trips),
        odd_dir,
    ):
        dataset = Dataset(spark, folder)
        build_warehouse(warehouse, dataset.raw(), dataset.zone_lookup())
    load_raw(warehouse, TableLanding(dataset))
    return warehouse


def test_published_tables_match_reference_sql(stored, odd_dir):
    tables_with_sql = [
        table
        for table in stored.published_tables
        if table.name in list_statement_names()
    ]
    assert len(tables_with_sql) == 6
    for table in tables_with_sql:
        assert_matches_sql(table.content(), statement(table.name), odd_dir)


def test_report_tables_match_reference_sql(spark, stored, odd_dir, tmp_path):
    write_annual_report(stored, 2025, str(tmp_path))
    table_paths = list(tmp_path.iterdir())
    assert len(table_paths) == 14
    for table_path in table_paths:
        assert_matches_sql(
            spark.read.parquet(str(table_path)), statement(table_path.name), odd_dir
        )


def test_stored_fact_sample_matches_source_query(spark, stored, odd_dir):
    expected_df = all_queries()["sample_trips"](spark, odd_dir)
    assert_same_rows(
        sample_trips(stored.fact.read()).select(*expected_df.columns), expected_df
    )
