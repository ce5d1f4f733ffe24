"""Tests that each query with a SQL equivalent matches that statement's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbside.queries.index import all_queries
from curbside.queries.statements import statement, list_statement_names
from tests.compare import assert_matches_sql

QUERIES = all_queries()
SQL_QUERY_NAMES = [name for name in QUERIES if name in list_statement_names()]
STREAMING_QUERY_NAMES = [name for name in SQL_QUERY_NAMES if name.startswith("stream_")]


def compare(spark, folder, name):
    assert_matches_sql(QUERIES[name](spark, folder), statement(name), folder)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since queries on small inputs spend most of their time waiting."""
    folder = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare, spark, folder, name)
            for name in sorted(selected_names)
        }


@pytest.mark.parametrize(
    "name", [name for name in SQL_QUERY_NAMES if name not in STREAMING_QUERY_NAMES]
)
def test_batch_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_streaming_query_matches_sql(spark, data_dir, name):
    compare(spark, data_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "annual_market_report",
        "monthly_refresh",
        "fare_anomaly_zscore",
        "encode_features",
        "stream_hourly_demand",
    ],
)
def test_query_matches_sql_on_empty_input(spark, empty_dir, name):
    compare(spark, empty_dir, name)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("zone_revenue_mom_growth", lambda row: (row.month, row.growth_rank_in_month)),
        (
            "tipping_patterns_by_hour_dow",
            lambda row: (row.taxi_type, row.tip_rank_within_taxi_type),
        ),
        ("fare_anomaly_zscore", lambda row: -row.fare_per_mile_zscore),
    ],
)
def test_ranked_reports_are_sorted(spark, odd_dir, name, order):
    rows = QUERIES[name](spark, odd_dir).collect()
    assert len(rows) > 1
    assert rows == sorted(rows, key=order)
