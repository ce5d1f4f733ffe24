"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from curbside.operators.scopes import filter_trips
from curbside.plans.fact_table import rebuild_fact
from curbside.queries.index import all_queries
from curbside.queries.statements import statement
from curbside.sources.dataset import Dataset
from tests.compare import assert_matches_sql

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query: str | DataFrame) -> str:
        (
            QUERIES[query](spark, sample_dir) if isinstance(query, str) else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan: str) -> list[str]:
    """Return the plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


def extract_plan_field(plan: str, label: str) -> str:
    return " ".join(re.findall(rf"^{label}: (.*)", plan, flags=re.MULTILINE))


@pytest.mark.parametrize("name", ["staged_trips", "flagged_trips", "check_not_null"])
def test_narrow_transformations_do_not_shuffle(plan_of, name):
    assert "Exchange" not in nodes(plan_of(name))


def test_deduplication_partially_aggregates_before_single_shuffle(plan_of):
    operators = nodes(plan_of("trip_features"))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("market_share", "tip_amount"),
        ("tip_cube", "mta_tax"),
        ("agg_daily_zone", "ratecodeid"),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, unread):
    read_schema = extract_plan_field(plan_of(name), "ReadSchema")
    assert "fare_amount" in read_schema
    assert unread not in read_schema


def test_preview_limits_each_scan_and_profile_prunes_columns(plan_of):
    plan = plan_of("preview_source_files")
    assert (
        nodes(plan).count("LocalLimit")
        == extract_plan_field(plan, "ReadSchema").count("fare_amount")
        > 0
    )
    assert "EqualTo(source_file,yellow_tripdata_2025-03.parquet)" in extract_plan_field(
        plan, "PushedFilters"
    )
    assert "fare_amount" not in extract_plan_field(
        plan_of("profile_source_files"), "ReadSchema"
    )


def test_date_filter_is_pushed_down_and_fleet_filter_prunes_other_table(plan_of):
    plan = plan_of("filter_trips")
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-01-01" in extract_plan_field(
        plan, "PushedFilters"
    )
    assert "green_trips" not in plan


def test_reports_prune_fact_partitions_by_month(spark, warehouse, odd_dir, plan_of):
    rebuild_fact(warehouse, Dataset(spark, odd_dir).raw())
    assert "pickup_month" in extract_plan_field(
        plan_of(filter_trips(warehouse.fact.read())), "PartitionFilters"
    )


@pytest.mark.parametrize(
    "name", ["fare_anomaly_zscore", "fare_outliers_iterated", "sample_trips"]
)
def test_selective_queries_filter_before_shuffle(plan_of, name):
    operators = nodes(plan_of(name))
    assert not {"Filter", "Window"} & set(operators[operators.index("Exchange") :])


@pytest.mark.parametrize(
    "name",
    ["late_trip_audit", "reversed_fare_audit", "zone_recursive_forecast"],
)
def test_plans_avoid_cartesian_joins_nested_loops_and_python_udfs(plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", " ".join(nodes(plan_of(name)))
    )


@pytest.mark.parametrize(
    "name", ["trip_features", "agg_daily_zone", "check_relationships"]
)
def test_zone_lookup_above_broadcast_threshold_uses_shuffle_join(
    spark, odd_dir, plan_of, name
):
    assert "BroadcastExchange" in nodes(plan_of(name))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        assert "BroadcastExchange" not in nodes(plan_of(name))
        assert_matches_sql(QUERIES[name](spark, odd_dir), statement(name), odd_dir)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
