"""Tests that duplicate string detection is exact even though only hashes are shuffled in bulk."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from curbside.execution import create_local_dataframe
from curbside.operators.audits import mart_coverage
from curbside.operators.checks import find_duplicate_values
from curbside.sources.scratch import materialize
from tests.compare import assert_same_rows


def test_source_is_not_rescanned_when_hashes_are_unique(spark):
    duplicates_df = find_duplicate_values(
        materialize(spark.range(100).selectExpr("md5(string(id)) AS id"), "ids"), "id"
    )
    assert duplicates_df.collect() == []
    assert duplicates_df.inputFiles() == []


def test_hash_collisions_are_not_reported_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: length("id"))
    df = create_local_dataframe(
        spark,
        [(value,) for value in ["a", "b", "b", "", "", "", "cc", None, None]],
        "id string",
    )
    assert_same_rows(find_duplicate_values(df, "id"), [("b", 2), ("", 3)])


def test_coverage_counts_unique_ids_without_distinct_aggregation(spark, capsys):
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    trips = [("yellow", march, trip_id) for trip_id in ["a", "a", "a", "b", None]] + [
        ("yellow", april, "a")
    ]
    fact_df = create_local_dataframe(
        spark, trips, "taxi_type string, pickup_date date, trip_id string"
    )
    mart_df = fact_df.withColumn("trip_count", lit(1))
    coverage_df = mart_coverage(
        fact_df.withColumn("total_amount", lit(2).cast("decimal(10,2)")),
        mart_df,
        mart_df,
    )
    coverage_df.explain()
    assert "count(distinct" not in capsys.readouterr().out
    assert sorted(coverage_df.collect()) == [
        ("yellow", march, 5, 2, 10, 5, 5),
        ("yellow", april, 1, 1, 2, 1, 1),
    ]
