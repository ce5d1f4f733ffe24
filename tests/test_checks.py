"""Tests that each data quality check counts its violations and that a failure does not stop the other checks."""

import pytest

from curbside.errors import DataCheckError
from curbside.execution import create_local_dataframe
from curbside.operators.checks import AcceptedValues, NotNull, Relationship, Unique
from curbside.plans.checks import check_warehouse, run_checks
from curbside.plans.publishing import build_warehouse
from curbside.sources.dataset import Dataset
from tests.builders import make_trip, write_dataset

CHECKS = [
    NotNull("child", "id"),
    Unique("child", "id"),
    AcceptedValues("child", "id", (1,)),
    Relationship("child", "id", parent="parent", parent_column="id"),
]


def failures(spark, ids):
    relations = {
        "child": create_local_dataframe(
            spark, [(value,) for value in ids], "id bigint"
        ),
        "parent": create_local_dataframe(spark, [(1,), (1,), (None,)], "id bigint"),
    }
    return {
        result.check_name: result.failures
        for result in run_checks(CHECKS, relations).results
    }


def test_violation_counts_per_check_type(spark):
    actual = failures(spark, [None] * 4 + [1, 1, 2, 2, 2, 3, 4])
    assert actual == {
        "not_null": 4,
        "unique": 2,
        "accepted_values": 3,
        "relationships": 5,
    }


@pytest.mark.parametrize("ids", [[], [1]])
def test_passing_checks_report_zero_failures(spark, ids):
    assert failures(spark, ids) == {check.name: 0 for check in CHECKS}


def test_corrupt_fact_table_fails_checks_and_reports_all_results(
    spark, warehouse, tmp_path
):
    dataset = Dataset(spark, write_dataset(tmp_path, [make_trip()]))
    build_warehouse(warehouse, dataset.raw(), dataset.zone_lookup())
    warehouse.fact.add_partition(
        2,
        warehouse.fact.read()
        .replace("yellow", "blue")
        .replace(1, 77, "pu_location_id"),
    )

    report = check_warehouse(warehouse, dataset.zone_lookup())
    assert len(report.results) == 18
    assert {result.check_name for result in report.failed} == {
        "unique",
        "accepted_values",
        "relationships",
    }
    with pytest.raises(DataCheckError, match="unique on fact_trips.trip_id"):
        report.raise_for_failures()
