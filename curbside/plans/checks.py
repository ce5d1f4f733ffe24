"""The warehouse's data quality checks and the job that runs them."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from curbside.errors import DataCheckError
from curbside.execution import create_local_dataframe
from curbside.fleets import FLEET_NAMES
from curbside.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    count_failures,
)
from curbside.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

ZONE_LOOKUP_CHECKS = (
    Unique("zone_lookup", "locationid"),
    NotNull("zone_lookup", "locationid"),
)

WAREHOUSE_CHECKS = (
    *ZONE_LOOKUP_CHECKS,
    AcceptedValues("stg_yellow_trips", "taxi_type", ("yellow",)),
    NotNull("stg_yellow_trips", "pickup_datetime"),
    NotNull("stg_yellow_trips", "pu_location_id"),
    AcceptedValues("stg_green_trips", "taxi_type", ("green",)),
    NotNull("stg_green_trips", "pickup_datetime"),
    NotNull("stg_green_trips", "pu_location_id"),
    NotNull("flagged_trips", "is_valid_trip"),
    Unique("dim_zone", "location_id"),
    NotNull("dim_zone", "location_id"),
    Unique("dim_date", "date_day"),
    NotNull("dim_date", "date_day"),
    Unique("fact_trips", "trip_id"),
    NotNull("fact_trips", "trip_id"),
    AcceptedValues("fact_trips", "taxi_type", FLEET_NAMES),
    Relationship(
        "fact_trips", "pu_location_id", parent="dim_zone", parent_column="location_id"
    ),
    NotNull("rejected_trips", "rejection_reasons"),
)


@dataclass(frozen=True)
class CheckReport:
    """The results of a set of checks. The caller decides whether a failure is fatal."""

    results: Sequence[Row]

    @property
    def failed(self) -> list[Row]:
        return [result for result in self.results if not result.passed]

    @property
    def failures(self) -> int:
        return sum(result.failures for result in self.results)

    @property
    def passed(self) -> bool:
        return not self.failed

    def raise_for_failures(self) -> None:
        if self.failed:
            raise DataCheckError("; ".join(map(_format_check_result, self.failed)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "relation_name string, column_name string, check_name string, failures bigint, passed boolean"
        return create_local_dataframe(spark, self.results, schema)


def run_checks(
    checks: Sequence[Check], relations: Mapping[str, DataFrame]
) -> CheckReport:
    """Run all checks in one query and log those that fail. No data is changed."""
    report = CheckReport(sorted(count_failures(checks, relations).collect()))
    for result in report.failed:
        log.warning("Check failed: %s", _format_check_result(result))
    return report


def check_warehouse(warehouse: Warehouse, zone_lookup_df: DataFrame) -> CheckReport:
    """Run `WAREHOUSE_CHECKS` against a stored warehouse and the zone lookup it was loaded from."""
    return run_checks(
        WAREHOUSE_CHECKS, warehouse.relations() | {"zone_lookup": zone_lookup_df}
    )


def _format_check_result(result: Row) -> str:
    return f"{result.check_name} on {result.relation_name}.{result.column_name} ({result.failures:,} failures)"
