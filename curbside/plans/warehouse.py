"""Warehouse table definitions, schemas and partition layout.

Tables are partitioned by their unit of update. Data derived from a single source file is partitioned by
`file_key`, so a reload rewrites only that file's partitions. The fact table is also partitioned by load run,
so each run is published atomically, and, like the marts, by pickup month for partition pruning in reports.
"""

from collections.abc import Collection
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from curbside.errors import MissingTableError
from curbside.execution import union_all
from curbside.fleets import FLEETS
from curbside.functions.numeric import MONEY_TOTAL
from curbside.operators.fact import FACT_SCHEMA
from curbside.operators.quality import DEFAULT_RULES, QualityRules, build_staging_views
from curbside.operators.scopes import REPORTING_YEAR, Period
from curbside.operators.staging import RAW_SCHEMA
from curbside.plans.progress import ProgressLog
from curbside.session import configure_task_sizes
from curbside.sources.filesystem import Location
from curbside.sources.scratch import new_scratch_path
from curbside.sources.table import Table

RAW_TABLE_SCHEMA = f"{RAW_SCHEMA}, loaded_at timestamp, file_key bigint"

REJECTED_SCHEMA = """
    taxi_type string, source_file string, pickup_datetime timestamp_ntz, pu_location_id bigint,
    do_location_id bigint, fare_amount decimal(10,2), trip_distance decimal(10,2),
    trip_duration_minutes double, passenger_count int, rejection_reasons array<string>, file_key bigint"""

_FACT_TABLE_SCHEMA = f"{FACT_SCHEMA}, load_run int, pickup_month date, file_key bigint"

_QUALITY_COUNTS_SCHEMA = """
    taxi_type string, month date, total_trips bigint, clean_trips bigint, invalid_fare bigint,
    invalid_distance bigint, invalid_passenger_count bigint, invalid_duration bigint, unknown_zone bigint,
    invalid_pickup_year bigint, file_key bigint"""

_ZONE_SCHEMA = "location_id bigint, borough string, zone string, service_zone string"

_DATE_SCHEMA = """
    date_day date, year int, month int, month_name string, day_of_month int, day_of_week int,
    is_weekend boolean, week_of_year int"""

_DAILY_SCHEMA = """
    pickup_date date, taxi_type string, location_id bigint, borough string, zone string, trip_count bigint,
    total_revenue decimal(20,2), avg_fare double, avg_tip_pct double, avg_trip_distance double,
    avg_trip_duration_minutes double, cbd_trip_count bigint, pickup_month date"""

_HOURLY_SCHEMA = """
    pickup_date date, pickup_hour int, taxi_type string, location_id bigint, borough string,
    trip_count bigint, avg_fare double, avg_tip_pct double, pickup_month date"""

_DQ_SUMMARY_SCHEMA = """
    taxi_type string, month date, total_trips bigint, clean_trips bigint, rejected_trips bigint,
    rejection_rate_pct double"""

_DQ_REASONS_SCHEMA = "taxi_type string, rejection_reason string, trip_count bigint"

# Per-row trip count and revenue expressions used in control totals, for the tables that have those measures.
_TRIPS_PER_ROW = {
    "fact_trips": "1",
    "rejected_trips": "1",
    "agg_daily_zone": "trip_count",
    "agg_hourly_demand": "trip_count",
    "dq_summary": "total_trips",
    "dq_rejection_reasons": "trip_count",
}
_REVENUE_PER_ROW = {"fact_trips": "total_amount", "agg_daily_zone": "total_revenue"}


class Warehouse:
    """The tables under a root directory, with the quality rules and calendar used to build them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: QualityRules = DEFAULT_RULES,
        calendar: Period = REPORTING_YEAR,
    ) -> None:
        configure_task_sizes(spark)
        self.spark = spark
        self.rules = rules
        self.calendar = calendar
        root_dir = Location(spark, root)
        self.progress = ProgressLog(root_dir / "progress")
        self.raw = {
            fleet: Table(
                root_dir / "raw", f"{fleet.name}_trips", RAW_TABLE_SCHEMA, ["file_key"]
            )
            for fleet in FLEETS
        }
        self.fact = Table(
            root_dir,
            "fact_trips",
            _FACT_TABLE_SCHEMA,
            ["load_run", "pickup_month", "file_key"],
        )
        self.rejected = Table(root_dir, "rejected_trips", REJECTED_SCHEMA, ["file_key"])
        self.quality_counts = Table(
            root_dir, "quality_counts", _QUALITY_COUNTS_SCHEMA, ["file_key"]
        )
        self.zones = Table(root_dir, "dim_zone", _ZONE_SCHEMA)
        self.dates = Table(root_dir, "dim_date", _DATE_SCHEMA)
        self.daily = Table(
            root_dir, "agg_daily_zone", _DAILY_SCHEMA, ["pickup_month"], rebalance=True
        )
        self.hourly = Table(
            root_dir,
            "agg_hourly_demand",
            _HOURLY_SCHEMA,
            ["pickup_month"],
            rebalance=True,
        )
        self.dq_summary = Table(root_dir, "dq_summary", _DQ_SUMMARY_SCHEMA)
        self.dq_reasons = Table(root_dir, "dq_rejection_reasons", _DQ_REASONS_SCHEMA)
        self.published_tables = (
            self.fact,
            self.rejected,
            self.zones,
            self.dates,
            self.daily,
            self.hourly,
            self.dq_summary,
            self.dq_reasons,
        )

    def raw_rows(self, file_keys: Collection[int] | None = None) -> DataFrame:
        """Read and union both fleets' raw tables, optionally filtered to `file_keys`."""
        return union_all(read_files(table, file_keys) for table in self.raw.values())

    def absent_tables(self) -> list[str]:
        """Return the names of published tables missing from storage. Write jobs treat them as empty."""
        return [
            table.name for table in self.published_tables if not table.location.exists()
        ]

    def require_published(self) -> Self:
        """Raise `MissingTableError` if a published table is missing, so readers do not mistake it for empty."""
        if missing_tables := self.absent_tables():
            raise MissingTableError(
                f"{self.fact.folder.uri} has no {', '.join(missing_tables)}"
            )
        return self

    def relations(self) -> dict[str, DataFrame]:
        """Return the published tables, which must exist, and the staging views over raw data, keyed by name."""
        self.require_published()
        tables = {table.name: table.read() for table in self.published_tables}
        return tables | build_staging_views(self.raw_rows(), self.rules)

    def register_views(self) -> None:
        """Register each relation as a temp view for `spark.sql`. Call again after a job modifies the tables."""
        for name, df in self.relations().items():
            df.createOrReplaceTempView(name)

    def control_totals(self) -> DataFrame:
        """Return each published table's row count and, where applicable, its trip and revenue totals."""
        return union_all(
            table.read().selectExpr(
                f"'{table.name}' AS table_name",
                "count(*) AS row_count",
                f"cast({_sum_sql(_TRIPS_PER_ROW.get(table.name))} AS bigint) AS trips",
                f"cast({_sum_sql(_REVENUE_PER_ROW.get(table.name))} AS {MONEY_TOTAL}) AS revenue",
            )
            for table in self.published_tables
        )


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse at a new path under the shared checkpoint directory, for one-off runs."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def read_files(table: Table, file_keys: Collection[int] | None) -> DataFrame:
    """Read the given `file_key` partitions, or the whole table if `file_keys` is None."""
    if file_keys is None:
        return table.read()
    return table.read_partitions(
        part for part in table.partitions() if int(part["file_key"]) in file_keys
    )


def replace_files(
    table: Table, rows: DataFrame, file_keys: Collection[int] | None
) -> None:
    """Overwrite only the given `file_key` partitions with `rows`, or the whole table if `file_keys` is None."""
    if file_keys is None:
        table.overwrite(rows)
    else:
        table.replace_where(
            rows, lambda partition: int(partition["file_key"]) in file_keys
        )


def _sum_sql(column: str | None) -> str:
    return f"coalesce(sum({column}), 0)" if column else "NULL"
