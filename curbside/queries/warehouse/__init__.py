"""Mart queries and jobs that build, incrementally load, backfill and correct a warehouse."""

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.errors import CurbsideError, MissingMonthError
from curbside.execution import create_local_dataframe
from curbside.functions.files import file_month
from curbside.operators import marts
from curbside.operators.audits import mart_coverage
from curbside.plans import corrections, loading, monthly, publishing
from curbside.plans.fact_table import append_fact, rebuild_fact
from curbside.plans.views import TripViews
from curbside.plans.warehouse import Warehouse, scratch_warehouse
from curbside.sources.dataset import Dataset
from curbside.sources.landing import ReissuedLanding, TableLanding
from curbside.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

FIRST_MONTH, LAST_MONTH = "2025-01", "2025-12"

# Maps each table to the output column that reports its trip count after each scheduled month.
_SCHEDULE_COUNT_COLUMNS = {
    "fact_trips": "fact_rows",
    "rejected_trips": "rejected_rows",
    "agg_daily_zone": "daily_mart_trips",
    "agg_hourly_demand": "hourly_mart_trips",
    "dq_summary": "audited_rows",
}


def agg_daily_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue, fares, tips, distance, duration and congestion-fee trips per day, fleet and zone."""
    views = TripViews(spark, data_dir)
    return marts.agg_daily_zone(views.fact, views.zones)


def agg_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, mean fare and mean tip percentage per hour, fleet and pickup zone."""
    views = TripViews(spark, data_dir)
    return marts.agg_hourly_demand(views.fact, views.zones)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight published tables and return their row, trip and revenue control totals."""
    warehouse = scratch_warehouse(spark)
    dataset = Dataset(spark, data_dir)
    publishing.build_warehouse(warehouse, dataset.raw(), dataset.zone_lookup())
    return warehouse.control_totals()


def append_fact_incremental(
    spark: SparkSession, data_dir: str, first_run_through: str = "2025-06"
) -> DataFrame:
    """Incrementally load files through `first_run_through`, then all files, and return fact rows with `load_run`."""
    warehouse = scratch_warehouse(spark)
    raw_df = Dataset(spark, data_dir).raw()
    append_fact(warehouse, raw_df.filter(file_month() <= first_run_through))
    append_fact(warehouse, raw_df)
    return warehouse.fact.read().select(
        "trip_id",
        "taxi_type",
        "pickup_datetime",
        "pu_location_id",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "load_run",
    )


def monthly_refresh(
    spark: SparkSession, data_dir: str, month: str = LAST_MONTH
) -> DataFrame:
    """Load one month into a warehouse built from earlier months and compare table totals before and after."""
    warehouse = scratch_warehouse(spark)
    dataset = Dataset(spark, data_dir)
    landing = TableLanding(dataset)
    zone_lookup_df = dataset.zone_lookup()
    valid_files = loading.select_files(loading.list_files(landing)).accepted
    loading.load_files(
        warehouse, landing, [file for file in valid_files if file.file_month < month]
    )
    publishing.build_warehouse(warehouse, warehouse.raw_rows(), zone_lookup_df)
    row_counts_df = warehouse.control_totals().selectExpr(
        "table_name", "row_count AS rows_before"
    )
    before_df = materialize(row_counts_df, "rows-before-run")

    try:
        monthly.run_month(warehouse, landing, zone_lookup_df, month)
    except MissingMonthError as error:
        log.error("%s", error)
    after_df = warehouse.control_totals().toDF(
        "table_name", "rows_after", "trips_after", "revenue_after"
    )
    return before_df.join(after_df, "table_name")


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the year month by month, from source files to validated marts, and return one audit row per run."""
    return _run_backfill(scratch_warehouse(spark), Dataset(spark, data_dir)).to_frame(
        spark
    )


def resume_backfill_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate two mid-month backfill failures, resume after each, and reconcile the fact table with the marts."""
    root = new_scratch_path(spark, "warehouse")
    dataset = Dataset(spark, data_dir)
    for month, step in [
        ("2025-04", monthly.Step.RAW_LOADED),
        ("2025-09", monthly.Step.FACT_EXTENDED),
    ]:
        with suppress(_SimulatedStop):
            _run_backfill(
                Warehouse(spark, root), dataset, _make_stop_listener(month, step)
            )
    warehouse = Warehouse(spark, root)
    _run_backfill(warehouse, dataset)
    return mart_coverage(
        warehouse.fact.read(), warehouse.daily.read(), warehouse.hourly.read()
    )


def run_landing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the year from the landing area, including reissues, and report table counts after each month.

    A month is rejected if any file is missing a column. Its valid files are deferred to the next month that is built.
    """
    warehouse = scratch_warehouse(spark)
    dataset = Dataset(spark, data_dir)
    month_counts: dict[str, list[int]] = {}

    def record_counts(month: str, step: monthly.Step) -> None:
        if step is monthly.Step.FINISHED:
            totals_df = warehouse.control_totals().filter(
                col("table_name").isin(*_SCHEDULE_COUNT_COLUMNS)
            )
            trips = dict(totals_df.select("table_name", "trips").collect())
            month_counts[month] = [
                warehouse.raw_rows().count(),
                *(trips[table] for table in _SCHEDULE_COUNT_COLUMNS),
            ]

    inputs = (warehouse, ReissuedLanding(dataset), dataset.zone_lookup())
    report = monthly.backfill(
        *inputs, FIRST_MONTH, LAST_MONTH, record_counts, accept_empty_files=True
    )
    try:
        report.raise_for_failures()
    except CurbsideError as error:
        log.error("The schedule ended with failures. %s", error)
    rows = [
        (run.run_month, run.status, *month_counts[run.run_month], run.check_failures)
        for run in report.months
    ]
    counts_ddl = ", ".join(
        f"{name} bigint"
        for name in ("raw_rows", *_SCHEDULE_COUNT_COLUMNS.values(), "check_failures")
    )
    return create_local_dataframe(
        spark, rows, f"run_month string, status string, {counts_ddl}"
    )


def upsert_fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reissued files into the fact table and return the inserted, updated and deleted trips."""
    warehouse = scratch_warehouse(spark)
    dataset = Dataset(spark, data_dir)
    loading.load_raw(warehouse, TableLanding(dataset), strict=True)
    rebuild_fact(warehouse, warehouse.raw_rows())

    file_versions = corrections.apply_reissues(warehouse, dataset)
    return corrections.merge_files(
        warehouse, corrections.get_replaced_file_keys(file_versions)
    )


def refresh_marts_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts for dates affected by reissued files and return the daily mart."""
    warehouse = scratch_warehouse(spark)
    dataset = Dataset(spark, data_dir)
    loading.load_raw(warehouse, TableLanding(dataset), strict=True)
    publishing.build_warehouse(warehouse, warehouse.raw_rows(), dataset.zone_lookup())

    corrections.apply_reissues(warehouse, dataset)
    corrections.apply_corrections(warehouse)
    return warehouse.daily.content()


class _SimulatedStop(CurbsideError):
    """Raised to interrupt a backfill at a given step."""


def _make_stop_listener(
    stop_month: str, stop_step: monthly.Step
) -> monthly.StepListener:
    def listener(month: str, step: monthly.Step) -> None:
        if (month, step) == (stop_month, stop_step):
            raise _SimulatedStop(f"Stopped in {month} after {step.name}")

    return listener


def _run_backfill(
    warehouse: Warehouse, dataset: Dataset, on_step: monthly.StepListener | None = None
) -> monthly.RunReport:
    landing = TableLanding(dataset)
    return monthly.backfill(
        warehouse, landing, dataset.zone_lookup(), FIRST_MONTH, LAST_MONTH, on_step
    )
