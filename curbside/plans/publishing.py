"""Build and refresh the dimensions, audit tables and aggregate marts."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbside.execution import run_concurrently
from curbside.functions.calendar import month_start
from curbside.functions.files import file_key
from curbside.operators import quality
from curbside.operators.dimensions import build_dim_date, build_dim_zone
from curbside.operators.marts import agg_daily_zone, agg_hourly_demand
from curbside.plans.checks import ZONE_LOOKUP_CHECKS, run_checks
from curbside.plans.fact_table import rebuild_fact, recover_fact
from curbside.plans.progress import Progress
from curbside.plans.warehouse import Warehouse, replace_files
from curbside.sources.table import Partition, Table


def build_warehouse(
    warehouse: Warehouse, raw: DataFrame, zone_lookup: DataFrame
) -> None:
    """Rebuild every published table from raw trips, overwriting existing data.

    The fact and audit tables each scan only the raw columns they need. This is cheaper than caching
    all flagged rows, and there is no cached data to lose if an executor fails.
    """

    def build_star_schema() -> None:
        run_concurrently(
            warehouse.spark,
            lambda: rebuild_fact(warehouse, raw),
            lambda: load_zones(warehouse, zone_lookup),
        )
        refresh_marts(warehouse)

    run_concurrently(
        warehouse.spark,
        build_star_schema,
        lambda: write_audit_tables(warehouse, raw),
        lambda: write_calendar(warehouse),
    )
    with warehouse.progress.update() as progress:
        progress.files_awaiting_fact.clear()
        progress.files_awaiting_merge.clear()
        progress.files_awaiting_audit.clear()


def refresh_downstream_tables(warehouse: Warehouse) -> None:
    """Incrementally refresh the audit tables and marts to match the fact table, and rewrite the date dimension."""

    def audit_changed_files() -> None:
        changed_keys = warehouse.progress.read().files_awaiting_audit
        write_audit_tables(warehouse, warehouse.raw_rows(changed_keys), changed_keys)
        with warehouse.progress.update() as progress:
            progress.files_awaiting_audit -= changed_keys

    run_concurrently(
        warehouse.spark,
        audit_changed_files,
        lambda: refresh_marts(warehouse),
        lambda: write_calendar(warehouse),
    )


def load_zones(warehouse: Warehouse, zone_lookup: DataFrame) -> None:
    """Overwrite the zone dimension. Null or duplicate IDs fail validation, to prevent join fan-out."""
    run_checks(ZONE_LOOKUP_CHECKS, {"zone_lookup": zone_lookup}).raise_for_failures()
    zones = build_dim_zone(zone_lookup)
    if not warehouse.zones.location.exists() or _rows_differ(
        zones, warehouse.zones.read()
    ):
        with warehouse.progress.update() as progress:
            progress.mark_stale_from()
    warehouse.zones.overwrite(zones)


def write_calendar(warehouse: Warehouse) -> None:
    """Overwrite the date dimension with the dates in the warehouse's reporting period."""
    warehouse.dates.overwrite(
        build_dim_date(
            warehouse.spark, warehouse.calendar.first, warehouse.calendar.last
        )
    )


def write_quarantine(
    warehouse: Warehouse, raw: DataFrame, file_keys: Collection[int] | None = None
) -> None:
    """Quarantine the rejected rows in `raw`, which must contain all rows for `file_keys` (all files by default)."""
    rejected = quality.filter_rejected_trips(
        quality.flagged_trips(raw, warehouse.rules)
    )
    replace_files(
        warehouse.rejected, rejected.withColumn("file_key", file_key()), file_keys
    )


def write_audit_tables(
    warehouse: Warehouse, raw: DataFrame, file_keys: Collection[int] | None = None
) -> None:
    """Update the quarantine table for the files in `raw` and rebuild both quality marts from per-file counts."""

    def write_quality_marts() -> None:
        flagged = quality.flagged_trips(raw, warehouse.rules)
        counts = quality.quality_counts(flagged, by=[file_key().alias("file_key")])
        replace_files(warehouse.quality_counts, counts, file_keys)
        all_counts = warehouse.quality_counts.read()
        warehouse.dq_summary.overwrite(quality.dq_summary(all_counts))
        warehouse.dq_reasons.overwrite(quality.dq_rejection_reasons(all_counts))

    run_concurrently(
        warehouse.spark,
        write_quality_marts,
        lambda: write_quarantine(warehouse, raw, file_keys),
    )


def refresh_marts(warehouse: Warehouse) -> None:
    """Recompute the stale pickup dates in both aggregate marts."""
    recover_fact(warehouse)
    progress = warehouse.progress.read()
    if not progress.stale_dates and progress.stale_from is None:
        return
    run_concurrently(
        warehouse.spark,
        lambda: _refresh_mart(warehouse, warehouse.daily, agg_daily_zone, progress),
        lambda: _refresh_mart(warehouse, warehouse.hourly, agg_hourly_demand, progress),
    )
    with warehouse.progress.update() as progress:
        progress.stale_dates.clear()
        progress.stale_from = None


def _refresh_mart(
    warehouse: Warehouse,
    mart: Table,
    aggregate: Callable[[DataFrame, DataFrame], DataFrame],
    progress: Progress,
) -> None:
    """Recompute a mart's stale dates from the fact table, dropping groups that no longer have trips.

    Only month partitions with stale dates are read and rewritten; their other dates are preserved.
    A month missing from the mart, whether new or lost in an interrupted write, is computed in full.
    """

    def is_stale_partition(partition: Partition) -> bool:
        return progress.has_stale_dates_in(partition["pickup_month"])

    def get_stale_months(table: Table) -> set[date]:
        return {
            date.fromisoformat(partition["pickup_month"])
            for partition in filter(is_stale_partition, table.partitions())
        }

    is_stale = col("pickup_date").isin(
        [date.fromisoformat(day) for day in progress.stale_dates]
    )
    if progress.stale_from:
        is_stale |= col("pickup_date") >= progress.stale_from
    month = col("pickup_month")
    trips = warehouse.fact.read()
    stored_months = get_stale_months(mart)
    stale_date_trips = trips.filter(month.isin(stored_months) & is_stale)
    missing_month_trips = trips.filter(
        month.isin(get_stale_months(warehouse.fact) - stored_months)
    )

    recomputed = aggregate(
        stale_date_trips.union(missing_month_trips), warehouse.zones.read()
    )
    unchanged = mart.read().filter(month.isin(stored_months) & ~is_stale)
    mart.replace_where(
        unchanged.unionByName(
            recomputed.withColumn("pickup_month", month_start("pickup_date"))
        ),
        is_stale_partition,
    )


def _rows_differ(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain different rows. Assumes neither has duplicate rows."""
    return (
        not left.union(right)
        .groupBy(*left.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    )
