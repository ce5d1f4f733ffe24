"""Data quality queries: rejection statistics, data checks and audits of rows excluded by cleaning and loading."""

from pyspark.sql import DataFrame, SparkSession

from curbside.analytics.cleaning_bias import cleaning_bias
from curbside.fleets import FLEET_NAMES, PAYMENT_LABELS
from curbside.functions.calendar import month_range
from curbside.operators import audits, checks, quality
from curbside.plans.checks import check_warehouse
from curbside.plans.loading import load_raw
from curbside.plans.publishing import build_warehouse
from curbside.plans.views import TripViews
from curbside.plans.warehouse import scratch_warehouse
from curbside.sources.dataset import Dataset
from curbside.sources.landing import TableLanding

# Accepted values for each categorical column.
ACCEPTED_CODES = {
    "taxi_type": FLEET_NAMES,
    "payment_type": tuple(PAYMENT_LABELS),
    "store_and_fwd_flag": ("Y", "N"),
}


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean and rejected row counts and the rejection rate per fleet and pickup month."""
    return quality.dq_summary(TripViews(spark, data_dir).quality_counts)


def dq_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per fleet and failed rule."""
    return quality.dq_rejection_reasons(TripViews(spark, data_dir).quality_counts)


def dq_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's total, clean and rejected row counts and rejection rate for the year."""
    return audits.dq_period_totals(dq_summary(spark, data_dir))


def rejection_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quality rules fail together and how many rows are rejected by each rule alone."""
    return audits.rejection_overlap(TripViews(spark, data_dir).rejected)


def cleaning_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the year's key metrics with each quality rule disabled in turn, and with all rules disabled."""
    return cleaning_bias(TripViews(spark, data_dir).flagged)


def run_warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and build a warehouse, run its 18 data checks on the stored tables, and count failures per check."""
    warehouse = scratch_warehouse(spark)
    dataset = Dataset(spark, data_dir)
    load_raw(warehouse, TableLanding(dataset), strict=True)
    build_warehouse(warehouse, warehouse.raw_rows(), dataset.zone_lookup())
    return check_warehouse(warehouse, dataset.zone_lookup()).to_frame(spark)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with a null pickup time or pickup zone."""
    staged_df = TripViews(spark, data_dir).staged.select(
        "taxi_type",
        "source_file",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pu_location_id",
        "do_location_id",
        "fare_amount",
    )
    return checks.find_null_values(staged_df, ["pickup_datetime", "pu_location_id"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rides within and across source files."""
    return audits.find_duplicate_rides(TripViews(spark, data_dir).valid)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each staged code that is not an accepted value for its column."""
    return checks.find_unaccepted_values(
        TripViews(spark, data_dir).staged, ACCEPTED_CODES, by=["taxi_type"]
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips whose pickup zone is missing from the zone dimension."""
    views = TripViews(spark, data_dir)
    orphans_df = checks.find_orphan_rows(
        views.fact, "pu_location_id", views.zones, "location_id"
    )
    return orphans_df.select(
        "trip_id", "taxi_type", "pickup_date", "pu_location_id", "total_amount"
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file's row counts and amounts against its rejected, duplicate and fact rows."""
    views = TripViews(spark, data_dir)
    return audits.reconcile_trips(views.flagged, views.fact)


def late_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving clean trips that the year's monthly runs would skip, with their lag behind the cutoff."""
    return audits.find_late_trips(
        TripViews(spark, data_dir).valid, month_range("2025-01", "2025-12")
    )


def reversed_fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean trips whose fare is reversed by a rejected row with a negative fare."""
    views = TripViews(spark, data_dir)
    return audits.find_reversed_fares(views.staged, views.fact)
