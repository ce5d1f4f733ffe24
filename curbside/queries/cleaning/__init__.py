"""Queries that stage, validate, deduplicate and quarantine source rows."""

from pyspark.sql import DataFrame, SparkSession

from curbside.fleets import YELLOW
from curbside.operators import fact, scopes
from curbside.operators.quality import REJECTION_REASONS
from curbside.plans.fact_table import rebuild_fact
from curbside.plans.publishing import write_quarantine
from curbside.plans.views import TripViews
from curbside.plans.warehouse import scratch_warehouse
from curbside.sources.dataset import Dataset


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both fleets' trips in a common typed schema, without dropping any rows."""
    return TripViews(spark, data_dir).staged


def flagged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row with its duration, tip percentage, congestion-fee flag and six quality flags."""
    return TripViews(spark, data_dir).flagged.select(
        "taxi_type",
        "source_file",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pu_location_id",
        "do_location_id",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "trip_duration_minutes",
        "tip_pct",
        "is_cbd_trip",
        *REJECTION_REASONS,
        "is_valid_trip",
    )


def trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trip's deterministic ID and the number of source rows that share it."""
    return fact.trip_keys(TripViews(spark, data_dir).valid)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table of clean trips, deduplicated by keeping the row with the highest tip."""
    warehouse = scratch_warehouse(spark)
    rebuild_fact(warehouse, Dataset(spark, data_dir).raw())
    return warehouse.fact.content()


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of rejected rows, each with all its rejection reasons."""
    warehouse = scratch_warehouse(spark)
    write_quarantine(warehouse, Dataset(spark, data_dir).raw())
    return warehouse.rejected.content()


def filter_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's clean yellow trips paid by card, the subset used by the tipping analyses."""
    trips_df = scopes.filter_trips(
        TripViews(spark, data_dir).fact, fleet=YELLOW.name, card_only=True
    )
    return trips_df.select(
        "trip_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pu_location_id",
        "do_location_id",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tip_pct",
        "total_amount",
    )


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 3% sample of clean trips for quick modelling."""
    return scopes.sample_trips(TripViews(spark, data_dir).fact).select(
        "trip_id",
        "taxi_type",
        "pickup_date",
        "pu_location_id",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
