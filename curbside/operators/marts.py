"""Daily and hourly aggregates of the fact table, which serve most reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from curbside.functions.numeric import exact_mean, money_total
from curbside.operators.dimensions import join_zones


def daily_zone_totals(fact: DataFrame) -> DataFrame:
    """Aggregate the daily mart measures by date, fleet and pickup zone, without zone attributes."""
    return fact.groupBy(
        "pickup_date", "taxi_type", col("pu_location_id").alias("location_id")
    ).agg(
        count("*").alias("trip_count"),
        money_total("total_amount").alias("total_revenue"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("tip_pct").alias("avg_tip_pct"),
        exact_mean("trip_distance").alias("avg_trip_distance"),
        avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        count_if("is_cbd_trip").alias("cbd_trip_count"),
    )


def hourly_zone_totals(fact: DataFrame) -> DataFrame:
    """Aggregate the hourly mart measures by date, hour, fleet and pickup zone, without the borough."""
    location_id = col("pu_location_id").alias("location_id")
    return fact.groupBy("pickup_date", "pickup_hour", "taxi_type", location_id).agg(
        count("*").alias("trip_count"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("tip_pct").alias("avg_tip_pct"),
    )


def agg_daily_zone(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the daily mart across all payment types. Zones missing from `zones` are kept with null attributes."""
    totals_df = daily_zone_totals(fact)
    enriched_df = join_zones(
        totals_df, zones, "location_id", borough="borough", zone="zone"
    )
    return _move_columns_first(
        enriched_df, "pickup_date", "taxi_type", "location_id", "borough", "zone"
    )


def agg_hourly_demand(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the hourly mart across all payment types. Hours without trips have no row."""
    enriched_df = join_zones(
        hourly_zone_totals(fact), zones, "location_id", borough="borough"
    )
    return _move_columns_first(
        enriched_df, "pickup_date", "pickup_hour", "taxi_type", "location_id", "borough"
    )


def as_mart_rows(fact: DataFrame) -> DataFrame:
    """Project each trip to a mart row with a `trip_count` of 1.

    Reports written for the marts can then run directly on the fact table, without a shuffle at mart grain.
    """
    return fact.selectExpr(
        "pickup_date",
        "pickup_hour",
        "taxi_type",
        "pu_location_id AS location_id",
        "1L AS trip_count",
        "total_amount AS total_revenue",
        "cast(trip_distance AS double) AS avg_trip_distance",
        "if(is_cbd_trip, 1L, 0L) AS cbd_trip_count",
    )


def _move_columns_first(df: DataFrame, *leading_columns: str) -> DataFrame:
    return df.select(
        *leading_columns, *(name for name in df.columns if name not in leading_columns)
    )
