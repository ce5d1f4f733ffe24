"""Tipping analysis. Only card payments are included because cash tips are not recorded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    rank,
    struct,
    when,
)

from curbside.fleets import FLEET_NAMES, YELLOW
from curbside.functions.calendar import month_start, weekday_from_sunday
from curbside.functions.numeric import amount_per, decimal_ratio, percentage
from curbside.operators.dimensions import join_zones
from curbside.operators.scopes import REPORTING_YEAR, Period, filter_trips

# Decimal places to which derived means are accurate. Rounding to this scale first removes the error from
# repeated division, which could otherwise break a tie or change how an exact midpoint rounds.
_SIGNIFICANT_DOUBLE_PLACES = 10
_SIGNIFICANT_DECIMAL_PLACES = 15


def tipping_patterns(fact: DataFrame, period: Period = REPORTING_YEAR) -> DataFrame:
    """Rank mean tip percentages by weekday and hour within each fleet, and compare each with their unweighted mean."""
    hourly_tips = (
        filter_trips(fact, period, card_only=True)
        .groupBy(
            "taxi_type",
            weekday_from_sunday("pickup_date").alias("day_of_week"),
            "pickup_hour",
        )
        .agg(
            count("*").alias("trip_count"),
            decimal_ratio(F.sum("tip_pct"), count("tip_pct")).alias("mean"),
        )
    )
    fleet_window = Window.partitionBy("taxi_type")
    mean = col("mean")
    fleet_mean = avg("mean").over(fleet_window)
    return (
        hourly_tips.withColumns(
            {
                "avg_tip_pct": _round_to_two_places(mean),
                "taxi_type_avg_tip_pct": _round_to_two_places(fleet_mean),
                "tip_pct_vs_avg": _round_to_two_places(mean - fleet_mean),
                "tip_rank_within_taxi_type": rank().over(
                    fleet_window.orderBy(mean.desc_nulls_first())
                ),
            }
        )
        .drop("mean")
        .orderBy("taxi_type", "tip_rank_within_taxi_type", "day_of_week", "pickup_hour")
    )


def tip_cells(
    fact: DataFrame, zones: DataFrame, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Aggregate card trips by fleet, weekday, hour, borough and month in one scan that feeds the rollups below."""
    trips = join_zones(
        filter_trips(fact, period, card_only=True),
        zones,
        "pu_location_id",
        borough="borough",
    )
    return trips.groupBy(
        "taxi_type",
        weekday_from_sunday("pickup_date").alias("day_of_week"),
        "pickup_hour",
        "borough",
        month_start("pickup_date").alias("month"),
    ).agg(
        count("*").alias("trips"),
        amount_per(F.sum("tip_pct"), count("tip_pct")).alias("avg_tip_pct"),
        count_if(col("tip_amount") == 0).alias("zero_tip_trips"),
    )


def tip_cube(cells: DataFrame) -> DataFrame:
    """Return the cube cells with only the published metrics: trip count and mean tip percentage."""
    return cells.drop("zero_tip_trips")


def tip_by_fleet(cells: DataFrame) -> DataFrame:
    """Compute each fleet's trip-weighted mean tip percentage."""
    return cells.groupBy("taxi_type").agg(
        F.sum("trips").alias("trips"), _weighted_tip_pct()
    )


def tip_by_time(cells: DataFrame) -> DataFrame:
    """Compute the mean tip percentage by hour, by weekday and by month, pivoted to one column per fleet."""
    return (
        _aggregate_by_time_dimensions(cells)
        .groupBy("axis", "bucket")
        .agg(
            *(
                expr(
                    f"max(if(taxi_type = '{name}', avg_tip_pct, NULL)) AS {name}_tip_pct"
                )
                for name in FLEET_NAMES
            )
        )
    )


def tip_extremes(cells: DataFrame) -> DataFrame:
    """Return each fleet's tip percentage in its lowest and highest hour (earliest on ties) and first and last month."""
    tip_pct = F.round("avg_tip_pct", _SIGNIFICANT_DOUBLE_PLACES)
    asc_sort_key = when(col("axis") == "hour", struct(tip_pct, "bucket"))
    desc_sort_key = when(col("axis") == "hour", struct(-tip_pct, "bucket"))
    month = when(col("axis") == "month", col("bucket"))
    return (
        _aggregate_by_time_dimensions(cells)
        .groupBy("taxi_type")
        .agg(
            min_by("bucket", asc_sort_key).alias("lowest_tip_hour"),
            min_by("avg_tip_pct", asc_sort_key).alias("lowest_tip_pct"),
            min_by("bucket", desc_sort_key).alias("highest_tip_hour"),
            min_by("avg_tip_pct", desc_sort_key).alias("highest_tip_pct"),
            min_by("avg_tip_pct", month).alias("first_month_tip_pct"),
            max_by("avg_tip_pct", month).alias("last_month_tip_pct"),
        )
    )


def tip_by_borough(cells: DataFrame, fleet: str = YELLOW.name) -> DataFrame:
    """Compute a fleet's mean tip percentage and zero-tip rate per non-null pickup borough."""
    return (
        cells.filter((col("taxi_type") == fleet) & isnotnull("borough"))
        .groupBy("borough")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("zero_tip_trips").alias("zero_tip_trips"),
            percentage(F.sum("zero_tip_trips"), F.sum("trips")).alias("zero_tip_pct"),
            _weighted_tip_pct(),
        )
    )


def _weighted_tip_pct() -> Column:
    """Average `avg_tip_pct` weighted by trip count, treating nulls (no recorded tips) as 0."""
    weighted_tip = coalesce("avg_tip_pct", lit(0.0)) * col("trips")
    return (F.sum(weighted_tip) / F.sum("trips")).alias("avg_tip_pct")


def _aggregate_by_time_dimensions(cells: DataFrame) -> DataFrame:
    unpivot_expr = "stack(3, 'hour', pickup_hour, 'weekday', day_of_week, 'month', month(month)) AS (axis, bucket)"
    return (
        cells.selectExpr("*", unpivot_expr)
        .groupBy("taxi_type", "axis", "bucket")
        .agg(_weighted_tip_pct())
    )


def _round_to_two_places(value: Column) -> Column:
    return F.round(F.round(value, _SIGNIFICANT_DECIMAL_PLACES), 2).cast("double")
