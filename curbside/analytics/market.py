"""Market structure: volume, revenue and payments by fleet, month, borough and zone.

`daily` arguments accept either the daily mart or the fact table converted with `as_mart_rows`.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    lag,
    max_by,
    min_by,
    rank,
    try_divide,
    when,
)

from curbside.fleets import FLEET_NAMES, PAYMENT_LABELS, YELLOW
from curbside.functions.calendar import month_start
from curbside.functions.lookup import lookup
from curbside.functions.numeric import (
    MONEY_TOTAL,
    amount_per,
    decimal_ratio,
    money_total,
    percentage,
)
from curbside.operators.dimensions import join_zones
from curbside.operators.scopes import REPORTING_YEAR, Period, filter_trips

# The amount columns that make up a trip's total, grouped by revenue component.
REVENUE_COMPONENTS = {
    "fares": ["fare_amount"],
    "tips": ["tip_amount"],
    "tolls": ["tolls_amount"],
    "cbd_fees": ["cbd_congestion_fee"],
    "other_fees": [
        "extra",
        "mta_tax",
        "improvement_surcharge",
        "congestion_surcharge",
        "airport_fee",
    ],
}


def monthly_market(daily: DataFrame, period: Period = REPORTING_YEAR) -> DataFrame:
    """Aggregate metrics by month and fleet. `avg_fare` is the total amount per trip, not the metered fare."""
    trip_count = F.sum("trip_count")
    return (
        filter_trips(daily, period)
        .groupBy(month_start("pickup_date").alias("month"), "taxi_type")
        .agg(
            *_volume_and_revenue(),
            (F.sum(col("avg_trip_distance") * col("trip_count")) / trip_count).alias(
                "avg_distance"
            ),
            F.sum("cbd_trip_count").alias("cbd_trips"),
            percentage(F.sum("cbd_trip_count"), trip_count).alias("cbd_share_pct"),
        )
    )


def market_share(daily: DataFrame, period: Period = REPORTING_YEAR) -> DataFrame:
    """Compute each fleet's trip count and share of all trips."""
    fleet_totals = (
        filter_trips(daily, period)
        .groupBy("taxi_type")
        .agg(F.sum("trip_count").alias("trips"))
    )
    total_trips = F.sum("trips").over(Window.partitionBy())
    return fleet_totals.withColumn("share_pct", percentage(col("trips"), total_trips))


def cbd_share_trend(monthly: DataFrame, fleet: str = YELLOW.name) -> DataFrame:
    """Return a fleet's monthly share of trips that paid the congestion fee, with its month-over-month change."""
    prev_share = lag("cbd_share_pct").over(
        Window.partitionBy("taxi_type").orderBy("month")
    )
    share_change = (col("cbd_share_pct") - prev_share).alias("change_points")
    return monthly.filter(col("taxi_type") == fleet).select(
        "month", "trips", "cbd_trips", "cbd_share_pct", share_change
    )


def fare_period_change(monthly: DataFrame) -> DataFrame:
    """Compute the change in average fare and congestion-fee share between each fleet's first and last month."""
    first_fare = min_by("avg_fare", "month")
    last_fare = max_by("avg_fare", "month")
    return monthly.groupBy("taxi_type").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        first_fare.alias("first_avg_fare"),
        last_fare.alias("last_avg_fare"),
        (100 * (try_divide(last_fare, first_fare) - 1)).alias("fare_change_pct"),
        (max_by("cbd_share_pct", "month") - min_by("cbd_share_pct", "month")).alias(
            "cbd_change_points"
        ),
    )


def borough_revenue(
    daily: DataFrame, zones: DataFrame, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Rank each fleet's pickup boroughs by trip count and by total amount per trip."""
    zone_totals = _roll_up(filter_trips(daily, period), "taxi_type", "location_id")
    fleet_window = Window.partitionBy("taxi_type")
    return (
        join_zones(zone_totals, zones, "location_id", borough="borough")
        .groupBy("taxi_type", "borough")
        .agg(*_volume_and_revenue())
        .withColumn("trips_rank", rank().over(fleet_window.orderBy(desc("trips"))))
        .withColumn("fare_rank", rank().over(fleet_window.orderBy(desc("avg_fare"))))
    )


def zone_revenue_growth(daily: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank zones within each month by revenue growth since their previous month with trips."""
    monthly_totals = _roll_up(
        daily, month_start("pickup_date").alias("month"), "location_id"
    )
    prev_revenue = lag("total_revenue").over(
        Window.partitionBy("location_id").orderBy("month")
    )
    growth_pct = decimal_ratio(
        (col("total_revenue") - col("previous")) * 100, col("previous")
    )
    rank_window = Window.partitionBy("month").orderBy(
        desc_nulls_last("revenue_growth_pct")
    )
    return (
        join_zones(monthly_totals, zones, "location_id", borough="borough", zone="zone")
        .withColumn("previous", prev_revenue)
        .select(
            "month",
            "location_id",
            "borough",
            "zone",
            "trip_count",
            col("total_revenue").alias("revenue"),
            when(col("previous") > 0, growth_pct.cast(MONEY_TOTAL)).alias(
                "revenue_growth_pct"
            ),
        )
        .withColumn("growth_rank_in_month", rank().over(rank_window))
        .orderBy("month", "growth_rank_in_month", "location_id")
    )


def payment_mix(fact: DataFrame, period: Period = REPORTING_YEAR) -> DataFrame:
    """Compute each payment type's share of a fleet's trips, pivoted to one column per fleet."""
    counts = filter_trips(fact, period).groupBy("taxi_type", "payment_type").count()
    share_pct = decimal_ratio(
        col("count") * 100, F.sum("count").over(Window.partitionBy("taxi_type"))
    )
    return (
        counts.withColumn("share_pct", bround(share_pct, 1).cast("double"))
        .groupBy("payment_type")
        .pivot("taxi_type", list(FLEET_NAMES))
        .max("share_pct")
        .select(
            "payment_type",
            lookup(col("payment_type"), PAYMENT_LABELS).alias("payment_label"),
            *(col(name).alias(f"{name}_share_pct") for name in FLEET_NAMES),
        )
    )


def revenue_components(fact: DataFrame, period: Period = REPORTING_YEAR) -> DataFrame:
    """Break down monthly revenue into components and an unexplained residual. Nulls count as 0."""
    components = {
        component: expr(" + ".join(f"coalesce({column}, 0.00)" for column in columns))
        for component, columns in REVENUE_COMPONENTS.items()
    }
    return (
        filter_trips(fact, period)
        .withColumns(components)
        .withColumn(
            "unexplained",
            reduce(operator.sub, map(col, components), col("total_amount")),
        )
        .groupBy(month_start("pickup_date").alias("month"), "taxi_type")
        .agg(
            count("*").alias("trips"),
            money_total("total_amount").alias("revenue"),
            *(
                money_total(component).alias(component)
                for component in [*components, "unexplained"]
            ),
            count_if(col("unexplained") != 0).alias("mismatched_trips"),
        )
    )


def _roll_up(daily: DataFrame, *keys: Column | str) -> DataFrame:
    return daily.groupBy(*keys).agg(
        F.sum("trip_count").alias("trip_count"),
        money_total("total_revenue").alias("total_revenue"),
    )


def _volume_and_revenue() -> list[Column]:
    trip_count = F.sum("trip_count")
    revenue = money_total("total_revenue")
    return [
        trip_count.alias("trips"),
        revenue.alias("revenue"),
        amount_per(revenue, trip_count).alias("avg_fare"),
    ]
