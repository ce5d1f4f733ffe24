"""Aggregated data extract for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping_id, when

from curbside.fleets import CARD_PAYMENT
from curbside.functions.calendar import month_start
from curbside.functions.numeric import amount_per, money_total, percentage
from curbside.operators.dimensions import join_zones
from curbside.operators.scopes import REPORTING_YEAR, Period, filter_trips

DIMENSIONS = ("taxi_type", "month", "borough")


def dashboard_extract(
    fact: DataFrame, zones: DataFrame, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Build a cube of volume, fare, congestion-fee and tipping metrics over fleet, month and borough.

    `total_level` is the grouping ID, which distinguishes subtotals from real nulls: it adds 4 if fleet is rolled up,
    2 for month and 1 for borough. Trips are pre-aggregated by zone before the cube expands each row into eight.
    """
    is_card = col("payment_type") == CARD_PAYMENT
    card_tip_pct = when(is_card, col("tip_pct"))
    zone_totals = (
        filter_trips(fact, period)
        .groupBy(
            "taxi_type", month_start("pickup_date").alias("month"), "pu_location_id"
        )
        .agg(
            count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            count_if("is_cbd_trip").alias("cbd_trips"),
            count_if(is_card).alias("card_trips"),
            F.sum(card_tip_pct).alias("tip_pct_total"),
            count(card_tip_pct).alias("recorded_tips"),
            count_if(is_card & (col("tip_amount") == 0)).alias("zero_tips"),
        )
    )
    trip_count = F.sum("trips")
    card_trip_count = F.sum("card_trips")
    metrics = {
        "trips": trip_count,
        "revenue": money_total("revenue"),
        "avg_fare": amount_per(money_total("revenue"), trip_count),
        "cbd_share_pct": percentage(F.sum("cbd_trips"), trip_count),
        "card_trips": card_trip_count,
        "card_tip_pct": amount_per(F.sum("tip_pct_total"), F.sum("recorded_tips")),
        "zero_tip_pct": percentage(F.sum("zero_tips"), card_trip_count),
    }
    return (
        join_zones(zone_totals, zones, "pu_location_id", borough="borough")
        .cube(*DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("total_level", *DIMENSIONS, *metrics)
    )
