"""Route analysis. A route is an ordered pair of pickup and dropoff zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from curbside.fleets import FLEET_NAMES
from curbside.functions.calendar import month_start
from curbside.operators.scopes import REPORTING_YEAR, Period, filter_trips

ROUTE = ("pu_location_id", "do_location_id")

# 2^16 buckets give a standard error of 0.4% in 32 KB.
_SKETCH_BUCKET_BITS = 16


def distinct_routes(fact: DataFrame, period: Period = REPORTING_YEAR) -> DataFrame:
    """Estimate each fleet's distinct route count per month and cumulatively over the period.

    The cumulative count merges monthly HyperLogLog sketches, so the trips are scanned only once.
    """
    monthly_sketches = (
        filter_trips(fact, period)
        .groupBy("taxi_type", month_start("pickup_date").alias("month"))
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg(xxhash64(*ROUTE), _SKETCH_BUCKET_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("taxi_type").orderBy("month")
    )
    return monthly_sketches.select(
        "taxi_type",
        "month",
        "trips",
        hll_sketch_estimate("sketch").alias("routes"),
        hll_sketch_estimate(cumulative_sketch).alias("routes_year_to_date"),
    )


def heavy_hitter_routes(
    fact: DataFrame, period: Period = REPORTING_YEAR, min_share: float = 0.002
) -> DataFrame:
    """Return the routes that account for at least `min_share` of their fleet's trips.

    Route cardinality is far below the trip count, so partial counts are exact and as compact as a sketch.
    """
    route_counts = (
        filter_trips(fact, period)
        .filter(col("taxi_type").isin(*FLEET_NAMES))
        .groupBy("taxi_type", *ROUTE)
        .agg(count("*").alias("estimated_trips"))
    )
    # One row per known fleet, which bounds the broadcast size.
    fleet_totals = route_counts.groupBy("taxi_type").agg(
        F.sum("estimated_trips").alias("fleet_trips")
    )
    share = col("estimated_trips") / col("fleet_trips")
    return route_counts.join(broadcast(fleet_totals), "taxi_type").filter(
        share >= min_share
    )
