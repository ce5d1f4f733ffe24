"""Fare analysis: the effect of airport trips and route mix on average fares, and trip quantiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    percentile_approx,
    struct,
    when,
)

from curbside.analytics.routes import ROUTE
from curbside.functions.calendar import month_start
from curbside.functions.numeric import amount_per, decimal_ratio, percentage
from curbside.operators.dimensions import join_zones
from curbside.operators.scopes import REPORTING_YEAR, Period, filter_trips
from curbside.sources.scratch import materialize

AIRPORT_SERVICE_ZONE = "Airport"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_MEASURES = ("fare_amount", "trip_distance", "trip_duration_minutes")
FARE_INDEXES = ("fare_index", "price_index", "mix_index", "ex_fee_price_index")


def airport_fare_effect(
    fact: DataFrame, zones: DataFrame, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Compare the mean total amount and distance of airport and non-airport trips per fleet and pickup borough."""
    routes = (
        filter_trips(fact, period)
        .groupBy("taxi_type", "pu_location_id", "do_location_id")
        .agg(
            count("*").alias("trips"),
            F.sum("total_amount").alias("fare"),
            F.sum("trip_distance").alias("distance"),
        )
    )
    routes = join_zones(
        routes, zones, "pu_location_id", borough="borough", pu_service="service_zone"
    )
    routes = join_zones(routes, zones, "do_location_id", do_service="service_zone")
    is_airport = col("pu_service").eqNullSafe(AIRPORT_SERVICE_ZONE) | col(
        "do_service"
    ).eqNullSafe(AIRPORT_SERVICE_ZONE)

    def sum_if(measure: str, condition: Column) -> Column:
        return F.sum(when(condition, col(measure)))

    return routes.groupBy("taxi_type", "borough").agg(
        F.sum("trips").alias("trips"),
        coalesce(sum_if("trips", is_airport), lit(0)).alias("airport_trips"),
        amount_per(F.sum("fare"), F.sum("trips")).alias("avg_fare"),
        *(
            amount_per(sum_if(measure, condition), sum_if("trips", condition)).alias(
                f"{segment}_avg_{measure}"
            )
            for measure in ("fare", "distance")
            for segment, condition in (("airport", is_airport), ("other", ~is_airport))
        ),
    )


def trip_quantiles(
    fact: DataFrame,
    zones: DataFrame,
    period: Period = REPORTING_YEAR,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate quantiles of fare, distance and duration per fleet and pickup borough.

    Each task builds mergeable sketches with a rank error of about `1 / accuracy`,
    which avoids shuffling all of a borough's trips to one partition.
    """
    probabilities = list(QUANTILES.values())
    quantile_exprs = [
        percentile_approx(col(measure).cast("double"), probabilities, accuracy).alias(
            measure
        )
        for measure in QUANTILE_MEASURES
    ]
    return (
        join_zones(
            filter_trips(fact, period), zones, "pu_location_id", borough="borough"
        )
        .groupBy("taxi_type", "borough")
        .agg(count("*").alias("trips"), *quantile_exprs)
        .unpivot(
            ["taxi_type", "borough", "trips"],
            list(QUANTILE_MEASURES),
            "measure",
            "quantiles",
        )
        .select(
            "taxi_type",
            "borough",
            "measure",
            "trips",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def like_for_like_index(fact: DataFrame, period: Period = REPORTING_YEAR) -> DataFrame:
    """Decompose each fleet's monthly change in mean total amount into price and route mix effects.

    The fleet's first month is the base (100). `fare_index` tracks the unadjusted mean. `price_index` compares
    actual revenue with revenue at base-month prices, for routes present in the base month. `mix_index` is
    the residual change. `ex_fee_price_index` is the price index excluding the congestion fee.
    """
    amount_ex_fee = col("total_amount") - coalesce("cbd_congestion_fee", lit(0))
    monthly_routes = materialize(
        filter_trips(fact, period)
        .groupBy("taxi_type", *ROUTE, month_start("pickup_date").alias("month"))
        .agg(
            count("*").alias("trips"),
            F.sum("total_amount").alias("paid"),
            F.sum(amount_ex_fee).alias("ex_fee"),
        ),
        "route-months",
    )
    base_months = monthly_routes.groupBy("taxi_type").agg(F.min("month").alias("month"))
    base_routes = monthly_routes.join(base_months, ["taxi_type", "month"]).select(
        "taxi_type", *ROUTE, struct("trips", "paid", "ex_fee").alias("base")
    )
    is_matched = col("base").isNotNull()

    def compute_price_index(measure: str) -> Column:
        # Round away the residual error from repeating decimals that cancel out, so a zero denominator is detected.
        baseline = F.round(
            F.sum(
                decimal_ratio(col("trips") * col(f"base.{measure}"), col("base.trips"))
            ),
            12,
        )
        actual = F.sum(when(is_matched, col(measure)))
        return when(
            baseline > 0, percentage(actual.cast("double"), baseline.cast("double"))
        )

    monthly_metrics = (
        monthly_routes.join(base_routes, ["taxi_type", *ROUTE], "left")
        .groupBy("taxi_type", "month")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(when(is_matched, col("trips")).otherwise(0)).alias("matched_trips"),
            amount_per(F.sum("paid"), F.sum("trips")).alias("mean_paid"),
            compute_price_index("paid").alias("price_index"),
            compute_price_index("ex_fee").alias("ex_fee_price_index"),
        )
    )
    base_mean = first("mean_paid").over(
        Window.partitionBy("taxi_type").orderBy("month")
    )
    return (
        monthly_metrics.withColumn(
            "fare_index", percentage(col("mean_paid"), base_mean)
        )
        .withColumn("mix_index", percentage(col("fare_index"), col("price_index")))
        .select("taxi_type", "month", "trips", "matched_trips", *FARE_INDEXES)
    )
