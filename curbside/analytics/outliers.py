"""Z-score outlier detection on fare per mile within each fleet."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    stddev_samp,
    when,
)

from curbside.execution import collect_bounded
from curbside.fleets import FLEETS
from curbside.functions.lookup import lookup
from curbside.sources.scratch import materialize

# On shorter trips the base fare dominates, so fare per mile is not meaningful.
MIN_DISTANCE_MILES = 0.5
Z_THRESHOLD = 3.0

# Prevents floating-point error from flagging a z-score that is exactly on the threshold.
_THRESHOLD_TOLERANCE_FACTOR = 1 + 1e-12


@dataclass(frozen=True)
class FareStats:
    """The mean and sample standard deviation of fare per mile for one fleet."""

    mean: float
    deviation: float


# Statistics keyed by fleet name. Fleets with zero variance in fare per mile are omitted.
FareStatsByFleet = Mapping[str, FareStats]


def with_fare_per_mile(
    trips: DataFrame, min_distance: float = MIN_DISTANCE_MILES
) -> DataFrame:
    """Filter to trips of at least `min_distance` miles and add `fare_per_mile`.

    Whole cents are divided by whole hundredths of a mile, so equal ratios produce identical doubles.
    """
    fare_per_mile = expr(
        "try_divide(rint(double(fare_amount) * 100), rint(double(trip_distance) * 100))"
    )
    return trips.filter(col("trip_distance") >= min_distance).withColumn(
        "fare_per_mile", fare_per_mile
    )


def compute_fleet_stats(trips: DataFrame) -> FareStatsByFleet:
    """Compute `fare_per_mile` statistics by partial aggregation, avoiding the data skew of a per-fleet window."""
    stats_df = trips.groupBy("taxi_type").agg(
        avg("fare_per_mile").alias("mean"),
        stddev_samp("fare_per_mile").alias("deviation"),
        (F.max("fare_per_mile") > F.min("fare_per_mile")).alias("varies"),
    )
    rows = collect_bounded(stats_df.filter("varies"), "fleets", len(FLEETS))
    return {row.taxi_type: FareStats(row.mean, row.deviation) for row in rows}


def find_outliers(
    trips: DataFrame, fleet_stats: FareStatsByFleet, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return trips whose absolute `fare_per_mile` z-score within their fleet exceeds `threshold`, adding `zscore`.

    The predicate depends only on a trip's key columns, so for an unmaterialized fact table Spark pushes it
    down to the scan and shuffles only the outliers.
    """
    return trips.filter(_is_outlier([fleet_stats], threshold)).withColumn(
        "zscore", _zscore(fleet_stats)
    )


def fare_anomalies(
    fact: DataFrame,
    min_distance: float = MIN_DISTANCE_MILES,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Return the outliers from a single detection pass, with rounded metrics, sorted by descending z-score."""
    trips = with_fare_per_mile(fact, min_distance)
    return (
        find_outliers(trips, compute_fleet_stats(trips), threshold)
        .selectExpr(
            "trip_id",
            "taxi_type",
            "pickup_date",
            "pu_location_id",
            "fare_amount",
            "trip_distance",
            "double(round(fare_amount / trip_distance, 2)) AS fare_per_mile",
            "round(zscore, 2) AS fare_per_mile_zscore",
        )
        .orderBy(desc("fare_per_mile_zscore"), "trip_id")
    )


def sigma_clipped_outliers(
    fact: DataFrame,
    min_distance: float = MIN_DISTANCE_MILES,
    threshold: float = Z_THRESHOLD,
    max_passes: int = 10,
) -> DataFrame:
    """Return the outliers found by iterative sigma clipping, which stops extreme fares from masking milder ones.

    Each pass runs on trip counts per fleet and fare per mile, so the trips are scanned only twice.
    """
    trips = with_fare_per_mile(fact, min_distance)
    fare_counts = trips.groupBy("taxi_type", "fare_per_mile").agg(
        count("*").cast("double").alias("trips")
    )
    counts = materialize(fare_counts, "fares-per-mile")
    stats_history: list[FareStatsByFleet] = []
    prev_count = None
    while len(stats_history) < max_passes:
        fleet_stats, remaining_count = _compute_stats_from_counts(
            counts.filter(~_is_outlier(stats_history, threshold))
        )
        if remaining_count == prev_count:
            break
        stats_history.append(fleet_stats)
        prev_count = remaining_count

    stats_by_pass = dict(enumerate(stats_history, start=1))
    removal_pass = coalesce(
        *(when(_is_outlier([s], threshold), n) for n, s in stats_by_pass.items())
    )
    return (
        trips.filter(_is_outlier(stats_history, threshold))
        .select(
            "trip_id",
            "taxi_type",
            removal_pass.alias("removed_in_round"),
            "fare_per_mile",
        )
        .withColumn(
            "zscore",
            lookup(
                col("removed_in_round"),
                {n: _zscore(s) for n, s in stats_by_pass.items()},
            ),
        )
    )


def _compute_stats_from_counts(counts: DataFrame) -> tuple[FareStatsByFleet, float]:
    """Return per-fleet statistics and the total trip count, given `trips` counts per fleet and fare per mile."""
    moments = Summarizer.metrics("mean", "variance").summary(
        array_to_vector(array("fare_per_mile")), col("trips")
    )
    stats_df = counts.groupBy("taxi_type").agg(
        moments, count("*"), F.sum("trips"), expr("sum(trips * trips)")
    )
    fleet_stats, total_trips = {}, 0.0
    for (
        fleet,
        (mean, variance),
        distinct_count,
        trip_count,
        sum_sq_counts,
    ) in collect_bounded(stats_df, "fleets", len(FLEETS)):
        total_trips += trip_count
        if distinct_count > 1:
            # MLlib assumes reliability weights rather than frequency weights, so undo its variance denominator.
            sum_sq_deviations = variance[0] * (trip_count - sum_sq_counts / trip_count)
            fleet_stats[fleet] = FareStats(
                float(mean[0]), math.sqrt(sum_sq_deviations / (trip_count - 1))
            )
    return fleet_stats, total_trips


def _is_outlier(stats_history: Sequence[FareStatsByFleet], threshold: float) -> Column:
    """Build a predicate for trips clipped in any pass, by intersecting the passes' bounds for each fleet."""
    bounds: dict[str, tuple[float, float]] = {}
    for fleet_stats in stats_history:
        for fleet, stats in fleet_stats.items():
            lower, upper = bounds.get(fleet, (-math.inf, math.inf))
            margin = threshold * _THRESHOLD_TOLERANCE_FACTOR * stats.deviation
            bounds[fleet] = (
                max(lower, stats.mean - margin),
                min(upper, stats.mean + margin),
            )
    out_of_bounds = {
        fleet: ~col("fare_per_mile").between(lower, upper)
        for fleet, (lower, upper) in bounds.items()
    }
    return lookup(col("taxi_type"), out_of_bounds, default=False)


def _zscore(fleet_stats: FareStatsByFleet) -> Column:
    zscores = {
        fleet: (col("fare_per_mile") - stats.mean) / stats.deviation
        for fleet, stats in fleet_stats.items()
    }
    return lookup(col("taxi_type"), zscores).cast("double")
