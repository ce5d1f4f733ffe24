"""Cluster pickup zones by their hourly demand profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    avg,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    sqrt,
    struct,
    when,
    zip_with,
)

from curbside.execution import collect_bounded, run_concurrently
from curbside.functions.calendar import HOURS_PER_DAY
from curbside.functions.linalg import dot
from curbside.functions.lookup import lookup
from curbside.operators.scopes import REPORTING_YEAR, Period, filter_trips
from curbside.sources.scratch import materialize

_SATURDAY = 5
_POINTS_PER_MEAN_ZONE = 20


def zone_profiles(hourly: DataFrame, period: Period = REPORTING_YEAR) -> DataFrame:
    """Return each zone's trip count, peak hour and `profile` (share of trips per weekday and weekend hour)."""
    slot = col("pickup_hour") + when(
        F.weekday("pickup_date") >= _SATURDAY, HOURS_PER_DAY
    ).otherwise(0)
    counts = expr(
        f"transform(sequence(0, {2 * HOURS_PER_DAY - 1}), slot -> coalesce(by_slot[slot], 0))"
    )
    weekdays = F.slice("counts", 1, HOURS_PER_DAY)
    weekends = F.slice("counts", -HOURS_PER_DAY, HOURS_PER_DAY)
    trips_by_hour = zip_with(
        weekdays, weekends, lambda weekday, weekend: weekday + weekend
    )
    return (
        filter_trips(hourly, period)
        .groupBy("location_id", slot.alias("slot"))
        .agg(F.sum("trip_count").alias("trips"))
        .groupBy("location_id")
        .agg(
            F.sum("trips").alias("trips"),
            map_from_entries(collect_list(struct("slot", "trips"))).alias("by_slot"),
        )
        .withColumn("counts", counts)
        .select(
            "location_id",
            "trips",
            (array_position(trips_by_hour, array_max(trips_by_hour)) - 1)
            .cast("int")
            .alias("peak_hour"),
            expr("transform(counts, n -> n / trips) AS profile"),
        )
    )


def cluster_zones(
    profiles: DataFrame, clusters: int = 4, restarts: int = 8, seed: int = 42
) -> DataFrame:
    """Cluster zone profiles with trip-weighted k-means, keeping the best of `restarts` runs.

    Clusters are numbered from 1 by their lowest zone id. `distance` is the Euclidean distance to the centroid.
    """
    points = materialize(profiles, "zone-profiles").withColumn(
        "features", array_to_vector(col("profile"))
    )
    mean_trips = points.agg(avg("trips")).first()[0]
    if mean_trips is None:
        return points.selectExpr(
            "location_id", "trips", "peak_hour", "1 AS cluster_id", "0D AS distance"
        )

    weighted_points = _split_into_equal_weight_points(points, mean_trips)
    fit_jobs = (
        partial(_fit, weighted_points, clusters, seed + attempt)
        for attempt in range(restarts)
    )
    model = min(run_concurrently(points.sparkSession, *fit_jobs), key=_model_sort_key)
    assignments = model.transform(points)

    min_zone_ids = dict(
        collect_bounded(
            assignments.groupBy("prediction").min("location_id"), "clusters", clusters
        )
    )
    cluster_ids = {
        index: rank
        for rank, index in enumerate(
            sorted(min_zone_ids, key=min_zone_ids.get), start=1
        )
    }
    centroids = {
        index: lit(centroid) for index, centroid in enumerate(model.clusterCenters())
    }
    offset = zip_with(
        "profile",
        lookup(col("prediction"), centroids),
        lambda share, mean_share: share - mean_share,
    )
    return assignments.select(
        "location_id",
        "trips",
        "peak_hour",
        lookup(col("prediction"), cluster_ids).alias("cluster_id"),
        sqrt(dot(offset, offset)).alias("distance"),
    )


def _split_into_equal_weight_points(points: DataFrame, mean_trips: float) -> DataFrame:
    """Replicate each zone into points of roughly equal weight, leaving the k-means objective unchanged.

    MLlib ignores weights during initialisation and would otherwise waste centroids on noisy, low-volume zones.
    """
    n_copies = ceil(col("trips") * (_POINTS_PER_MEAN_ZONE / mean_trips)).cast("int")
    return points.select(
        "features",
        explode(array_repeat(col("trips") / n_copies, n_copies)).alias("weight"),
    )


def _fit(points: DataFrame, clusters: int, seed: int) -> KMeansModel:
    """Fit k-means until assignments converge. Extra initialisation steps separate near-identical profiles."""
    # The block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=clusters,
        weightCol="weight",
        solver="row",
        initSteps=clusters,
        tol=1e-12,
        maxIter=500,
        seed=seed,
    )
    return kmeans.fit(points)


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Return a key that sorts models best first: most non-empty clusters, then lowest training cost."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
