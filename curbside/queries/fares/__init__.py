"""Queries on fare outliers, distributions and trip mix effects."""

from pyspark.sql import DataFrame, SparkSession

from curbside.analytics import fares, outliers
from curbside.plans.views import TripViews


def fare_anomaly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare per mile is more than three standard deviations from their fleet's mean."""
    return outliers.fare_anomalies(TripViews(spark, data_dir).fact)


def fare_outliers_iterated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fare-per-mile outliers in up to ten sigma-clipping passes, so extreme fares do not mask milder ones."""
    return outliers.sigma_clipped_outliers(TripViews(spark, data_dir).fact)


def airport_fare_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airport trips with other trips to measure their effect on each borough's average fare."""
    views = TripViews(spark, data_dir)
    return fares.airport_fare_effect(views.fact, views.zones)


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and tail quantiles of fare, distance and duration per fleet and pickup borough."""
    views = TripViews(spark, data_dir)
    return fares.trip_quantiles(views.fact, views.zones)


def like_for_like_fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fare index per fleet that separates same-route price changes from changes in route mix."""
    return fares.like_for_like_index(TripViews(spark, data_dir).fact)
