"""Queries on tipping for card payments, by fleet, time and location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbside.analytics import tipping
from curbside.fleets import FLEETS, YELLOW, Fleet
from curbside.models.tips import tip_effects
from curbside.plans.views import TripViews


def tipping_patterns_by_hour_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip percentage by fleet, weekday and hour, ranked and compared with the fleet average."""
    return tipping.tipping_patterns(TripViews(spark, data_dir).fact)


def tip_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card trip counts and mean tip percentage by fleet, weekday, hour, borough and month."""
    return tipping.tip_cube(_load_tip_cells(spark, data_dir))


def tip_by_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's trip-weighted mean tip percentage."""
    return tipping.tip_by_fleet(_load_tip_cells(spark, data_dir))


def tip_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip percentage by hour, by weekday and by month, pivoted by fleet."""
    return tipping.tip_by_time(_load_tip_cells(spark, data_dir))


def tip_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's lowest and highest tipping hours and its tip percentage in the first and last months."""
    return tipping.tip_extremes(_load_tip_cells(spark, data_dir))


def tip_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip percentage and zero-tip share of yellow trips per pickup borough."""
    return tipping.tip_by_borough(_load_tip_cells(spark, data_dir, [YELLOW]))


def tip_zone_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of pickup zone, dropoff zone and hour on tips, each controlling for the other two."""
    return tip_effects(TripViews(spark, data_dir).fact)


def _load_tip_cells(
    spark: SparkSession, data_dir: str, fleets: Sequence[Fleet] = FLEETS
) -> DataFrame:
    views = TripViews(spark, data_dir, fleets)
    return tipping.tip_cells(views.fact, views.zones)
