"""Queries on trip demand by time, zone and route."""

from pyspark.sql import DataFrame, SparkSession

from curbside.analytics import flow, routes
from curbside.fleets import YELLOW
from curbside.models import clustering
from curbside.plans.views import TripViews


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their daily demand profile."""
    return clustering.cluster_zones(
        clustering.zone_profiles(TripViews(spark, data_dir).mart_rows)
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by their stationary probability in a Markov chain of pickup-to-dropoff transitions."""
    return flow.zone_flow_rank(TripViews(spark, data_dir).fact)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fleet's monthly and year-to-date distinct route counts."""
    return routes.distinct_routes(TripViews(spark, data_dir).fact)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.2% of their fleet's trips."""
    return routes.heavy_hitter_routes(TripViews(spark, data_dir).fact)
