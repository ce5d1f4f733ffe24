"""Queries for market structure, revenue, the annual report and the dashboard extract."""

from pyspark.sql import DataFrame, SparkSession

from curbside.analytics import dashboard, market
from curbside.fleets import YELLOW
from curbside.plans.publishing import build_warehouse
from curbside.plans.reporting import write_annual_report
from curbside.plans.views import TripViews
from curbside.plans.warehouse import scratch_warehouse
from curbside.sources.dataset import Dataset
from curbside.sources.scratch import new_scratch_path
from curbside.sources.table import publish


def monthly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's monthly trip count, revenue, average fare, average distance and congestion-fee share."""
    return market.monthly_market(TripViews(spark, data_dir).mart_rows)


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's trip count and share of the year's total trips."""
    return market.market_share(TripViews(spark, data_dir).mart_rows)


def cbd_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of yellow trips that paid the congestion fee and its change over time."""
    return market.cbd_share_trend(
        market.monthly_market(TripViews(spark, data_dir, [YELLOW]).mart_rows)
    )


def fare_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each fleet's average fare and congestion-fee share over the year."""
    return market.fare_period_change(monthly_market(spark, data_dir))


def borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and average fare per fleet and pickup borough, ranked by volume and by fare."""
    views = TripViews(spark, data_dir)
    return market.borough_revenue(views.mart_rows, views.zones)


def zone_revenue_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth per pickup zone, ranked within each month."""
    views = TripViews(spark, data_dir)
    return market.zone_revenue_growth(views.mart_rows, views.zones)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's share of a fleet's trips, pivoted by fleet."""
    return market.payment_mix(TripViews(spark, data_dir).fact)


def revenue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue into fares, tips, tolls, congestion fees and other fees."""
    return market.revenue_components(TripViews(spark, data_dir).fact)


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard metrics for every combination of fleet, month and borough."""
    views = TripViews(spark, data_dir)
    extract_df = dashboard.dashboard_extract(views.fact, views.zones)
    return publish(
        extract_df, new_scratch_path(spark, "dashboard"), "dashboard_extract"
    )


def annual_market_report(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Build a warehouse, write the annual report from it, and return the report's key metrics."""
    warehouse = scratch_warehouse(spark)
    dataset = Dataset(spark, data_dir)
    build_warehouse(warehouse, dataset.raw(), dataset.zone_lookup())
    return write_annual_report(
        warehouse, year, new_scratch_path(spark, "annual-report")
    )
