"""Build the annual report on data quality, market structure, demand, fares and tipping."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.analytics import demand, market, tipping
from curbside.execution import run_concurrently
from curbside.operators.audits import dq_period_totals
from curbside.operators.scopes import Period
from curbside.plans.warehouse import Warehouse
from curbside.sources.scratch import materialize
from curbside.sources.table import publish


def _fleet_value_sql(fleet: str, column: str) -> str:
    return f"max(if(taxi_type = '{fleet}', {column}, NULL))"


# SQL expressions for the headline metrics, keyed by source report table.
_HEADLINE_METRICS = {
    "dq_period_totals": {
        "yellow_rejection_rate_pct": _fleet_value_sql("yellow", "rejection_rate_pct"),
        "green_rejection_rate_pct": _fleet_value_sql("green", "rejection_rate_pct"),
    },
    "market_share": {
        "yellow_trip_count": _fleet_value_sql("yellow", "trips"),
        "green_trip_count": _fleet_value_sql("green", "trips"),
        "green_share_pct": _fleet_value_sql("green", "share_pct"),
    },
    "demand_peak_trough": {
        "peak_hour": "max(peak_hour)",
        "trough_hour": "max(trough_hour)",
    },
    "fare_period_change": {
        "fare_change_pct": _fleet_value_sql("yellow", "fare_change_pct"),
        "cbd_change_points": _fleet_value_sql("yellow", "cbd_change_points"),
    },
    "tip_by_fleet": {
        "yellow_avg_tip_pct": _fleet_value_sql("yellow", "avg_tip_pct"),
        "green_avg_tip_pct": _fleet_value_sql("green", "avg_tip_pct"),
    },
    "tip_extremes": {
        "lowest_tip_hour": _fleet_value_sql("yellow", "lowest_tip_hour"),
        "highest_tip_hour": _fleet_value_sql("yellow", "highest_tip_hour"),
    },
    "tip_by_borough": {
        "top_zero_tip_borough": "min_by(borough, struct(-zero_tip_pct, borough))",
        "top_zero_tip_pct": "max(zero_tip_pct)",
    },
}


def write_annual_report(warehouse: Warehouse, year: int, output_dir: str) -> DataFrame:
    """Write the year's report tables to `output_dir` and return one row of headline metrics.

    Most tables come from the marts. The fact table is scanned twice, for payment types and for tips.
    Each source table's files are listed once, up front, so all metrics reflect the same snapshot.
    """
    period = Period.of_year(year)
    fact, zones, daily, hourly, dq_summary, dq_reasons = (
        table.read()
        for table in (
            warehouse.fact,
            warehouse.zones,
            warehouse.daily,
            warehouse.hourly,
            warehouse.dq_summary,
            warehouse.dq_reasons,
        )
    )
    monthly = market.monthly_market(daily, period)
    tip_aggregates = materialize(tipping.tip_cells(fact, zones, period), "tip-cells")
    tables = {
        "dq_period_totals": dq_period_totals(dq_summary, period),
        "dq_rejection_reasons": dq_reasons,
        "monthly_market": monthly,
        "market_share": market.market_share(daily, period),
        "fare_period_change": market.fare_period_change(monthly),
        "demand_heatmap": demand.demand_heatmap(hourly, period=period),
        "demand_peak_trough": demand.peak_and_trough(hourly, period=period),
        "borough_revenue": market.borough_revenue(daily, zones, period),
        "payment_mix": market.payment_mix(fact, period),
        "tip_cube": tipping.tip_cube(tip_aggregates),
        "tip_by_fleet": tipping.tip_by_fleet(tip_aggregates),
        "tip_by_time": tipping.tip_by_time(tip_aggregates),
        "tip_extremes": tipping.tip_extremes(tip_aggregates),
        "tip_by_borough": tipping.tip_by_borough(tip_aggregates),
    }
    return compute_headline_metrics(publish_tables(tables, output_dir))


def publish_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write tables to `output_dir` concurrently and return the published DataFrames by name."""
    spark = next(iter(tables.values())).sparkSession
    published = run_concurrently(
        spark, *(partial(publish, df, output_dir, name) for name, df in tables.items())
    )
    return dict(zip(tables, published, strict=True))


def compute_headline_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exactly one row of metrics from the report tables. A metric is null if its source row is missing."""
    metric_dfs = [
        tables[table].selectExpr(
            *(f"{expr} AS {name}" for name, expr in metrics.items())
        )
        for table, metrics in _HEADLINE_METRICS.items()
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
