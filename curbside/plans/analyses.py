"""Registry of predefined analyses. Each reads the smallest stored table that has the data it needs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from curbside.analytics import demand, fares, flow, market, outliers, routes, tipping
from curbside.analytics.cleaning_bias import cleaning_bias
from curbside.operators.quality import flagged_trips
from curbside.plans.warehouse import Warehouse

Analysis = Callable[[Warehouse], DataFrame]

ANALYSES: dict[str, Analysis] = {
    "rolling_7day_demand_by_borough": lambda w: demand.rolling_demand(
        w.daily.read(), w.zones.read()
    ),
    "zone_revenue_mom_growth": lambda w: market.zone_revenue_growth(
        w.daily.read(), w.zones.read()
    ),
    "check_series_gaps": lambda w: demand.demand_gaps(w.daily.read(), w.calendar),
    "hourly_demand_spikes": lambda w: demand.demand_spikes(w.hourly.read(), w.calendar),
    "tipping_patterns_by_hour_dow": lambda w: tipping.tipping_patterns(
        w.fact.read(), w.calendar
    ),
    "revenue_components": lambda w: market.revenue_components(
        w.fact.read(), w.calendar
    ),
    "fare_anomaly_zscore": lambda w: outliers.fare_anomalies(w.fact.read()),
    "fare_outliers_iterated": lambda w: outliers.sigma_clipped_outliers(w.fact.read()),
    "airport_fare_effect": lambda w: fares.airport_fare_effect(
        w.fact.read(), w.zones.read(), w.calendar
    ),
    "like_for_like_fare_index": lambda w: fares.like_for_like_index(
        w.fact.read(), w.calendar
    ),
    "cleaning_bias_report": lambda w: cleaning_bias(
        flagged_trips(w.raw_rows(), w.rules), w.calendar
    ),
    "approx_trip_quantiles": lambda w: fares.trip_quantiles(
        w.fact.read(), w.zones.read(), w.calendar
    ),
    "approx_distinct_routes": lambda w: routes.distinct_routes(
        w.fact.read(), w.calendar
    ),
    "approx_heavy_routes": lambda w: routes.heavy_hitter_routes(
        w.fact.read(), w.calendar
    ),
    "zone_flow_rank": lambda w: flow.zone_flow_rank(w.fact.read(), w.calendar),
}
