"""Analytics on the fact table and its marts: market structure, demand, fares, tipping and routes.

Each query first reduces trips with a partial aggregation. Window and ranking functions run only on the
aggregated rows, whose count scales with the number of dates and zones rather than with trip volume.
"""
