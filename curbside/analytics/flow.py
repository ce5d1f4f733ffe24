"""PageRank over the route graph: the long-run distribution of cabs if each trip started at the last dropoff."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from curbside.analytics.routes import ROUTE
from curbside.execution import union_all
from curbside.operators.scopes import REPORTING_YEAR, Period, filter_trips
from curbside.sources.scratch import materialize

_ITERATIONS_PER_JOB = 8


def zone_flow_rank(
    fact: DataFrame,
    period: Period = REPORTING_YEAR,
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Compute each zone's pickup count, dropoff count and PageRank, accurate to about `tolerance`.

    With probability `damping` a cab follows one of its zone's outgoing trips; otherwise, or from a zone with no
    pickups, it teleports to a random zone. Trips are reduced to counts per route, so the graph scales with zones
    rather than trips. Ranks are computed by power iteration, with one join against that graph per iteration.
    """
    route_counts = (
        filter_trips(fact, period).groupBy(*ROUTE).agg(count("*").alias("trips"))
    )
    routes = materialize(route_counts, "routes")
    unpivot_expr = "stack(2, pu_location_id, trips, 0L, do_location_id, 0L, trips) AS (location_id, began, ended)"
    zones = (
        routes.selectExpr(unpivot_expr)
        .groupBy("location_id")
        .agg(F.sum("began").alias("pickups"), F.sum("ended").alias("dropoffs"))
    )
    ranks = _compute_stationary_distribution(
        materialize(_build_transitions(routes, zones, damping), "moves"),
        damping,
        tolerance,
    )
    return zones.join(ranks, "location_id")


def _required_iterations(contraction_factor: float, tolerance: float) -> int:
    """Bound the iteration count: L1 error starts at 2 or less and scales by at most `contraction_factor` per step."""
    return math.ceil(math.log(tolerance / 2, contraction_factor))


def _build_transitions(
    routes: DataFrame, zones: DataFrame, damping: float
) -> DataFrame:
    """Build the transition matrix as rows of `state`, `next_state` and probability (`chance`).

    Teleportation goes through a hub node (the null state). This needs two transitions per zone instead of one
    per zone pair and preserves the zones' relative probabilities.
    """
    zone = col("location_id")
    hub = lit(None).cast("bigint")
    outgoing_routes = routes.join(
        zones.select(zone.alias("pu_location_id"), "pickups"), "pu_location_id"
    )
    transition_dfs = [
        outgoing_routes.select(*ROUTE, damping * col("trips") / col("pickups")),
        zones.select(zone, hub, when(col("pickups") > 0, 1 - damping).otherwise(1.0)),
        zones.select(hub, zone, lit(damping / max(zones.count(), 1))),
        zones.sparkSession.range(1, numPartitions=1).select(hub, hub, lit(1 - damping)),
    ]
    return union_all(df.toDF("state", "next_state", "chance") for df in transition_dfs)


def _compute_stationary_distribution(
    transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration from the hub, materializing periodically to limit recomputation after executor loss."""
    ranks = transitions.filter("state IS NULL").selectExpr(
        "next_state AS location_id", "chance AS share"
    )
    contraction_factor = damping**_ITERATIONS_PER_JOB
    for _ in range(_required_iterations(contraction_factor, tolerance)):
        prev_ranks = ranks
        ranks = materialize(
            _apply_transitions(ranks, transitions, _ITERATIONS_PER_JOB), "flow-shares"
        )
        if (
            _l1_distance(prev_ranks, ranks)
            * contraction_factor
            / (1 - contraction_factor)
            < tolerance
        ):
            break
    zone_ranks = ranks.filter("location_id IS NOT NULL")
    total = zone_ranks.agg(F.sum("share")).first()[0]
    return zone_ranks.select("location_id", (col("share") / total).alias("flow_share"))


def _apply_transitions(
    ranks: DataFrame, transitions: DataFrame, num_iterations: int
) -> DataFrame:
    for _ in range(num_iterations):
        contributions = ranks.join(transitions, expr("location_id <=> state"))
        by_destination = contributions.groupBy(col("next_state").alias("location_id"))
        ranks = by_destination.agg(expr("sum(share * chance) AS share"))
    return ranks


def _l1_distance(left: DataFrame, right: DataFrame) -> float:
    signed_ranks = left.union(right.selectExpr("location_id", "-share"))
    deltas = signed_ranks.groupBy("location_id").agg(F.sum("share").alias("change"))
    return deltas.agg(F.sum(F.abs("change"))).first()[0]
