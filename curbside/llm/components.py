"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from curbside.llm.frames import materialize_compacted


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, map each `node` to `root`, the smallest node in its component. Roots have no row.

    In each iteration, a node's parent is its smallest neighbour with a lower ID. The edge to the parent is
    redirected to the grandparent (pointer jumping), halving the depth of every tree. Other edges are redirected
    to their endpoints' parents. The edge count never grows, and each component converges to a star.

    Every iteration is materialized, so losing an executor recomputes only that iteration. Joining materialized
    tables also lets adaptive query execution split the skewed partitions of high-degree nodes.
    """
    edges = _materialize_edges(input_edges, col("a"), col("b"))
    while True:
        parents = _materialize_parents(edges)
        if parents.filter(col("degree") > 1).isEmpty():
            return parents.select("node", col("parent").alias("root"))
        high_parents = parents.select(
            col("node").alias("high"), col("parent").alias("high_parent")
        )
        low_parents = parents.select(
            col("node").alias("low"), col("parent").alias("low_parent")
        )
        edges = _materialize_edges(
            edges.join(high_parents, "high").join(low_parents, "low", "left"),
            when(col("low") == col("high_parent"), col("high")).otherwise(
                col("high_parent")
            ),
            coalesce("low_parent", "low"),
        )


def _materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return materialize_compacted(edges.distinct(), "component-edges")


def _materialize_parents(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), count("*").alias("degree")
    )
    return materialize_compacted(
        nodes.filter(col("parent") < col("node")), "component-parents"
    )
