"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only a node's minimum neighbour, so adjacency lists are never collected, and the number of
iterations grows logarithmically with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import spread_join
from starmart.sources.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each connected `node` with its `component`, identified by the component's minimum node."""
    endpoints = f"{src_col}, {dst_col}"
    edges = materialize(
        df.selectExpr(
            f"greatest({endpoints}) AS high", f"least({endpoints}) AS low"
        ).where("high != low")
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.selectExpr("low", "low").distinct()
    return edges.toDF("node", "component").union(roots)


def _min_lower_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if it has one."""
    joined_df = spread_join(edges, _min_lower_neighbour(edges, "low"), "low", "left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    joined_df = spread_join(edges, _min_lower_neighbour(edges, "high"), "high")
    return joined_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    node_roles = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    unconverged_df = (
        node_roles.groupBy("node")
        .agg(F.expr("bool_or(hangs) AND count(*) > 1 AS tangled"))
        .where("tangled")
    )
    return unconverged_df.count() == 0
