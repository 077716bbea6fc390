"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and even a long chain converges in a logarithmic number of steps. High-degree nodes are
reduced by partial aggregation, and the skew joins avoid shuffling their edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.folders import materialize
from barsignal.operators.lookups import skew_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Edges are undirected and may be duplicated; self-loops and edges with
    a null endpoint are ignored.
    """
    valid_edges = edge_list.toDF("a", "b").where("a != b")
    edges = valid_edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    while True:
        edges = materialize(edges.distinct(), "components")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_col)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    joined = skew_join(edges, _min_neighbours(edges, "node"), ["node"])
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_larger) AND count(*) > 1 AS is_inner"))
        .where("is_inner")
        .isEmpty()
    )
