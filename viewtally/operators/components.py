"""Connected components of a graph of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.scaling import materialise


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest ``root`` in its component, given edges from a ``node`` to a smaller ``root``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and even a chain converges in about log(n) iterations. A node's
    edges are only aggregated and joined, never collected, so components can be arbitrarily large.
    """
    edges = materialise(edges.distinct())
    while not _has_converged(edges):
        edges = materialise(_small_star(_large_star(edges)).distinct())
    return edges


def _get_min_roots(edges: DataFrame) -> DataFrame:
    """Return the smallest root of each node.

    The result is materialised because AQE only splits the skewed side of a join if the other side has no aggregate.
    """
    return materialise(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that one."""
    return edges.join(_get_min_roots(edges), "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (member, points_down)")
    role_counts = endpoints.groupBy("member").agg(
        F.expr("sum(points_down) + max(1 - points_down) AS roles")
    )
    return not role_counts.filter("roles > 1").count()
