"""Connected components.

Uses the alternating large-star and small-star operations of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). The number of iterations grows with the logarithm of the longest path,
and the edge count never increases. Each node's minimum neighbour is aggregated and joined
back, so no task has to collect all neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnhouse.operators.relations import lookup
from kilnhouse.session import materialize, create_session_folder


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots and nodes that have only self-loops are omitted from the result.
    """
    folder = create_session_folder(edges.sparkSession, "components")
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    edges = materialize(oriented_edges.filter("node > root").distinct(), folder)
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), folder)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return lookup(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_edges = lookup(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
    return new_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_lesser)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(has_lesser) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
