"""Weighted PageRank on an undirected bipartite graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnhouse.operators.relations import lookup
from kilnhouse.session import materialize, create_session_folder

DAMPING = 0.85
CHECKPOINT_INTERVAL = 5


def bipartite_page_rank(
    edges: DataFrame, node_column: str, neighbour_column: str, iterations: int = 20
) -> DataFrame:
    """Return the `score`, degree (`neighbours`) and weighted degree (`strength`) of each node in `node_column`.

    `edges` has one row per node pair with its `weight`. Scores start at 1 and are updated
    synchronously. Each side's scores depend only on the other side's previous scores, so each iteration
    computes only the side that the next one needs, which halves the work. The edges of a high-degree
    node are split across tasks in the join and aggregated map-side.
    """
    folder = create_session_folder(edges.sparkSession, "page-rank")
    edges = materialize(edges, folder)
    src, dst = (
        (neighbour_column, node_column)
        if iterations % 2
        else (node_column, neighbour_column)
    )
    degrees = [F.count("*").alias("neighbours"), F.sum("weight").alias("strength")]
    score = (1 - DAMPING + DAMPING * F.expr("sum(weight * offer)")).alias("score")

    nodes = edges.groupBy(src).agg(F.lit(1.0).alias("score"), *degrees)
    for iteration in range(iterations):
        contributions = nodes.selectExpr(src, "score / strength AS offer")
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            contributions = materialize(contributions, folder)
        nodes = lookup(edges, contributions, [src]).groupBy(dst).agg(score, *degrees)
        src, dst = dst, src
    return nodes
