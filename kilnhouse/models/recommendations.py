"""Recommend craftsmen that a customer has not ordered from yet.

Two craftsmen are related when a customer's first orders from them are consecutive. This yields one
pair per craftsman in the customer's history, whereas generating all pairs would be quadratic for a
wholesale buyer. Each craftsman is assigned to the cluster (`circle`) of their most similar
craftsman. A candidate's score is the number of craftsmen in its cluster that the customer has ordered
from, multiplied by its share of the cluster's buyers. Remaining candidates are ranked by popularity.

The ranking within a cluster is the same for every customer. A customer who has ordered from n of its
craftsmen therefore needs only its top n + k scored, so the result is exact although most candidates are pruned.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.entities import ORDER
from kilnhouse.operators.components import find_connected_components
from kilnhouse.operators.numbering import with_running_totals
from kilnhouse.operators.ranking import most_frequent_value, get_top_n_per_group
from kilnhouse.operators.relations import lookup
from kilnhouse.session import materialize, scratch_folder, create_session_folder
from kilnhouse.sources.parquet import read_table
from kilnhouse.sources.table import save

CUTOFF = date(2024, 7, 1)
TOP_K = 5
# Smoothing term that shrinks buyer shares in clusters with few buyers.
PRIOR_BUYERS = 5
# Global cluster containing every craftsman. Its weight is so small that it only breaks ties.
EVERYONE, EVERYONE_WEIGHT = "everyone", 1e-18


def write_recommendations(
    orders: DataFrame, path: str, top_k: int = TOP_K
) -> DataFrame:
    """Write and return up to `top_k` recommendations per customer, excluding craftsmen already ordered from."""
    first_orders = orders.groupBy("customer_id", "craftsman_id").agg(
        F.min("order_created_date").alias("first_order")
    )
    with scratch_folder(orders.sparkSession, "recommendations") as scratch:
        interactions = materialize(first_orders, scratch)
        rankings = materialize(rank_craftsmen_by_cluster(interactions), scratch)
        # Generate ranks in chunks to avoid one huge array for a customer with millions of interactions.
        candidate_ranks = (
            interactions.join(rankings, "craftsman_id")
            .groupBy("customer_id", "circle")
            .agg(F.count("*").alias("visits"), (F.count("*") + top_k).alias("depth"))
            .selectExpr("*", "explode(sequence(1L, depth, 1000L)) AS step")
            .selectExpr(
                "*", "explode(sequence(step, least(step + 999, depth))) AS rank"
            )
        )
        scored = candidate_ranks.join(rankings, ["circle", "rank"]).selectExpr(
            "customer_id", "craftsman_id", "visits * share"
        )
        excluded = interactions.select(
            "customer_id", "craftsman_id", F.lit(float("-inf")).alias("score")
        )
        candidates = (
            excluded.union(scored)
            .groupBy("customer_id", "craftsman_id")
            .agg(F.sum("score").alias("score"))
        )
        order_by = [F.desc("score"), F.asc("craftsman_id")]
        recommendations = get_top_n_per_group(
            candidates.filter("score > 0"), ["customer_id"], order_by, top_k
        )
        return save(
            recommendations.select("customer_id", "place", "craftsman_id"), path
        )


def craftsman_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Recommend up to five craftsmen per customer based on orders created before `cutoff`."""
    history = read_table(spark, data_dir, ORDER.table).filter(
        F.col("order_created_date") < cutoff
    )
    folder = keep_in or create_session_folder(spark, "recommendations")
    return write_recommendations(history, f"{folder}/craftsman_recommendations")


def get_consecutive_pairs(interactions: DataFrame) -> DataFrame:
    """Pair each craftsman after a customer's first with the previous one (`before`). Scales to any history size."""
    order_by = [F.col("first_order"), F.col("craftsman_id")]
    numbered = with_running_totals(
        interactions, order_by, {"turn": F.lit(1)}, group=["customer_id"]
    )
    previous = numbered.selectExpr(
        "customer_id", "turn + 1 AS turn", "craftsman_id AS before"
    )
    return numbered.join(previous, ["customer_id", "turn"]).select(
        "customer_id", "before", "craftsman_id"
    )


def rank_craftsmen_by_cluster(interactions: DataFrame) -> DataFrame:
    """Return each craftsman's `rank` and buyer `share` in their own cluster (`circle`) and in the global one."""
    components = find_connected_components(
        _find_most_similar_craftsmen(interactions)
    ).withColumnRenamed("node", "craftsman_id")
    members = (
        interactions.groupBy("craftsman_id")
        .agg(F.count("*").alias("buyers"))
        .join(components, "craftsman_id", "left")
        .selectExpr(
            "*",
            f"explode(array(string(coalesce(root, craftsman_id)), '{EVERYONE}')) AS circle",
        )
    )
    ranked = with_running_totals(
        members,
        [F.desc("buyers"), F.asc("craftsman_id")],
        {"rank": F.lit(1)},
        ["circle"],
    )
    cluster_totals = members.groupBy("circle").agg(F.sum("buyers").alias("all_buyers"))
    share_expr = f"if(circle = '{EVERYONE}', {EVERYONE_WEIGHT}D, 1D) * buyers / (all_buyers + {PRIOR_BUYERS}) AS share"
    return lookup(ranked, cluster_totals, ["circle"]).selectExpr(
        "circle", "craftsman_id", "rank", share_expr
    )


def _find_most_similar_craftsmen(interactions: DataFrame) -> DataFrame:
    """Find each craftsman's nearest neighbour, down-weighting very active customers and very popular craftsmen."""
    edges = materialize(
        lookup(
            get_consecutive_pairs(interactions),
            interactions.groupBy("customer_id").count(),
            ["customer_id"],
        )
        .selectExpr(
            "stack(2, craftsman_id, before, before, craftsman_id) AS (craftsman_id, other)",
            "count",
        )
        .groupBy("craftsman_id", "other")
        .agg(F.expr("sum(CAST(1 / sqrt(count) AS decimal(8, 7))) AS weight"))
    )
    totals = edges.groupBy("other").agg(F.sum("weight").alias("total"))
    similarities = lookup(edges, totals, ["other"]).withColumn(
        "closeness", F.expr("weight / sqrt(1 + total)")
    )
    return similarities.groupBy("craftsman_id").agg(
        most_frequent_value("other", "closeness").alias("closest")
    )
