"""Exact set-overlap join using prefix filtering.

Members are sorted by frequency, and each set is indexed by a prefix that omits its last few members.
Two sets with enough overlap still share prefix members (Wang, Li and Feng, "Can We Beat
the Prefix Filtering?", SIGMOD 2012), and suffix members are checked during verification. The most
frequent members therefore generate no candidate pairs, and a salted join handles any other frequent member.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnhouse.operators.ranking import get_top_n_per_group
from kilnhouse.operators.relations import join_in_blocks, lookup
from kilnhouse.session import materialize


def find_overlapping_sets(memberships: DataFrame, min_overlap: int) -> DataFrame:
    """Find pairs of sets sharing at least `min_overlap` members, given distinct, non-null (set id, member) rows.

    Each pair is returned once, with the smaller `id`, the `other` id and the overlap size in `common`.
    """
    if min_overlap < 1:
        raise ValueError("sets must be asked to share at least one member")
    memberships = memberships.toDF("id", "member")
    # Use one less than the maximum suffix length, unless that empties it: candidates then need two matches, rare by chance.
    suffix_length = min(min_overlap - 1, max(min_overlap - 2, 1))

    frequencies = memberships.groupBy("member").count()
    ranked = materialize(
        lookup(memberships, frequencies, ["member"]).selectExpr(
            "id", "struct(count, member) AS rank"
        )
    )
    suffixes = materialize(
        get_top_n_per_group(ranked, ["id"], [F.desc("rank")], min_overlap)
        .groupBy("id")
        .agg(
            F.expr(
                f"collect_list(if(place <= {suffix_length}, rank.member, NULL)) AS unindexed"
            ),
            F.expr(f"max(if(place > {suffix_length}, rank, NULL)) AS last_indexed"),
            F.max("place").alias("places"),
        )
        .filter(F.col("places") == min_overlap)
    )
    prefix_index = materialize(
        ranked.join(suffixes, "id")
        .filter("rank <= last_indexed")
        .selectExpr("rank.member", "struct(last_indexed, id) AS one")
    )

    # Order each pair by prefix end, so every shared member in the first set's prefix is also in the second's.
    candidates = (
        join_in_blocks(
            prefix_index, prefix_index.withColumnRenamed("one", "two"), ["member"]
        )
        .filter("one < two")
        .groupBy(F.col("one.id").alias("id"), F.col("two.id").alias("other"))
        .agg(F.count("*").alias("met"))
        .filter(F.col("met") + suffix_length >= min_overlap)
    )
    return (
        candidates.join(suffixes, "id")
        .select("id", "other", "met", F.explode_outer("unindexed").alias("member"))
        .join(
            memberships.selectExpr("id AS other", "member", "true AS held"),
            ["other", "member"],
            "left",
        )
        .groupBy("id", "other")
        .agg((F.max("met") + F.count("held")).alias("common"))
        .filter(F.col("common") >= min_overlap)
        .selectExpr("least(id, other) AS id", "greatest(id, other) AS other", "common")
    )
