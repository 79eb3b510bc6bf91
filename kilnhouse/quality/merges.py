"""Dry-run audits that report merge conflicts and pending changes without running the merges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnhouse.entities import ORDER, ORDER_NATURAL_KEY, Dimension
from kilnhouse.functions.status import status_to_stage
from kilnhouse.operators.relations import lookup
from kilnhouse.operators.upsert import deduplicate_by_key
from kilnhouse.plans.keys import (
    MEMBER_KEY,
    extract_order_members,
    staged_facts,
    get_stored_members,
)
from kilnhouse.plans.star import Star
from kilnhouse.plans.validation import has_complete_keys


def find_member_conflicts(staged_df: DataFrame, star: Star) -> DataFrame:
    """Return the natural keys of dimension members staged with two or more distinct sets of attributes."""

    def build_variant_columns(dimension: Dimension) -> list[Column]:
        return [
            F.array(
                *(F.col(name).cast("string") for name in dimension.attributes)
            ).alias("variant")
        ]

    conflicts_df = (
        extract_order_members(staged_df, build_variant_columns)
        .groupBy(*MEMBER_KEY)
        .agg(
            F.count_distinct("variant").alias("variants"),
            F.count("*").alias("staged_rows"),
        )
        .filter("variants > 1")
    )
    stored_counts_df = get_stored_members(star).groupBy(*MEMBER_KEY).count()
    # Use a null-safe join: only product keys include a price, so it is null on both sides for craftsmen and customers.
    join_condition = [
        conflicts_df[name].eqNullSafe(stored_counts_df[name]) for name in MEMBER_KEY
    ]
    return conflicts_df.join(stored_counts_df, join_condition, "left").select(
        conflicts_df["*"], F.zeroifnull("count").alias("stored_rows")
    )


def find_order_collisions(staged_df: DataFrame) -> DataFrame:
    """Return the natural keys shared by multiple staged orders, with the order state that the merge would keep."""
    return (
        staged_df.filter(has_complete_keys())
        .groupBy(*ORDER_NATURAL_KEY, *ORDER.attributes)
        .count()
        .groupBy(*ORDER_NATURAL_KEY)
        .agg(
            F.sum("count").alias("staged_rows"),
            F.count("*").alias("states"),
            F.max(ORDER.state()).alias("kept"),
        )
        .filter("staged_rows > 1")
        .select(
            *ORDER_NATURAL_KEY,
            "staged_rows",
            "states",
            "kept.order_status",
            "kept.order_completion_date"
        )
    )


def count_status_transitions(incoming_df: DataFrame, star: Star) -> DataFrame:
    """Count existing orders by the status transition the fact merge would apply, and label its direction."""
    deduplicated_df = deduplicate_by_key(staged_facts(incoming_df, star), ORDER)
    transitions_df = (
        lookup(star.facts, deduplicated_df, ORDER.key)
        .selectExpr("order_status AS old_status", "incoming.order_status AS new_status")
        .groupBy("old_status", "new_status")
        .agg(F.count("*").alias("count_order"))
    )
    old_stage = status_to_stage("old_status")
    new_stage = status_to_stage("new_status")
    direction = (
        F.when(F.equal_null("old_status", "new_status"), "same")
        .when(F.least(old_stage, new_stage) == 0, "other")
        .when(new_stage > old_stage, "forward")
        .otherwise("backward")
    )
    return transitions_df.select(
        "old_status", "new_status", direction.alias("direction"), "count_order"
    )
