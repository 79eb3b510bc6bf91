"""Change detection for warehouse tables, based on a watermark.

A watermark is a date. A row has changed if its `load_dttm` is strictly after midnight at the start
of that date. An order has changed if its fact row or any of its three dimension rows has changed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    ENTITIES,
    ORDER,
    PRODUCT,
    Entity,
)
from kilnhouse.functions.dates import (
    completion_days,
    month_start,
    period,
    timestamp_ntz_literal,
)
from kilnhouse.operators.narrowing import broadcast_if_short, is_small_count
from kilnhouse.operators.relations import lookup, union_all
from kilnhouse.plans.star import Star, load_time
from kilnhouse.session import materialize


def is_changed_since(watermark: date, *entities: Entity) -> Column:
    """Return a predicate matching joined rows where any of the entities was loaded after the watermark."""
    return F.greatest(F.lit(None), *map(load_time, entities)) > timestamp_ntz_literal(
        watermark
    )


def _is_loaded_after(watermark: date) -> Column:
    return F.col("load_dttm") > timestamp_ntz_literal(watermark)


def get_changed_members(star: Star, watermark: date) -> DataFrame:
    """Return one row per changed dimension row, with its ID in that dimension's ID column."""
    id_dfs = (
        star[dimension].filter(_is_loaded_after(watermark)).select(dimension.id)
        for dimension in DIMENSIONS
    )
    return union_all(id_dfs, allow_missing=True)


def changed_orders(star: Star, watermark: date) -> DataFrame:
    """Return the changed orders with all their dimension columns.

    Each scan filters on its own `load_dttm`, and only changed facts are joined to the dimensions.
    Changed member IDs are materialized first so their size is known and, for a small set, Spark can
    select their older facts without a shuffle. If no member changed, older facts are not read.
    A large set would shuffle the facts twice per dimension, so all facts are instead joined once and filtered.
    """
    is_changed = _is_loaded_after(watermark)
    changed_members = materialize(get_changed_members(star, watermark))
    member_count = changed_members.count()
    if not is_small_count(member_count):
        return star.orders().filter(is_changed_since(watermark, *ENTITIES))
    changed_facts = star.facts.filter(is_changed)
    if member_count:
        older_facts = star.facts.filter(~is_changed)
        for id_column in changed_members.columns:
            changed_ids = changed_members.selectExpr(
                id_column, f"true AS fresh_{id_column}"
            ).dropna()
            older_facts = older_facts.join(
                broadcast_if_short(changed_ids, member_count), id_column, "left"
            )
        has_changed_member = F.coalesce(
            *(f"fresh_{id_column}" for id_column in changed_members.columns)
        )
        changed_facts = changed_facts.unionByName(
            older_facts.filter(has_changed_member).select(*changed_facts.columns)
        )
    return star.with_facts(changed_facts).orders()


def get_delta_load_times(star: Star, watermark: date) -> DataFrame:
    """Return each changed order's customer and latest load times, for `count_changed_orders` and `next_watermark`."""
    return changed_orders(star, watermark).select(
        "customer_id",
        F.lit(1).alias("delta_orders"),
        F.greatest(*map(load_time, DIMENSIONS)).alias("members_loaded"),
        F.greatest(*map(load_time, ENTITIES)).alias("latest_load_dttm"),
    )


def order_detail_columns() -> list[Column | str]:
    """Return the columns of a joined order that are used to build the report."""
    return [
        "order_id",
        *schemas.CUSTOMER_COLUMNS.names,
        "product_id",
        "product_price",
        "product_type",
        "craftsman_id",
        "order_status",
        completion_days().alias("diff_order_date"),
        period().alias("report_period"),
    ]


def get_order_delta(star: Star, mart_df: DataFrame, watermark: date) -> DataFrame:
    """Return one row per changed order; `exist_customer_id` is set if the customer is already in the mart."""
    mart_customers = (
        mart_df.select("customer_id")
        .distinct()
        .withColumn("exist_customer_id", F.col("customer_id"))
    )
    return lookup(
        changed_orders(star, watermark), mart_customers, ["customer_id"], "left"
    ).select(
        *order_detail_columns(),
        "exist_customer_id",
        F.col(load_time(ORDER)).alias("fact_load_dttm"),
        F.col(load_time(CRAFTSMAN)).alias("craftsman_load_dttm"),
        F.col(load_time(CUSTOMER)).alias("customers_load_dttm"),
        F.col(load_time(PRODUCT)).alias("products_load_dttm"),
    )


def get_affected_customers(star: Star, watermark: date) -> DataFrame:
    """Return one row per customer with a changed order, with change counts by cause and full-history totals.

    Orders are aggregated per customer before the customer dimension is joined. If the customer
    row changed, all of that customer's orders count as changed.
    """
    customer_counts = (
        star.joined(CRAFTSMAN, PRODUCT)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("history_orders"),
            F.count_distinct(month_start()).alias("history_months"),
            F.count_if(is_changed_since(watermark, ORDER, CRAFTSMAN, PRODUCT)).alias(
                "changed_orders"
            ),
            F.count_if(is_changed_since(watermark, ORDER)).alias("by_fact"),
            F.count_if(is_changed_since(watermark, CRAFTSMAN)).alias("by_craftsman"),
            F.count_if(is_changed_since(watermark, PRODUCT)).alias("by_product"),
        )
    )
    customer_changed = is_changed_since(watermark, CUSTOMER)
    return (
        customer_counts.join(star.joinable(CUSTOMER), "customer_id")
        .select(
            "customer_id",
            F.when(customer_changed, F.col("history_orders"))
            .otherwise(F.col("changed_orders"))
            .alias("delta_orders"),
            "by_fact",
            "by_craftsman",
            "by_product",
            F.when(customer_changed, F.col("history_orders"))
            .otherwise(0)
            .alias("by_customer"),
            "history_orders",
            "history_months",
        )
        .filter(F.col("delta_orders") > 0)
    )


def count_changed_orders() -> Column:
    """Return an aggregate expression for the number of changed orders."""
    return F.zeroifnull(F.sum("delta_orders"))


def next_watermark(run_date: date) -> Column:
    """Return an aggregate expression for the latest dimension load date of a run's orders, or `run_date` if none."""
    return F.coalesce(F.to_date(F.max("members_loaded")), F.lit(run_date))
