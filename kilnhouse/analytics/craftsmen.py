"""Craftsman revenue and ranking reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import CRAFTSMAN, CUSTOMER, ORDER, PRODUCT
from kilnhouse.functions.dates import completion_days, month_start, period
from kilnhouse.functions.money import platform_share, total
from kilnhouse.functions.status import status_counts
from kilnhouse.operators.numbering import with_running_totals
from kilnhouse.operators.page_rank import bipartite_page_rank
from kilnhouse.operators.percentiles import with_cumulative_counts
from kilnhouse.operators.ranking import most_frequent_value
from kilnhouse.operators.relations import alias_columns, shared
from kilnhouse.plans.report import median_days
from kilnhouse.plans.star import Star, read_product_orders
from kilnhouse.session import create_session_folder
from kilnhouse.sources.parquet import read_table
from kilnhouse.sources.table import save


def write_craftsman_report(star: Star, path: str) -> DataFrame:
    """Write and return each craftsman's monthly revenue, platform fee, completion time and order counts."""
    group_cols = ["craftsman_id", "month"]
    order_lines = star.joined(CUSTOMER, PRODUCT).select(
        "order_id",
        "craftsman_id",
        "customer_id",
        "product_type",
        "product_price",
        "order_status",
        month_start().alias("month"),
        completion_days().alias("days"),
    )
    order_lines = shared(order_lines)
    histogram = order_lines.groupBy(*group_cols, "days").agg(
        F.sum("product_price").alias("money"),
        F.count("*").alias("count_order"),
        *alias_columns(status_counts()),
    )
    metrics = (
        with_cumulative_counts(histogram, group_cols, "days", "count_order")
        .groupBy(*group_cols)
        .agg(
            total("money").alias("order_money"),
            median_days().alias("median_time_order_completed"),
            *(
                F.sum(name).alias(name)
                for name in ("count_order", "count_order_done", "count_order_not_done")
            ),
        )
    )
    customer_counts = order_lines.groupBy(*group_cols).agg(
        F.count_distinct("customer_id").alias("count_customer")
    )
    type_counts = order_lines.groupBy(*group_cols, "product_type").count()
    top_types = type_counts.groupBy(*group_cols).agg(
        most_frequent_value("product_type").alias("top_product_category")
    )
    report = (
        metrics.join(customer_counts, group_cols)
        .join(top_types, group_cols)
        .join(star[CRAFTSMAN], "craftsman_id")
        .withColumn("platform_money", platform_share("order_money"))
        .select(
            "craftsman_id",
            period("month").alias("report_period"),
            "craftsman_name",
            "order_money",
            "platform_money",
            F.expr("order_money - platform_money")
            .cast(schemas.MONEY_TOTAL)
            .alias("craftsman_money"),
            "count_order",
            "count_customer",
            "median_time_order_completed",
            "top_product_category",
            "count_order_done",
            "count_order_not_done",
        )
    )
    return save(report, path)


def craftsman_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the craftsman equivalent of the customer report, with one row per craftsman and month."""
    return write_craftsman_report(
        Star.read(spark, data_dir),
        f"{create_session_folder(spark, 'report')}/craftsman_report",
    )


def craftsman_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank craftsmen by revenue, with the cumulative share of total revenue at each rank."""
    revenue = (
        read_product_orders(spark, data_dir)
        .groupBy("craftsman_id")
        .agg(total().alias("order_money"))
    )
    ranked = with_running_totals(
        revenue,
        [F.desc("order_money"), F.asc("craftsman_id")],
        {"place": F.lit(1), "cumulative_money": F.col("order_money")},
    )
    total_revenue = ranked.select(F.sum("order_money").cast("double")).scalar()
    return ranked.withColumns(
        {
            "cumulative_money": F.col("cumulative_money").cast(schemas.MONEY_TOTAL),
            "cumulative_share": F.try_divide("cumulative_money", total_revenue),
        }
    )


def craftsman_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score craftsmen by PageRank on the customer-craftsman graph, limiting the impact of one high-volume buyer."""
    facts = read_table(spark, data_dir, ORDER.table)
    edges = facts.groupBy("craftsman_id", "customer_id").agg(
        F.count("*").alias("weight")
    )
    return bipartite_page_rank(edges, "craftsman_id", "customer_id").toDF(
        "craftsman_id", "score", "count_customer", "count_order"
    )
