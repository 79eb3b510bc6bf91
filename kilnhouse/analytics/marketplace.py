"""Marketplace-wide revenue, backlog and completion time reports by category."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import CUSTOMER
from kilnhouse.functions.dates import completion_days, month_start, period
from kilnhouse.functions.money import platform_share, total
from kilnhouse.functions.status import OPEN_STATUSES
from kilnhouse.operators.percentiles import MEDIAN, percentile, with_cumulative_counts
from kilnhouse.plans.report import order_lines
from kilnhouse.plans.star import Star, read_product_orders
from kilnhouse.session import materialize

# Aggregation levels of the revenue cube, indexed by Spark's grouping id.
REVENUE_LEVELS = ["month_type", "month", "type", "all"]
COMPLETION_PERCENTILES = {
    "median_days": MEDIAN,
    "p90_days": Fraction(9, 10),
    "p99_days": Fraction(99, 100),
}


def platform_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, platform fees and exact distinct customer counts by month and category, with subtotals."""
    star = Star.read(spark, data_dir)
    cube = (
        star.only_known(order_lines(star), CUSTOMER)
        .cube("month", "product_type")
        .agg(
            F.get(F.lit(REVENUE_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.count("*").alias("count_order"),
            F.count_distinct("customer_id").alias("count_customer"),
            total().alias("customer_money"),
        )
    )
    return cube.select(
        "level",
        period("month").alias("report_period"),
        "product_type",
        "count_order",
        "count_customer",
        "customer_money",
        platform_share("customer_money").alias("platform_money"),
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and value of open orders per category.

    An order enters the backlog on one day and leaves on another, so orders are first aggregated
    into daily deltas. The running totals and expansion to daily rows use only those deltas,
    whose number is bounded by the date range.
    """
    created_date = F.col("order_created_date")
    completion_date = F.col("order_completion_date")
    closed_date = (
        F.when(completion_date.isNotNull(), F.greatest(created_date, completion_date))
        .when(F.col("order_status").isin(OPEN_STATUSES), None)
        .otherwise(created_date)
    )
    intervals = materialize(
        read_product_orders(spark, data_dir)
        .groupBy(
            "product_type", created_date.alias("opened"), closed_date.alias("closed")
        )
        .agg(F.count("*").alias("orders"), total().alias("money"))
    )
    last_order_date = intervals.select(F.max("opened")).scalar()
    deltas_expr = "stack(2, opened, orders, money, closed, -orders, -money) AS (day, orders, money)"
    daily_deltas = (
        intervals.selectExpr("product_type", deltas_expr)
        .groupBy("product_type", "day")
        .agg(F.sum("orders").alias("orders"), F.sum("money").alias("money"))
        .filter(F.isnotnull("day"))
    )
    category_window = Window.partitionBy("product_type").orderBy("day")
    running_totals = daily_deltas.select(
        "product_type",
        "day",
        F.date_sub(F.lead("day").over(category_window), 1).alias("until"),
        F.sum("orders").over(category_window).alias("open_orders"),
        F.sum("money")
        .over(category_window)
        .cast(schemas.MONEY_TOTAL)
        .alias("open_money"),
    )
    return (
        running_totals.withColumn("until", F.least("until", last_order_date))
        .filter("open_orders > 0 AND day <= until")
        .selectExpr(
            "explode(sequence(day, until)) AS backlog_date",
            "product_type",
            "open_orders",
            "open_money",
        )
    )


def completion_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median, p90 and p99 completion times per month and category."""
    group_cols = ["month", "product_type"]
    histogram = (
        read_product_orders(spark, data_dir)
        .filter(F.isnotnull("order_completion_date"))
        .groupBy(
            month_start().alias("month"),
            "product_type",
            completion_days().alias("days"),
        )
        .count()
    )
    return (
        with_cumulative_counts(histogram, group_cols, "days", "count")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("completed_orders"),
            *(
                percentile("days", quantile).alias(name)
                for name, quantile in COMPLETION_PERCENTILES.items()
            ),
        )
        .select(
            period("month").alias("report_period"),
            "product_type",
            "completed_orders",
            *COMPLETION_PERCENTILES,
        )
    )
