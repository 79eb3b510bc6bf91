"""Customer preference, spend and retention reports.

Window functions run on data pre-aggregated to one row per month or category, so
high-volume customers do not cause partition skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import CUSTOMER, ORDER
from kilnhouse.functions.dates import month_number, month_start, period
from kilnhouse.functions.money import total
from kilnhouse.operators.ranking import most_frequent_value, get_top_rows_with_ties
from kilnhouse.plans.report import count_orders_by, order_lines
from kilnhouse.plans.star import Star
from kilnhouse.sources.parquet import read_table


def top_categories_tied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most ordered categories, including ties. A null product type counts as a category."""
    star = Star.read(spark, data_dir)
    top_types = get_top_rows_with_ties(
        count_orders_by(order_lines(star), "product_type"), ["customer_id"], "count"
    )
    with_tie_counts = top_types.selectExpr(
        "customer_id",
        "product_type",
        "count AS count_product",
        "count(*) OVER (PARTITION BY customer_id) AS tied_categories",
    )
    return star.only_known(with_tie_counts, CUSTOMER)


def top_category_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most ordered category per month, unlike the mart, which ranks across all months."""
    star = Star.read(spark, data_dir)
    monthly_top_types = (
        order_lines(star)
        .groupBy("customer_id", "month", "product_type")
        .count()
        .groupBy("customer_id", "month")
        .agg(
            period("month").alias("report_period"),
            most_frequent_value("product_type").alias("top_product_category"),
            F.expr("max(if(product_type IS NULL, 0, count)) AS count_product"),
            F.sum("count").alias("count_order"),
        )
    )
    return star.only_known(monthly_top_types.drop("month"), CUSTOMER)


def top_craftsman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top craftsman, with order and tie counts that show the strength of the preference.

    One customer may have bought from every craftsman, which would skew a ranking window,
    so craftsmen are first grouped by order count instead.
    """
    star = Star.read(spark, data_dir)
    histogram = (
        count_orders_by(order_lines(star), "craftsman_id")
        .groupBy("customer_id", "count")
        .agg(
            F.min("craftsman_id").alias("craftsman_id"), F.count("*").alias("craftsmen")
        )
    )
    top_craftsmen = histogram.groupBy("customer_id").agg(
        F.max_by("craftsman_id", "count").alias("top_craftsman_id"),
        F.max("count").alias("top_orders"),
        F.max_by("craftsmen", "count").alias("tied_craftsmen"),
        F.sum("craftsmen").alias("craftsmen"),
        F.expr("sum(count * craftsmen) AS count_order"),
    )
    return star.only_known(top_craftsmen, CUSTOMER)


def customer_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly spend with previous-month, trailing three-month and lifetime totals."""
    star = Star.read(spark, data_dir)
    monthly_spend = (
        order_lines(star)
        .groupBy("customer_id", "month")
        .agg(total().alias("customer_money"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_no")
    spend_windows = {
        "previous_money": customer_window.rangeBetween(-1, -1),
        "trailing_money": customer_window.rangeBetween(-2, Window.currentRow),
        "lifetime_money": customer_window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }
    trend = monthly_spend.withColumn("month_no", month_number("month")).select(
        "customer_id",
        period("month").alias("report_period"),
        "customer_money",
        *(
            F.zeroifnull(F.sum("customer_money").over(window))
            .cast(schemas.MONEY_TOTAL)
            .alias(name)
            for name, window in spend_windows.items()
        ),
        (F.col("month_no") - F.lag("month_no").over(customer_window)).alias(
            "months_since_previous"
        ),
    )
    return star.only_known(trend, CUSTOMER)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Each customer's set of active months is bounded by the date range and aggregated map-side,
    so the orders are shuffled only once.
    """
    facts = read_table(spark, data_dir, ORDER.table)
    active_months = facts.groupBy("customer_id").agg(
        F.collect_set(month_start()).alias("months")
    )
    cohorts = (
        active_months.select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohorts.select(
        period("cohort").alias("cohort_period"),
        (month_number("month") - month_number("cohort")).alias("months_after"),
        "active_customers",
        "cohort_size",
        F.expr("active_customers / cohort_size AS retention"),
    )
