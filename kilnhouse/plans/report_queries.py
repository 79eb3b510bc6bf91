"""Named queries for the customer report and its intermediate steps. They write only to scratch space."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.entities import CUSTOMER
from kilnhouse.operators.relations import union_all
from kilnhouse.plans import jobs
from kilnhouse.plans.changes import (
    get_affected_customers,
    changed_orders,
    order_detail_columns,
)
from kilnhouse.plans.load_queries import RUN_TIME
from kilnhouse.plans.mart import MART_KEY, Mart, get_rejected_rows
from kilnhouse.plans.report import (
    UNVALIDATED_REPORT_SCHEMA,
    compute_monthly_metrics,
    count_orders_by,
    order_lines,
    report_rows,
)
from kilnhouse.plans.star import Star
from kilnhouse.session import create_session_folder
from kilnhouse.sources.extracts import (
    EXTERNAL_SOURCE,
    THREE_TABLE_SOURCE,
    TWO_TABLE_SOURCE,
    WIDE_SOURCE,
)

WATERMARK = date(2024, 12, 1)
CATCH_UP_DATES = (
    date(2023, 1, 1),
    date(2024, 1, 1),
    date(2024, 12, 1),
    date(2025, 1, 1),
)


def full_load_and_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full pipeline: load the sources into the warehouse, then rebuild the customer report."""
    return jobs.full_run(
        spark, data_dir, create_session_folder(spark, "report"), run_time
    ).read()


def nightly_load_and_increment(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the report from the existing warehouse, run one nightly cycle and return each row with its `action`."""
    output_dir = create_session_folder(spark, "report")
    jobs.build_report(spark, data_dir, output_dir, run_time)
    jobs.nightly_run(spark, data_dir, output_dir, run_time)
    return Mart(spark, output_dir).last_refresh()


def nightly_run_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return per-table row counts for two nightly runs: first the three internal sources, then the external one."""
    output_dir = create_session_folder(spark, "report")
    jobs.build_report(spark, data_dir, output_dir, run_time)
    summaries = []
    for day_offset, sources in enumerate(
        [(WIDE_SOURCE, TWO_TABLE_SOURCE, THREE_TABLE_SOURCE), (EXTERNAL_SOURCE,)]
    ):
        result = jobs.nightly_run(
            spark,
            data_dir,
            output_dir,
            run_time + timedelta(days=day_offset),
            sources=sources,
        )
        summaries.append(
            result.by_sink(spark).select(F.lit(day_offset + 1).alias("night_no"), "*")
        )
    return union_all(summaries)


def report_build(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the customer report from the existing warehouse, with one row per customer and month."""
    return jobs.build_report(
        spark, data_dir, create_session_folder(spark, "report"), run_time
    ).read()


def report_catch_up(
    spark: SparkSession, data_dir: str, run_dates: Iterable[date] = CATCH_UP_DATES
) -> DataFrame:
    """Populate a new mart through a series of incremental runs and return a summary of each."""
    mart = Mart(spark, create_session_folder(spark, "report"))
    mart.reset()
    return mart.catch_up(Star.read(spark, data_dir), run_dates)


def report_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reasons report rows are rejected from the mart, one row per customer, month and invalid column."""
    star = Star.read(spark, data_dir)
    rejected_table = Mart(spark, create_session_folder(spark, "report")).rejected
    rejected_table.write(
        get_rejected_rows(report_rows(order_lines(star), star[CUSTOMER]))
    )
    return rejected_table.read().select(*MART_KEY, "column_name", "problem")


def customer_month_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer metrics before the mart's constraints apply, so totals reconcile with the fact table."""
    star = Star.read(spark, data_dir)
    columns = [
        name for name in UNVALIDATED_REPORT_SCHEMA.names if not name.startswith("top_")
    ]
    return (
        compute_monthly_metrics(order_lines(star))
        .join(star[CUSTOMER], "customer_id")
        .select(*columns)
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer and product category."""
    return _count_known_customer_orders(Star.read(spark, data_dir), "product_type")


def craftsman_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer and craftsman."""
    return _count_known_customer_orders(Star.read(spark, data_dir), "craftsman_id")


def changed_customers(
    spark: SparkSession, data_dir: str, watermark: date = WATERMARK
) -> DataFrame:
    """Return the customers an incremental run would recompute, with the causes and the size of their history."""
    return get_affected_customers(Star.read(spark, data_dir), watermark)


def update_history(
    spark: SparkSession, data_dir: str, watermark: date = WATERMARK
) -> DataFrame:
    """Return the full order history of changed customers, which an incremental run would reprocess."""
    star = Star.read(spark, data_dir)
    changed_customers_df = (
        changed_orders(star, watermark).select("customer_id").distinct()
    )
    return (
        star.of_customers(changed_customers_df).orders().select(*order_detail_columns())
    )


def order_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a denormalized order table partitioned by month."""
    return jobs.export_orders(spark, data_dir, create_session_folder(spark, "export"))


def _count_known_customer_orders(star: Star, group_column: str) -> DataFrame:
    return star.only_known(
        count_orders_by(order_lines(star), group_column), CUSTOMER
    ).withColumnRenamed("count", "count_order")
