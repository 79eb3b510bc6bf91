"""Running aggregates over the streaming feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import ORDER, PRODUCT
from kilnhouse.functions.money import platform_share, total
from kilnhouse.functions.status import is_done, status_to_stage, stage_to_status
from kilnhouse.sources.extracts import WIDE_SOURCE
from kilnhouse.sources.parquet import read_table
from kilnhouse.sources.table import Table
from kilnhouse.streaming.batch_table import BatchTable, check_batch_sequence
from kilnhouse.streaming.feeds import FeedJob, select_feed_rows

DAILY_REVENUE_SCHEMA = schemas.build_schema(
    order_created_date=schemas.DATE,
    product_type=schemas.TEXT,
    count_order=schemas.BIGINT,
    count_order_done=schemas.BIGINT,
    customer_money=schemas.MONEY_TOTAL,
    platform_money=schemas.MONEY_TOTAL,
    last_batch_id=schemas.BIGINT,
)
ORDER_PROGRESS_SCHEMA = schemas.build_schema(
    order_id=schemas.BIGINT,
    stage=schemas.INT,
    order_status=schemas.TEXT,
    other_status=schemas.TEXT,
    order_created_date=schemas.DATE,
    order_completion_date=schemas.DATE,
    row_count=schemas.BIGINT,
)


class DailyRevenueJob(FeedJob):
    """Incrementally aggregates order facts into totals by creation date and product type.

    Facts are pre-aggregated by day and product to avoid skew in the join. Each total records
    the last batch applied to it, so a replayed batch is not double-counted.
    """

    name = "daily-revenue"
    feeds = (ORDER.table,)

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        self.products = read_table(spark, input_dir, PRODUCT.table)
        self.totals = Table(spark, f"{output_dir}/daily_revenue", DAILY_REVENUE_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.totals.read()
        last_batch_id = existing_df.selectExpr(
            "coalesce(max(last_batch_id), -1)"
        ).first()[0]
        check_batch_sequence(batch_id, last_batch_id)
        if batch_id == last_batch_id:
            return
        sales_df = (
            select_feed_rows(batch_df, ORDER.table)
            .groupBy("order_created_date", "product_id")
            .agg(
                F.count("*").alias("count_order"),
                F.count_if(is_done()).alias("count_order_done"),
            )
            .join(self.products, "product_id")
            .withColumns(
                {
                    "customer_money": F.expr("count_order * product_price"),
                    "last_batch_id": F.lit(batch_id),
                }
            )
        )
        totals_df = (
            existing_df.unionByName(sales_df, allowMissingColumns=True)
            .groupBy("order_created_date", "product_type")
            .agg(
                F.sum("count_order").alias("count_order"),
                F.sum("count_order_done").alias("count_order_done"),
                total("customer_money").alias("customer_money"),
                F.max("last_batch_id").alias("last_batch_id"),
            )
        )
        self.totals.write(
            totals_df.withColumn("platform_money", platform_share("customer_money"))
        )

    def result(self) -> DataFrame:
        return self.totals.read().drop("last_batch_id")


class OrderProgressJob(FeedJob):
    """Tracks each order's highest stage in Spark's state store and appends each batch's updates to a changelog."""

    name = "order-progress"
    feeds = (WIDE_SOURCE.orders,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        self.changes = BatchTable(
            spark, f"{output_dir}/order_progress", ORDER_PROGRESS_SCHEMA
        )

    def prepare(self, feeds: Mapping[str, DataFrame]) -> DataFrame:
        stage = status_to_stage()
        other_status = F.when(stage == 0, F.col("order_status"))
        states_df = feeds[WIDE_SOURCE.orders].withColumns(
            {"stage": stage, "other_status": other_status}
        )
        return _aggregate_order_progress(states_df, F.count("*"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changes.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return each order's latest state. All aggregates are monotonic, so the changelog's min or max is current."""
        return _aggregate_order_progress(self.changes.read(), F.max("row_count"))


def _aggregate_order_progress(states_df: DataFrame, row_count: Column) -> DataFrame:
    progress_df = states_df.groupBy("order_id").agg(
        F.max("stage").alias("stage"),
        F.max("other_status").alias("other_status"),
        F.min("order_created_date").alias("order_created_date"),
        F.max("order_completion_date").alias("order_completion_date"),
        row_count.alias("row_count"),
    )
    return progress_df.withColumn(
        "order_status", stage_to_status(F.col("stage"))
    ).select(*ORDER_PROGRESS_SCHEMA.names)
