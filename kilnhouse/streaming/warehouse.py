"""Streaming jobs that incrementally update the star schema and the customer report."""

from pyspark.sql import DataFrame, SparkSession

from kilnhouse import schemas
from kilnhouse.entities import CUSTOMER, DIMENSIONS, ORDER
from kilnhouse.functions.dates import utc_now
from kilnhouse.operators.relations import lookup
from kilnhouse.operators.upsert import OnMatch
from kilnhouse.plans.mart import Mart
from kilnhouse.plans.report import ORDER_LINES_SCHEMA, order_lines
from kilnhouse.plans.star import Star
from kilnhouse.plans.warehouse import Warehouse
from kilnhouse.sources.extracts import WIDE_SOURCE
from kilnhouse.streaming.batch_table import BatchTable, customer_bucket
from kilnhouse.streaming.feeds import FeedJob, select_feed_rows


class WarehouseJob(FeedJob):
    """Upserts each batch of the wide order feed into the warehouse.

    An existing row is updated only if the incoming state compares greater. This makes the result
    independent of arrival order and batch boundaries, and makes batch replays idempotent.
    """

    name = "warehouse"
    feeds = (WIDE_SOURCE.orders,)

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        self.warehouse = Warehouse(spark, output_dir)
        self.warehouse.create()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.load(
            select_feed_rows(batch_df, WIDE_SOURCE.orders),
            utc_now(),
            OnMatch.IF_GREATER,
            run_id=f"batch-{batch_id}",
        )

    def result(self) -> DataFrame:
        return self.warehouse.star().orders().select(*schemas.STAGED.names)


class CustomerReportJob(FeedJob):
    """Recomputes all report months for the customers in each batch of facts.

    The exact median and lifetime favourites require a customer's full history. Each fact is joined
    to the dimensions once, on arrival, and stored as a narrow order line for later recomputation.
    """

    name = "customer-report"
    feeds = (ORDER.table,)

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        self.dimensions = Star.read(spark, input_dir, DIMENSIONS)
        self.lines = BatchTable(
            spark, f"{output_dir}/order_lines", ORDER_LINES_SCHEMA, customer_bucket()
        )
        self.mart = Mart(spark, output_dir)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines_df = self.lines.append(
            order_lines(
                self.dimensions.with_facts(select_feed_rows(batch_df, ORDER.table))
            ),
            batch_id,
        )
        affected_customers_df = new_lines_df.select("customer_id").distinct()
        history_df = lookup(
            self.lines.read(parts_of=new_lines_df),
            affected_customers_df,
            ["customer_id"],
            "left_semi",
        )
        self.mart.restate_customers(
            affected_customers_df, history_df, self.dimensions[CUSTOMER]
        )

    def result(self) -> DataFrame:
        return self.mart.read()
