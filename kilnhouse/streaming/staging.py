"""Streaming jobs that stage incoming orders."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.functions.dates import period
from kilnhouse.operators.relations import lookup
from kilnhouse.session import run_concurrently
from kilnhouse.sources.extracts import EXTERNAL_SOURCE, SOURCES, get_incoming_orders
from kilnhouse.sources.parquet import read_tables
from kilnhouse.streaming.batch_table import (
    BatchTable,
    DeduplicatedTable,
    customer_bucket,
)
from kilnhouse.streaming.feeds import FeedJob, select_feed_rows


class StagingJob(FeedJob):
    """Joins the four order feeds to their static lookup tables and appends the deduplicated rows.

    The stream is stateless, which lets adaptive query execution split skewed join keys.
    """

    name = "staging"
    feeds = tuple(source.orders for source in SOURCES)

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        self.lookups = read_tables(
            spark,
            input_dir,
            (table_name for source in SOURCES for table_name in source.lookups),
        )
        self.staged = DeduplicatedTable(
            spark, f"{output_dir}/streamed_orders", schemas.STAGED, period()
        )

    def prepare(self, feeds: Mapping[str, DataFrame]) -> DataFrame:
        return get_incoming_orders({**self.lookups, **feeds})

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.staged.append_unseen(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.staged.read()


class OrderCustomerJoinJob(FeedJob):
    """Incrementally joins the external source's order and customer feeds, regardless of arrival order.

    Each batch appends new orders joined to all customers, plus earlier orders joined to new
    customers. A stream-stream join would keep all of a customer's orders under a single
    state key; these joins distribute them across many tasks.
    """

    name = "await-customers"
    feeds = tuple(EXTERNAL_SOURCE.tables)

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        super().__init__(spark, input_dir, output_dir)
        self.orders, self.customers = (
            DeduplicatedTable(
                spark,
                f"{output_dir}/arrived_{feed}",
                schemas.SOURCE_TABLES[feed],
                customer_bucket(),
            )
            for feed in self.feeds
        )
        self.matched = BatchTable(spark, f"{output_dir}/matched_orders", schemas.STAGED)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        targets = zip((self.orders, self.customers), self.feeds, strict=True)
        new_orders_df, new_customers_df = run_concurrently(
            self.spark,
            *(
                partial(table.append_unseen, select_feed_rows(batch_df, feed), batch_id)
                for table, feed in targets
            ),
        )
        new_matches_df = new_orders_df.join(
            self.customers.read(parts_of=new_orders_df), "customer_id"
        )
        late_matches_df = self.orders.read(
            before=batch_id, parts_of=new_customers_df
        ).join(new_customers_df, "customer_id")
        self.matched.append(new_matches_df.unionByName(late_matches_df), batch_id)

    def waiting(self) -> DataFrame:
        """Return the orders that have no matching customer record yet."""
        customer_ids_df = self.customers.read().select("customer_id").distinct()
        return lookup(self.orders.read(), customer_ids_df, ["customer_id"], "left_anti")

    def result(self) -> DataFrame:
        matched_df = self.matched.read().withColumn("waiting", F.lit(False))
        return matched_df.unionByName(
            self.waiting().withColumn("waiting", F.lit(True)), allowMissingColumns=True
        )
