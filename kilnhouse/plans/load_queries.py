"""Named queries over the warehouse load and its steps.

Each query reads a directory of tables and writes only to scratch space, so it acts as a
dry run that leaves the real warehouse unchanged.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    ORDER,
    PRODUCT,
    Dimension,
)
from kilnhouse.operators.relations import union_all
from kilnhouse.operators.upsert import MergeOptions, OnMatch
from kilnhouse.plans import jobs
from kilnhouse.plans.keys import generate_dense_ids
from kilnhouse.plans.staging import stage_facts, stage_valid_orders
from kilnhouse.plans.star import Star, load_time
from kilnhouse.plans.warehouse import Warehouse, make_run_id
from kilnhouse.session import run_concurrently, create_session_folder
from kilnhouse.sources.extracts import (
    SOURCES,
    get_incoming_orders,
    read_extracts,
    get_staged_orders,
)

# Named queries default to a fixed load timestamp so that their results are reproducible.
RUN_TIME = datetime(2025, 1, 1, 3)


def warehouse_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the sources into the existing warehouse and return all facts with their dimension attributes."""
    warehouse = jobs.load_warehouse(
        spark, data_dir, create_session_folder(spark, "load"), run_time
    )
    orders = (
        warehouse.star(DIMENSIONS)
        .with_facts(warehouse.last_merge(ORDER))
        .orders("left")
    )
    dimension_columns = (name for dimension in DIMENSIONS for name in dimension.values)
    return orders.select(
        "prior_id",
        *schemas.ORDER_COLUMNS.names,
        F.col(load_time(ORDER)).alias("load_dttm"),
        *dimension_columns
    )


def warehouse_first_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a warehouse from the sources alone and return all facts joined to their dimensions."""
    warehouse = jobs.first_load(
        spark, data_dir, create_session_folder(spark, "load"), run_time
    )
    return (
        warehouse.star()
        .orders()
        .select(*schemas.STAGED.names, F.col(load_time(ORDER)).alias("load_dttm"))
    )


def warehouse_reload(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the same extracts on two consecutive days and summarize each run; the second must change nothing."""
    output_dir = create_session_folder(spark, "load")
    summaries = []
    for day_offset in range(2):
        warehouse = jobs.load_warehouse(
            spark, data_dir, output_dir, run_time + timedelta(days=day_offset)
        )
        summaries.append(
            warehouse.last_load_summary().select(
                F.lit(day_offset + 1).alias("run_no"), "*"
            )
        )
    return union_all(summaries)


def merge_changed_only(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load without updating the timestamps of unchanged rows, and return the overwritten values."""
    warehouse = jobs.load_warehouse(
        spark,
        data_dir,
        create_session_folder(spark, "load"),
        run_time,
        OnMatch.IF_CHANGED,
    )
    return warehouse.last_load_changes()


def merge_craftsmen(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the craftsman dimension after merging the sources on name and email."""
    return _merge_dimension(spark, data_dir, CRAFTSMAN, run_time)


def merge_customers(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the customer dimension after merging the sources on name and email."""
    return _merge_dimension(spark, data_dir, CUSTOMER, run_time)


def merge_products(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the product dimension after merging the sources on name, description and price."""
    return _merge_dimension(spark, data_dir, PRODUCT, run_time)


def merge_orders(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the fact table after merging the orders whose dimension members already exist."""
    warehouse = Warehouse(
        spark, create_session_folder(spark, "load"), seed_dir=data_dir
    )
    warehouse.merge_facts(
        get_incoming_orders(read_extracts(spark, data_dir)), MergeOptions(run_time)
    )
    return warehouse.last_merge(ORDER)


def resolve_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve staged orders to warehouse IDs, quarantining those with an unmatched dimension key."""
    staged = get_staged_orders(read_extracts(spark, data_dir))
    return stage_facts(
        staged,
        Star.read(spark, data_dir, DIMENSIONS),
        create_session_folder(spark, "staging"),
    )


def staged_order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders that fail validation, with the reasons and whether they were quarantined."""
    return stage_valid_orders(
        get_staged_orders(read_extracts(spark, data_dir)),
        create_session_folder(spark, "staging"),
    )


def assign_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs, in key order, to dimension members not yet in the warehouse."""
    return generate_dense_ids(
        get_incoming_orders(read_extracts(spark, data_dir)),
        Star.read(spark, data_dir, DIMENSIONS),
    )


def customer_history_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the SCD Type 2 history of customer addresses and birthdays after merging the sources."""
    return jobs.extend_customer_history(
        spark, data_dir, create_session_folder(spark, "history"), run_time
    )


def customer_history_upkeep(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the customer history after four nightly runs, each loading one source."""
    output_dir = create_session_folder(spark, "history")
    for day_offset, source in enumerate(SOURCES):
        history = jobs.extend_customer_history(
            spark, data_dir, output_dir, run_time + timedelta(days=day_offset), [source]
        )
    return history


def _merge_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension, run_time: datetime
) -> DataFrame:
    warehouse = Warehouse(
        spark, create_session_folder(spark, "load"), seed_dir=data_dir
    )
    incoming = get_incoming_orders(read_extracts(spark, data_dir))
    run_concurrently(
        spark,
        partial(warehouse.set_aside, incoming, make_run_id(run_time), [dimension]),
        partial(warehouse.merge_dimension, dimension, incoming, MergeOptions(run_time)),
    )
    return warehouse.last_merge(dimension)
