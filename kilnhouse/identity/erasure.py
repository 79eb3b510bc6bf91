"""Erase the personal data (PII) of long-inactive customers while preserving all orders and metrics."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.entities import CUSTOMER, ORDER
from kilnhouse.functions.dates import timestamp_ntz_literal
from kilnhouse.functions.people import PLACEHOLDER_BIRTHDAY
from kilnhouse.operators.relations import lookup, union_all
from kilnhouse.operators.upsert import KEPT
from kilnhouse.plans.history import DimensionHistory
from kilnhouse.plans.load_queries import RUN_TIME
from kilnhouse.plans.mart import MART_KEY, Mart
from kilnhouse.plans.star import Star
from kilnhouse.plans.warehouse import Warehouse
from kilnhouse.session import (
    materialize,
    run_concurrently,
    create_session_folder,
    written,
)
from kilnhouse.sources.extracts import get_incoming_orders, read_extracts

logger = logging.getLogger(__name__)

CUTOFF = datetime(2024, 1, 1)


def find_inactive_customer_ids(
    star: Star, incoming: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return ids of customers last loaded before `cutoff`, with no orders on or after that date or in `incoming`."""
    active_ids = (
        star.facts.filter(F.col("order_created_date") >= cutoff.date())
        .select(CUSTOMER.id)
        .distinct()
    )
    inactive = (
        star[CUSTOMER]
        .filter(F.col("load_dttm") < timestamp_ntz_literal(cutoff))
        .join(active_ids, CUSTOMER.id, "left_anti")
    )
    return lookup(
        inactive, incoming.select(*CUSTOMER.key).distinct(), CUSTOMER.key, "left_anti"
    ).select(CUSTOMER.id)


def erase_customers(
    ids: DataFrame, warehouse: Warehouse, mart: Mart, history: DimensionHistory
) -> list[str]:
    """Mask PII in the dimension, report, both quarantine tables and history. `ids` holds distinct `customer_id` values.

    The dimension is written last because rows without a surrogate key are matched on its names and emails,
    so an interrupted run can safely be retried. Superseded writes from this run are deleted. Those from
    earlier runs still contain the unmasked rows, and their paths are returned for the retention job.
    """
    ids = ids.select(CUSTOMER.id, F.col(CUSTOMER.id).alias("erased_id"))
    customers = warehouse.read(CUSTOMER)
    natural_keys = (
        customers.join(ids, CUSTOMER.id)
        .groupBy(*CUSTOMER.key)
        .agg(F.min("erased_id").alias("erased_id"))
    )

    def mask_by_id(rows: DataFrame) -> DataFrame:
        return _mask_personal_details(rows.join(ids, CUSTOMER.id, "left")).withColumn(
            "action", F.lit(KEPT)
        )

    def mask_by_key(rows: DataFrame) -> DataFrame:
        return _mask_personal_details(lookup(rows, natural_keys, CUSTOMER.key, "left"))

    def mask_by_prior_id_or_key(versions: DataFrame) -> DataFrame:
        masked = mask_by_id(
            versions.filter(F.isnotnull("prior_id")).withColumn(
                CUSTOMER.id, F.col("prior_id")
            )
        )
        return masked.select(*versions.columns).unionByName(
            mask_by_key(versions.filter(F.isnull("prior_id")))
        )

    mask_fns = {
        mart.rows: mask_by_id,
        mart.rejected: mask_by_id,
        warehouse.quarantine: mask_by_key,
        history.table: mask_by_prior_id_or_key,
    }
    if writes := [
        partial(table.write, mask_fn(table.read()))
        for table, mask_fn in mask_fns.items()
        if table.exists()
    ]:
        run_concurrently(warehouse.spark, *writes)
    warehouse.rewrite(CUSTOMER, mask_by_id(customers))

    tables = [*mask_fns, warehouse.tables[CUSTOMER]]
    for table in tables:
        table.remove_own_unused_writes()
    return [path for table in tables for path in table.unused_writes()]


def erase_inactive_customers(
    spark: SparkSession, input_dir: str, output_dir: str, cutoff: datetime
) -> list[str]:
    """Erase the PII of customers inactive since `cutoff` and return the paths of superseded writes still to expire."""
    warehouse = Warehouse(spark, output_dir, seed_dir=input_dir)
    inactive_ids = find_inactive_customer_ids(
        warehouse.star([CUSTOMER, ORDER]),
        get_incoming_orders(read_extracts(spark, input_dir)),
        cutoff,
    )
    with written(inactive_ids, "erasure") as ids:
        stale_paths = erase_customers(
            ids,
            warehouse,
            Mart(spark, output_dir),
            DimensionHistory(spark, output_dir, CUSTOMER),
        )
    for path in stale_paths:
        logger.warning(
            "erased details remain in the superseded write %s until it is expired", path
        )
    return stale_paths


def inactive_customer_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Erase inactive customers' PII in a copy of the warehouse and return the customer dimension and report rows."""
    output_dir = create_session_folder(spark, "erasure")
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    mart = Mart(spark, output_dir)
    star = warehouse.star()
    ids, *_ = run_concurrently(
        spark,
        partial(
            materialize,
            find_inactive_customer_ids(
                star, get_incoming_orders(read_extracts(spark, data_dir)), cutoff
            ),
        ),
        partial(
            warehouse.rewrite,
            CUSTOMER,
            star[CUSTOMER].withColumn("action", F.lit(KEPT)),
        ),
        partial(mart.build, star, RUN_TIME.date()),
    )
    erase_customers(ids, warehouse, mart, DimensionHistory(spark, output_dir, CUSTOMER))

    tables = {CUSTOMER.table: warehouse.read(CUSTOMER), "mart": mart.read()}
    combined = union_all(
        (rows.withColumn("table_name", F.lit(name)) for name, rows in tables.items()),
        allow_missing=True,
    )
    return combined.join(
        ids.withColumn("listed", F.lit(True)), CUSTOMER.id, "left"
    ).select(
        "table_name",
        *MART_KEY,
        *CUSTOMER.values,
        "customer_money",
        F.isnotnull("listed").alias("erased"),
    )


def _mask_personal_details(rows: DataFrame) -> DataFrame:
    """Mask PII in rows that have an `erased_id`. Nulls are preserved so the same rows pass report validation."""
    placeholders = dict.fromkeys(
        CUSTOMER.values, F.concat(F.lit("erased-"), F.col("erased_id").cast("string"))
    )
    placeholders["customer_birthday"] = F.lit(PLACEHOLDER_BIRTHDAY)
    masked_columns = {
        name: F.when(
            F.isnotnull("erased_id") & F.isnotnull(name), placeholder
        ).otherwise(F.col(name))
        for name, placeholder in placeholders.items()
    }
    return rows.withColumns(masked_columns).drop("erased_id")
