"""Deduplicate dimension rows that earlier loads inserted more than once."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.entities import DIMENSIONS, ORDER, Dimension
from kilnhouse.functions.dates import timestamp_ntz_literal
from kilnhouse.operators.narrowing import broadcast_if_short
from kilnhouse.operators.relations import lookup
from kilnhouse.operators.upsert import KEPT, UPDATED
from kilnhouse.plans.jobs import build_report
from kilnhouse.plans.load_queries import RUN_TIME
from kilnhouse.plans.mart import Mart
from kilnhouse.plans.star import Star
from kilnhouse.plans.warehouse import Warehouse
from kilnhouse.session import (
    materialize,
    run_concurrently,
    scratch_folder,
    create_session_folder,
)


def find_duplicate_ids(star: Star, dimension: Dimension) -> DataFrame:
    """Map each duplicate id to its `survivor`, the smallest id with the same fully non-null natural key."""
    duplicate_keys = (
        star[dimension]
        .groupBy(*dimension.key)
        .agg(F.min(dimension.id).alias("survivor"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    members = lookup(star[dimension], duplicate_keys, dimension.key)
    return members.filter(f"{dimension.id} > survivor").select(dimension.id, "survivor")


def collapse_duplicates(warehouse: Warehouse, run_time: datetime) -> None:
    """Remap fact foreign keys to the smallest id of each duplicated natural key, then drop the other dimension rows.

    The facts are written first: if the job fails between the writes, no facts are orphaned and
    a retry can still find the duplicates.
    """
    spark, star = warehouse.spark, warehouse.star()
    with scratch_folder(spark, "repair") as scratch_dir:
        # The id mappings are usually small. Materialize and count them so a broadcast can avoid three fact shuffles.
        id_mappings = run_concurrently(
            spark,
            *(
                partial(materialize, find_duplicate_ids(star, dim), scratch_dir)
                for dim in DIMENSIONS
            ),
        )
        duplicates = dict(
            zip(DIMENSIONS, map(broadcast_if_short, id_mappings), strict=True)
        )

        facts = star.facts.withColumn("action", F.lit(KEPT))
        for dimension, ids in duplicates.items():
            updates = {
                dimension.id: F.col("survivor"),
                "load_dttm": timestamp_ntz_literal(run_time),
                "action": F.lit(UPDATED),
            }
            facts = facts.join(ids, dimension.id, "left")
            facts = facts.withColumns(
                {
                    name: F.nvl2("survivor", value, name)
                    for name, value in updates.items()
                }
            )
            facts = facts.drop("survivor")
        warehouse.rewrite(ORDER, facts)

        survivors = {
            dimension: star[dimension]
            .join(ids, dimension.id, "left_anti")
            .withColumn("action", F.lit(KEPT))
            for dimension, ids in duplicates.items()
        }
        run_concurrently(
            spark,
            *(
                partial(warehouse.rewrite, dimension, rows)
                for dimension, rows in survivors.items()
            ),
        )


def repair_warehouse(
    spark: SparkSession, input_dir: str, output_dir: str, run_time: datetime
) -> Mart:
    """Deduplicate the dimensions and update the customer report if it exists."""
    warehouse = Warehouse(spark, output_dir, seed_dir=input_dir)
    mart = Mart(spark, output_dir)
    collapse_duplicates(warehouse, run_time)
    if mart.rows.exists():
        star = warehouse.star()
        mart.drop_unknown_customers(star)
        mart.increment(star, run_time.date())
    return mart


def report_after_duplicates_repair(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the customer report, updated incrementally after merging duplicate customers."""
    output_dir = create_session_folder(spark, "repair")
    build_report(spark, data_dir, output_dir, run_time)
    return repair_warehouse(spark, data_dir, output_dir, run_time).read()


def dimension_duplicates_repair(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the facts after deduplicating the dimensions; `repointed` flags rows whose foreign keys changed."""
    warehouse = Warehouse(
        spark, create_session_folder(spark, "repair"), seed_dir=data_dir
    )
    collapse_duplicates(warehouse, run_time)
    return warehouse.last_merge(ORDER).select(
        *ORDER.schema.names, (F.col("action") == UPDATED).alias("repointed")
    )
