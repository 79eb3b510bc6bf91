"""Models persisted across runs: retrained periodically and used to score the orders of every load."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.entities import ORDER, ORDER_NATURAL_KEY, PRODUCT
from kilnhouse.functions.dates import completion_days
from kilnhouse.models.completion_days import CompletionModel
from kilnhouse.models.product_type import ProductTypeModel
from kilnhouse.operators.upsert import INSERTED
from kilnhouse.plans.jobs import load_warehouse
from kilnhouse.plans.load_queries import RUN_TIME
from kilnhouse.plans.star import Star
from kilnhouse.plans.warehouse import Warehouse, make_run_id
from kilnhouse.session import run_concurrently, create_session_folder
from kilnhouse.sources.table import Table


def train_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    run_time: datetime,
) -> None:
    """Train the completion time and product type models on the warehouse, and persist both."""
    star = Warehouse(spark, output_dir, seed_dir=input_dir).star((ORDER, PRODUCT))
    completion_model, type_model = _create_models(spark, model_dir)
    run_concurrently(
        spark,
        partial(completion_model.train, star, run_time.date()),
        partial(type_model.train, star[PRODUCT]),
    )


def score_new_orders(
    spark: SparkSession, output_dir: str, model_dir: str, run_time: datetime
) -> DataFrame:
    """Predict completion time and product type for the orders inserted by the last load, using the persisted models.

    Scores are written to the run's `run_id` partition of `order_scores`, so a rerun overwrites its own output.
    """
    warehouse, (completion_model, type_model) = Warehouse(
        spark, output_dir
    ), _create_models(spark, model_dir)
    star = warehouse.star().with_facts(
        warehouse.last_merge(ORDER).filter(F.col("action") == INSERTED)
    )
    ordered_products = star[PRODUCT].join(
        star.facts.select("product_id").distinct(), "product_id"
    )
    # Run the model's joins before widening the orders with name and description columns.
    orders_with_type = star.facts.join(
        star[PRODUCT].select("product_id", "product_type"), "product_id"
    )
    scored_tables = {
        ORDER.table: completion_model.score(orders_with_type).drop("product_type"),
        PRODUCT.table: type_model.score(ordered_products),
    }
    days = completion_days()
    run_id = make_run_id(run_time)
    orders = Star({**star.tables, **scored_tables}).orders()
    scores = orders.select(
        *("order_id", *ORDER_NATURAL_KEY, "product_type", "predicted_type"),
        *(
            F.when(days >= 0, days).alias("actual_days"),
            "predicted_days",
            F.lit(run_id).alias("run_id"),
        ),
    )
    table = Table(spark, f"{output_dir}/order_scores", scores.schema, "run_id")
    table.write_partition(scores, run_id)
    return table.read([run_id])


def nightly_load_and_score(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Train on the existing warehouse, load the sources, and score every new order with the persisted models."""
    output_dir = create_session_folder(spark, "load")
    model_dir = create_session_folder(spark, "models")
    train_models(spark, data_dir, output_dir, model_dir, run_time)
    load_warehouse(spark, data_dir, output_dir, run_time)
    return score_new_orders(spark, output_dir, model_dir, run_time).drop(
        "order_id", "run_id"
    )


def _create_models(
    spark: SparkSession, model_dir: str
) -> tuple[CompletionModel, ProductTypeModel]:
    return CompletionModel(spark, f"{model_dir}/completion_days"), ProductTypeModel(
        spark, f"{model_dir}/product_type"
    )
