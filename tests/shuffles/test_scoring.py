"""Shuffle tests for scoring newly loaded orders."""

from kilnhouse.models.nightly import score_new_orders, train_models
from kilnhouse.plans.warehouse import Warehouse
from tests.builders import (
    FIRST_RUN_TIME,
    make_fact,
    make_product,
    make_source_order,
    staged,
)
from tests.support import write_tables


def test_scoring_does_not_shuffle_customer_name_with_orders(spark, tmp_path, shuffles):
    completed_order = make_fact(1, 1, 1, 1, "2022-03-01", "2022-03-05", "done")
    seed_dir = write_tables(
        tmp_path / "seed",
        d_product=[make_product("glass", "10.00")],
        f_order=[completed_order],
    )
    output_dir = f"{tmp_path}/out"
    model_dir = f"{tmp_path}/models"
    train_models(spark, seed_dir, output_dir, model_dir, FIRST_RUN_TIME)
    Warehouse(spark, output_dir, seed_dir=seed_dir).load(
        staged(spark, make_source_order()), FIRST_RUN_TIME
    )
    exchanges = shuffles(score_new_orders, spark, output_dir, model_dir, FIRST_RUN_TIME)
    assert exchanges and not any(
        {"order_id", "customer_name"} <= columns for columns in exchanges
    )
