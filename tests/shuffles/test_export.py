"""Shuffle tests for the denormalized order export."""

from kilnhouse.plans.report_queries import order_star_export


def test_customer_attributes_are_shuffled_once_not_per_order(
    spark, small_dir, shuffles
):
    [columns] = [
        columns
        for columns in shuffles(order_star_export, spark, small_dir)
        if "customer_address" in columns
    ]
    assert "order_id" not in columns
