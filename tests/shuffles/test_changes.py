"""Shuffle tests for order change detection."""

from datetime import date

import pytest

from kilnhouse.entities import DIMENSIONS, ENTITIES
from kilnhouse.operators import narrowing
from kilnhouse.plans.changes import changed_orders, is_changed_since
from kilnhouse.plans.star import Star
from tests.support import values


@pytest.mark.parametrize("short_list", [0, narrowing.SHORT_LIST])
def test_changed_orders_are_shuffled_once_per_dimension(
    spark, small_dir, shuffles, monkeypatch, short_list
):
    monkeypatch.setattr(narrowing, "SHORT_LIST", short_list)
    star = Star.read(spark, small_dir)
    watermark = date(2024, 6, 1)
    assert sum(
        "order_id" in columns for columns in shuffles(changed_orders, star, watermark)
    ) == len(DIMENSIONS)
    expected_df = star.orders().filter(is_changed_since(watermark, *ENTITIES))
    assert values(changed_orders(star, watermark), *expected_df.columns) == values(
        expected_df
    )
