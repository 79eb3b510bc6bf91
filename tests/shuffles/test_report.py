"""Shuffle tests for the customer report."""

from kilnhouse.entities import CUSTOMER
from kilnhouse.plans.report import order_lines, report_rows
from kilnhouse.plans.star import Star


def test_report_does_not_shuffle_order_id(spark, small_dir, shuffles):
    star = Star.read(spark, small_dir)
    exchanges = shuffles(report_rows, order_lines(star), star[CUSTOMER])
    assert exchanges and not any("order_id" in columns for columns in exchanges)
