"""Shuffle tests for the incremental mart refresh."""

from datetime import date

from kilnhouse.plans.mart import Mart
from kilnhouse.plans.star import Star


def test_incremental_refresh_does_not_shuffle_full_report_rows(
    spark, small_dir, tmp_path, shuffles
):
    star = Star.read(spark, small_dir)
    mart = Mart(spark, str(tmp_path))
    mart.build(star.as_of(date(2024, 6, 1)), date(2024, 6, 1))
    exchanges = shuffles(mart.increment, star, date(2025, 1, 1))
    valid_row_exchanges = [
        columns
        for columns in exchanges
        if "report_period" in columns and "problem" not in columns
    ]
    assert valid_row_exchanges and not any(
        "customer_address" in columns for columns in valid_row_exchanges
    )
    assert {row.action for row in mart.last_refresh().collect()} == {
        "kept",
        "updated",
        "inserted",
    }
