"""Shuffle tests for the full mart build."""

from datetime import date, datetime

import pytest

from kilnhouse import schemas
from kilnhouse.entities import CUSTOMER
from kilnhouse.operators import relations
from kilnhouse.plans.mart import Mart
from kilnhouse.plans.report import order_lines, report_rows
from tests.builders import (
    FIRST_RUN_TIME,
    SECOND_RUN_TIME,
    make_fact,
    make_person,
    make_product,
    make_star,
)
from tests.support import values

RUN_DATE = date(2023, 1, 1)


@pytest.fixture
def star(spark):
    """Build a star schema in which customer 1 has most of the orders.

    The most recently loaded craftsman has a single order, which references an unknown customer.
    """
    load_times = {1: datetime(2021, 1, 1), 2: FIRST_RUN_TIME, 3: SECOND_RUN_TIME}
    facts = [
        make_fact(i, max(i - 50, 1), i % 3, 1, f"2022-0{i % 4 + 1}-01")
        for i in range(60)
    ]
    return make_star(
        spark,
        d_customer=[
            make_person("customer", f"c{customer_id}", customer_id)
            for customer_id in range(1, 10)
        ],
        d_craftsman=[
            make_person("craftsman", "Max", craftsman_id) | {"load_dttm": load_time}
            for craftsman_id, load_time in load_times.items()
        ],
        d_product=[make_product("glass", "10.00")],
        f_order=[*facts, make_fact(60, 99, 3)],
    )


def test_monthly_aggregation_needs_no_extra_shuffle(spark, star, tmp_path, shuffles):
    mart = Mart(spark, str(tmp_path))
    assert (
        sum(
            "month" in columns and "days" not in columns
            for columns in shuffles(mart.build, star, RUN_DATE)
        )
        == 0
    )
    assert mart.log.watermark() == FIRST_RUN_TIME.date()


def test_hot_key_handling_does_not_change_report(spark, star, tmp_path, monkeypatch):
    monkeypatch.setattr(relations, "HOT_KEY_ROWS", 10)
    assert relations.hot_keys(star.facts, "customer_id") == [1]
    mart = Mart(spark, str(tmp_path))
    columns = schemas.CUSTOMER_REPORT.names
    mart.build(star, RUN_DATE)
    assert values(mart.read(), *columns) == values(
        report_rows(order_lines(star), star[CUSTOMER]), *columns
    )
    initial_rows = values(mart.read())
    assert mart.increment(star, RUN_DATE).known_customers == 4
    assert values(mart.read()) == initial_rows
