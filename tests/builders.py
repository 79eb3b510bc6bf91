"""Builders for test rows and DataFrames. All people, addresses and products are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa

from kilnhouse import schemas
from kilnhouse.plans.star import Star
from tests.support import make_arrow_table

INITIAL_LOAD_TIME = datetime(2022, 1, 1, 3)
FIRST_RUN_TIME = datetime(2022, 5, 1, 3)
SECOND_RUN_TIME = datetime(2022, 5, 2, 3)


def make_person(role, name, number=1, **overrides):
    fields = {
        "id": number,
        "name": name,
        "address": f"1 {name} Row",
        "birthday": date(1980, 1, 1),
        "email": f"{name}@shop.example",
    }
    return {
        f"{role}_{field}": value for field, value in (fields | overrides).items()
    } | {"load_dttm": INITIAL_LOAD_TIME}


def make_product(kind, price, number=1, **overrides):
    fields = {
        "id": number,
        "name": f"{kind} piece",
        "description": "handmade",
        "type": kind,
    }
    fields["price"] = price and Decimal(price)
    return {
        f"product_{field}": value for field, value in (fields | overrides).items()
    } | {"load_dttm": INITIAL_LOAD_TIME}


def make_order_state(created="2022-03-01", completed=None, status="created"):
    return {
        "order_created_date": date.fromisoformat(created),
        "order_completion_date": completed and date.fromisoformat(completed),
        "order_status": status,
    }


def make_source_order(
    customer="Ann",
    craftsman="Max",
    kind="jewelry",
    price="100.00",
    *order_state,
    **overrides,
):
    """Build a denormalised source order row."""
    dimension_fields = (
        make_person("customer", customer)
        | make_person("craftsman", craftsman)
        | make_product(kind, price)
    )
    return (
        {"order_id": 1} | dimension_fields | make_order_state(*order_state) | overrides
    )


def make_fact(
    number, customer=1, craftsman=1, product=1, *order_state, loaded=INITIAL_LOAD_TIME
):
    """Build a row for the warehouse order fact table."""
    ids = {
        "order_id": number,
        "customer_id": customer,
        "craftsman_id": craftsman,
        "product_id": product,
    }
    return ids | make_order_state(*order_state) | {"load_dttm": loaded}


def without_birthday(orders):
    return orders.drop_columns("customer_birthday")


def with_status_as_number(orders):
    return orders.drop_columns("order_status").append_column(
        "order_status", pa.array([1.5] * len(orders))
    )


# Transformations that deliberately break the schema of a wide orders file.
SCHEMA_CORRUPTIONS = [without_birthday, with_status_as_number]


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.INPUT_TABLES[table_name]
    )


def staged(spark, *rows):
    return make_df(spark, "src1_wide", rows)


def make_star(spark, **rows_by_table):
    return Star(
        {
            name: make_df(spark, name, rows_by_table.get(name, []))
            for name in schemas.WAREHOUSE_TABLES
        }
    )
