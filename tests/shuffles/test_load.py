"""Shuffle tests for loading source extracts and identifying their dimension members."""

from kilnhouse import schemas
from kilnhouse.entities import CRAFTSMAN, CUSTOMER, PRODUCT
from kilnhouse.plans.jobs import load_warehouse
from kilnhouse.plans.warehouse import Warehouse
from tests.builders import FIRST_RUN_TIME, make_person, make_source_order
from tests.support import values, write_tables


def test_only_incomplete_orders_shuffle_full_rows_and_unmatched_rows_add_no_members(
    spark, tmp_path, shuffles
):
    orders = [
        make_source_order(kind=product_type, customer_id=i)
        for i, product_type in enumerate(["glass", "wood", "clay"], 1)
    ]
    customers = [
        make_person("customer", "Ann"),
        make_person("customer", "Bob", 2, email=None),
        make_person("customer", "Cy", 4),
    ]
    craftsmen = [make_person("craftsman", "Max")]
    tables = {
        "src3_orders": orders * 2,
        "src3_customers": customers * 2,
        "src3_craftsmen": craftsmen,
    }
    exchanges = shuffles(
        load_warehouse,
        spark,
        write_tables(tmp_path / "in", **tables),
        f"{tmp_path}/out",
        FIRST_RUN_TIME,
    )
    assert any(
        {"customer_id", "_row"} <= columns and "product_name" not in columns
        for columns in exchanges
    )
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    names = [
        sorted(values(warehouse.read(dimension), dimension.key[0]).elements())
        for dimension in (CRAFTSMAN, PRODUCT, CUSTOMER)
    ]
    assert names == [[("Max",)], [("glass piece",), ("wood piece",)], [("Ann",)]]
    assert values(warehouse.star().orders(), "product_type", "customer_name") == {
        ("glass", "Ann"): 1
    }
    quarantined_row = tuple(
        (orders[1] | customers[1])[name] for name in schemas.STAGED.names
    )
    assert values(warehouse.quarantine.read(), *schemas.STAGED.names) == {
        quarantined_row: 1
    }
