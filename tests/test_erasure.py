"""Test erasure of inactive customers' PII from every stored copy. All personal data is synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kilnhouse.cli import main
from kilnhouse.entities import CUSTOMER
from kilnhouse.identity.erasure import erase_customers, erase_inactive_customers
from kilnhouse.plans.history import DimensionHistory
from kilnhouse.plans.mart import Mart
from kilnhouse.plans.warehouse import Warehouse
from tests.builders import (
    FIRST_RUN_TIME,
    make_fact,
    make_person,
    make_product,
    make_source_order,
    staged,
)
from tests.support import values, write_tables


@pytest.fixture
def shop(spark, tmp_path):
    """Return a warehouse, mart and customer history that include two inactive customers.

    One has a quarantined order and two history versions; the other has a rejected report row.
    """
    inactive_customers = [
        make_person("customer", "Idle Ann", 1),
        make_person("customer", "Idle Bo", 2, address=None),
    ]
    seed_dir = write_tables(
        tmp_path / "in",
        d_customer=[*inactive_customers, make_person("customer", "Cy", 3)],
        d_craftsman=[make_person("craftsman", "Max")],
        d_product=[make_product("glass", "10.00")],
        f_order=[make_fact(1, 1), make_fact(2, 2), make_fact(3, 3, 1, 1, "2023-01-01")],
    )
    output_dir = f"{tmp_path}/out"
    warehouse = Warehouse(spark, output_dir, seed_dir)
    mart = Mart(spark, output_dir)
    history = DimensionHistory(spark, output_dir, CUSTOMER)
    null_price_df = staged(
        spark, make_source_order("Idle Ann", price=None, customer_address="2 Idle Yard")
    )
    warehouse.set_aside(null_price_df, "first")
    history.merge(null_price_df, warehouse.read(CUSTOMER), FIRST_RUN_TIME)
    mart.build(warehouse.star(), FIRST_RUN_TIME.date())
    return warehouse, mart, history


def find_files_containing(text, root_dir):
    return [
        str(path)
        for path in Path(root_dir).rglob("*.parquet")
        if text in str(pq.read_table(path).to_pylist())
    ]


def test_erasure_removes_pii_from_all_files_of_same_run(spark, shop, tmp_path):
    _, mart, history = shop
    original_metrics = values(mart.read(), "id", "customer_id", "customer_money")
    assert erase_customers(spark.range(1, 3).toDF("customer_id"), *shop) == []
    assert find_files_containing("Idle", tmp_path / "out") == []
    assert (
        values(mart.read(), "id", "customer_id", "customer_money") == original_metrics
    )
    assert values(mart.rejected.read(), "customer_name", "customer_address") == {
        ("erased-2", None): 1
    }
    assert values(history.table.read(), "customer_name") == {
        ("erased-1",): 2,
        ("erased-2",): 1,
        ("Cy",): 1,
    }


def test_later_erasure_lists_earlier_writes_without_deleting_them_and_is_idempotent(
    spark, shop, tmp_path
):
    warehouse, mart, _ = shop
    pii_files = find_files_containing("Idle", tmp_path / "out")
    remaining_paths = erase_inactive_customers(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", datetime(2023, 1, 1)
    )
    assert sorted(find_files_containing("Idle", tmp_path / "out")) == sorted(pii_files)
    assert pii_files and all(
        path.startswith(tuple(remaining_paths)) for path in pii_files
    )
    assert values(mart.read(), "customer_name") == {("erased-1",): 1, ("Cy",): 1}

    state_after_erasure = values(warehouse.read(CUSTOMER)), values(mart.read())
    main(
        [
            "erase",
            "--input",
            f"{tmp_path}/in",
            "--output",
            f"{tmp_path}/out",
            "--cutoff",
            "2023-01-01",
        ]
    )
    assert (
        values(warehouse.read(CUSTOMER)),
        values(mart.read()),
    ) == state_after_erasure
