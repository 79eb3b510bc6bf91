"""Shuffle tests for deduplicating dimension members."""

from kilnhouse.entities import ORDER
from kilnhouse.identity.repair import collapse_duplicates
from kilnhouse.plans.warehouse import Warehouse
from tests.builders import FIRST_RUN_TIME, make_fact, make_person
from tests.support import values, write_tables


def test_remaps_foreign_keys_without_shuffling_facts(spark, tmp_path, shuffles):
    duplicates = [make_person("customer", "Ann", customer_id) for customer_id in (1, 2)]
    seed_dir = write_tables(
        tmp_path / "seed",
        d_customer=duplicates,
        f_order=[make_fact(1, 1), make_fact(2, 2), make_fact(3, 9)],
    )
    warehouse = Warehouse(spark, f"{tmp_path}/out", seed_dir=seed_dir)
    exchanges = shuffles(collapse_duplicates, warehouse, FIRST_RUN_TIME)
    assert exchanges and not any("order_id" in columns for columns in exchanges)
    assert values(warehouse.read(ORDER), "order_id", "customer_id") == {
        (1, 1): 1,
        (2, 1): 1,
        (3, 9): 1,
    }
