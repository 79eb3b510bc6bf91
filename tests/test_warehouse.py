"""Tests for individual warehouse load rules."""

from datetime import date, datetime

import pytest

from kilnhouse.entities import CRAFTSMAN, CUSTOMER, ENTITIES, ORDER, PRODUCT
from kilnhouse.operators.upsert import MergeOptions, OnMatch
from kilnhouse.plans import jobs
from kilnhouse.plans.history import DimensionHistory
from kilnhouse.plans.staging import stage_facts, stage_valid_orders
from kilnhouse.plans.warehouse import Warehouse
from tests.builders import (
    INITIAL_LOAD_TIME,
    FIRST_RUN_TIME,
    SECOND_RUN_TIME,
    make_fact,
    make_df,
    make_person,
    make_product,
    make_source_order,
    staged,
    make_star,
)
from tests.support import settings, values, write_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create()
    return warehouse


def test_conflicting_rows_deduplicate_to_one_dimension_row_and_one_fact(
    spark, warehouse
):
    staged_df = staged(
        spark,
        make_source_order(
            order_status="done",
            craftsman_address="1 Row",
            craftsman_birthday=date(1999, 1, 1),
        ),
        make_source_order(
            order_status="returned",
            order_completion_date=date(2022, 4, 1),
            craftsman_address=None,
        ),
        make_source_order(
            order_status=None, craftsman_address="2 Row", craftsman_birthday=None
        ),
    )
    warehouse.load(staged_df, FIRST_RUN_TIME)
    assert values(warehouse.read(CRAFTSMAN), *CRAFTSMAN.attributes) == {
        ("2 Row", None): 1
    }
    assert values(warehouse.read(ORDER), *ORDER.attributes) == {(None, "done"): 1}


def test_strict_load_rejects_conflicts_but_allows_exact_duplicates(spark, warehouse):
    warehouse.load(
        staged(spark, make_source_order(), make_source_order()),
        FIRST_RUN_TIME,
        strict=True,
    )
    with pytest.raises(Exception, match="conflicting customer rows"):
        warehouse.load(
            staged(
                spark, make_source_order(), make_source_order(customer_address=None)
            ),
            SECOND_RUN_TIME,
            strict=True,
        )
    assert values(warehouse.read(CUSTOMER), "load_dttm") == {(FIRST_RUN_TIME,): 1}


def test_incomplete_business_key_is_quarantined_once_and_other_dimensions_load(
    spark, warehouse
):
    for _ in range(2):
        warehouse.load(
            staged(
                spark,
                make_source_order(customer_email=None),
                make_source_order(customer_email=None),
            ),
            FIRST_RUN_TIME,
        )
    assert [warehouse.read(entity).count() for entity in ENTITIES] == [1, 1, 0, 0]
    assert values(warehouse.quarantine.read(), "reasons", "run_id") == {
        ("null_customer_key", "20220501T030000"): 1
    }


def test_product_merge_inserts_on_price_change_and_updates_on_type_change(
    spark, warehouse
):
    warehouse.merge_dimension(
        PRODUCT, staged(spark, make_source_order()), MergeOptions(FIRST_RUN_TIME)
    )
    updates_df = staged(
        spark,
        make_source_order(product_type="glass"),
        make_source_order(price="101.00"),
    )
    warehouse.merge_dimension(PRODUCT, updates_df, MergeOptions(SECOND_RUN_TIME))
    merge_actions = values(warehouse.last_merge(PRODUCT), "product_type", "action")
    assert merge_actions == {("glass", "updated"): 1, ("jewelry", "inserted"): 1}


@pytest.mark.parametrize(
    ("on_match", "expected"),
    [
        (
            OnMatch.OVERWRITE,
            {
                ("Same", "5 Row", SECOND_RUN_TIME),
                ("Up", "9 Row", SECOND_RUN_TIME),
                ("Down", None, SECOND_RUN_TIME),
            },
        ),
        (
            OnMatch.IF_CHANGED,
            {
                ("Same", "5 Row", FIRST_RUN_TIME),
                ("Up", "9 Row", SECOND_RUN_TIME),
                ("Down", None, SECOND_RUN_TIME),
            },
        ),
        (
            OnMatch.IF_GREATER,
            {
                ("Same", "5 Row", FIRST_RUN_TIME),
                ("Up", "9 Row", SECOND_RUN_TIME),
                ("Down", "5 Row", FIRST_RUN_TIME),
            },
        ),
    ],
)
def test_merge_applies_on_match_policy(spark, warehouse, on_match, expected):
    initial_df = staged(
        spark,
        *(
            make_source_order(name, customer_address="5 Row")
            for name in ("Same", "Up", "Down", "Absent")
        ),
    )
    new_addresses = {"Same": "5 Row", "Up": "9 Row", "Down": None}
    updates_df = staged(
        spark,
        *(
            make_source_order(name, customer_address=address)
            for name, address in new_addresses.items()
        ),
    )
    warehouse.merge_dimension(CUSTOMER, initial_df, MergeOptions(FIRST_RUN_TIME))
    warehouse.merge_dimension(
        CUSTOMER, updates_df, MergeOptions(SECOND_RUN_TIME, on_match)
    )
    stored_rows = values(
        warehouse.read(CUSTOMER), "customer_name", "customer_address", "load_dttm"
    )
    assert set(stored_rows) == expected | {("Absent", "5 Row", FIRST_RUN_TIME)}


def test_load_rewrites_only_affected_partitions_without_reusing_ids(spark, warehouse):
    april_overrides = {"order_created_date": date(2022, 4, 1)}
    warehouse.load(
        staged(spark, make_source_order("Ann"), make_source_order("Bob")),
        FIRST_RUN_TIME,
    )
    march_files = set(warehouse.read(ORDER).inputFiles())
    warehouse.load(
        staged(
            spark,
            make_source_order("Ann", **april_overrides),
            make_source_order("Bob", **april_overrides),
        ),
        SECOND_RUN_TIME,
    )
    assert march_files < set(warehouse.read(ORDER).inputFiles())
    assert len(values(warehouse.read(ORDER), "order_id")) == 4
    assert values(warehouse.last_merge(ORDER), "action") == {
        ("kept",): 2,
        ("inserted",): 2,
    }


def test_if_changed_load_does_not_rewrite_unchanged_data(spark, warehouse):
    march_order = make_source_order("Ann")
    april_order = make_source_order("Bob", order_created_date=date(2022, 4, 1))
    warehouse.load(staged(spark, march_order, april_order), FIRST_RUN_TIME)

    def get_data_files():
        return {
            file for entity in ENTITIES for file in warehouse.read(entity).inputFiles()
        }

    initial_files = get_data_files()
    warehouse.load(
        staged(spark, march_order, april_order), SECOND_RUN_TIME, OnMatch.IF_CHANGED
    )
    assert get_data_files() == initial_files
    warehouse.load(
        staged(spark, march_order, april_order | {"order_status": "done"}),
        SECOND_RUN_TIME,
        OnMatch.IF_CHANGED,
    )
    assert [
        "order_month=2022-04" in file for file in get_data_files() ^ initial_files
    ] == [True, True]
    load_timestamps = values(warehouse.read(ORDER), "order_status", "load_dttm")
    assert load_timestamps == {
        ("created", FIRST_RUN_TIME): 1,
        ("done", SECOND_RUN_TIME): 1,
    }


def test_first_load_rejects_non_empty_warehouse(spark, warehouse, tmp_path):
    warehouse.merge_dimension(
        CUSTOMER, staged(spark, make_source_order()), MergeOptions(FIRST_RUN_TIME)
    )
    with pytest.raises(FileExistsError):
        jobs.first_load(
            spark, write_tables(tmp_path / "input"), str(tmp_path), SECOND_RUN_TIME
        )


def test_new_dimension_row_does_not_reuse_id_referenced_by_orphan_facts(
    spark, tmp_path
):
    orphan_facts = [make_fact(i, customer=i) for i in range(2, 50)]
    seed_dir = write_tables(
        tmp_path, d_customer=[make_person("customer", "Ann", 1)], f_order=orphan_facts
    )
    warehouse = Warehouse(spark, f"{tmp_path}/out", seed_dir)
    warehouse.load(staged(spark, make_source_order("Bob")), FIRST_RUN_TIME)
    assert values(warehouse.star().joined(CUSTOMER), "customer_name") == {("Bob",): 1}


def test_load_timestamp_is_independent_of_session_time_zone(spark, warehouse):
    dst_gap_time = datetime(2023, 3, 26, 2, 30, 0, 1)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        warehouse.merge_dimension(
            CUSTOMER, staged(spark, make_source_order()), MergeOptions(dst_gap_time)
        )
    assert values(warehouse.read(CUSTOMER), "load_dttm") == {(dst_gap_time,): 1}


def test_reading_missing_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path)).read(ORDER)


def test_dimension_history_adds_version_only_on_change(spark, tmp_path):
    history = DimensionHistory(spark, str(tmp_path), CUSTOMER)
    dimension_df = make_df(
        spark, "d_customer", [make_person("customer", "Ann", 7, address="Old")]
    )
    third_run_time = datetime(2022, 5, 3)
    for address, run_time in [
        ("New", FIRST_RUN_TIME),
        ("New", SECOND_RUN_TIME),
        (None, third_run_time),
    ]:
        history.merge(
            staged(spark, make_source_order(customer_address=address)),
            dimension_df,
            run_time,
        )
    assert values(
        history.table.read(),
        "prior_id",
        "version",
        "customer_address",
        "valid_from",
        "valid_to",
    ) == {
        (7, 1, "Old", INITIAL_LOAD_TIME, FIRST_RUN_TIME): 1,
        (7, 2, "New", FIRST_RUN_TIME, third_run_time): 1,
        (7, 3, None, third_run_time, None): 1,
    }


def test_validation_splits_staged_rows_into_accepted_and_quarantined(spark, tmp_path):
    staged_df = staged(
        spark,
        make_source_order("Ann"),
        make_source_order("Bob", price="0.00"),
        make_source_order("Cy", craftsman_name=None, order_status="lost"),
    )
    assert set(
        values(
            stage_valid_orders(staged_df, str(tmp_path)),
            "customer_name",
            "reasons",
            "quarantined",
        )
    ) == {
        ("Bob", "price_not_positive", False),
        ("Cy", "null_craftsman_key,unknown_status", True),
    }
    assert set(
        values(spark.read.parquet(f"{tmp_path}/staged_accepted"), "customer_name")
    ) == {("Ann",), ("Bob",)}
    assert set(
        values(spark.read.parquet(f"{tmp_path}/staged_quarantined"), "customer_name")
    ) == {("Cy",)}


def test_key_resolution_uses_smallest_id_and_writes_unresolved_orders_separately(
    spark, tmp_path
):
    star = make_star(
        spark,
        d_customer=[
            make_person("customer", "Ann", 9),
            make_person("customer", "Ann", 4),
        ],
        d_craftsman=[make_person("craftsman", "Max", 5)],
        d_product=[make_product("jewelry", "100.00", 6)],
    )
    facts_df = stage_facts(
        staged(spark, make_source_order("Ann"), make_source_order("ann")),
        star,
        str(tmp_path),
    )
    assert values(facts_df, "product_id", "craftsman_id", "customer_id") == {
        (6, 5, 4): 1
    }
    unresolved_df = spark.read.parquet(f"{tmp_path}/unresolved_orders")
    unresolved_rows = values(
        unresolved_df,
        "customer_name",
        "source_customer_id",
        "customer_id",
        "product_id",
    )
    assert unresolved_rows == {("ann", 1, None, 6): 1}
