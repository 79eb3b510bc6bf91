"""Tests for the customer report mart: metrics, incremental refresh and backfill."""

from datetime import date, datetime
from unittest.mock import patch

import pytest

from kilnhouse import schemas
from kilnhouse.plans.mart import MART_KEY, Mart
from kilnhouse.plans.report_sql import CUSTOMER_REPORT
from kilnhouse.plans.summary import IncrementResult, SinkCounts
from tests.builders import (
    SECOND_RUN_TIME,
    make_fact,
    make_person,
    make_product,
    make_star,
)
from tests.support import values

ANN, BOB, CY = 1, 2, 3
WATERMARK = date(2022, 5, 1)
RUN_DATE = date(2022, 5, 2)
DIMENSION_ROWS = {
    "d_customer": [
        make_person("customer", name, customer_id)
        for customer_id, name in enumerate(["Ann", "Bob", "Cy"], 1)
    ],
    "d_craftsman": [
        make_person("craftsman", "Max", 1),
        make_person("craftsman", "Mia", 2),
    ],
    "d_product": [
        make_product("jewelry", "100.00", 1),
        make_product("textile", "50.50", 2),
        make_product("ceramics", "10.01", 3),
        make_product("glass", "999999999.99", 4),
    ],
}
INITIAL_ORDERS = [
    make_fact(1, ANN, 1, 1, "2022-03-01", "2022-03-05", "done"),
    make_fact(2, ANN, 1, 2, "2022-03-10", None, "in progress"),
    make_fact(3, ANN, 2, 1, "2022-03-15", "2022-03-18", "done"),
    make_fact(4, ANN, 1, 1, "2022-04-02", None, "created"),
    make_fact(5, BOB, 2, 3, "2022-03-20", None, "delivery"),
    make_fact(6, BOB, 2, 2, "2022-03-21", "2022-03-31", "done"),
]
ANN_COMPLETED_ORDER = make_fact(
    4, ANN, 1, 1, "2022-04-02", "2022-04-06", "done", loaded=SECOND_RUN_TIME
)
BOB_REPEAT_ORDER = make_fact(7, BOB, 1, 1, "2022-04-01", loaded=SECOND_RUN_TIME)


def build_star_schema(spark, *fact_updates, **dimension_overrides):
    facts = {row["order_id"]: row for row in [*INITIAL_ORDERS, *fact_updates]}
    return make_star(
        spark, f_order=facts.values(), **DIMENSION_ROWS | dimension_overrides
    )


def get_metrics_by_key(df):
    """Map each (customer_id, report_period) to its space-separated metrics, in report column order."""
    metric_columns = [
        name
        for name in schemas.CUSTOMER_REPORT.names
        if name not in (*schemas.CUSTOMER_COLUMNS.names, *MART_KEY)
    ]
    return {
        (row.customer_id, row.report_period): " ".join(
            str(row[name]) for name in metric_columns
        )
        for row in df.collect()
    }


@pytest.fixture
def mart(spark, tmp_path):
    mart = Mart(spark, str(tmp_path))
    mart.fill(build_star_schema(spark), WATERMARK)
    mart.log.append(WATERMARK)
    return mart


def test_initial_load_metrics(mart):
    assert mart.read().schema == schemas.MART
    assert get_metrics_by_key(mart.read()) == {
        (ANN, "2022-03"): "250.50 25.05 3 83.50 3.5 jewelry 1 0 1 0 2 1",
        (ANN, "2022-04"): "100.00 10.00 1 100.00 0.0 jewelry 1 1 0 0 0 1",
        (BOB, "2022-03"): "60.51 6.05 2 30.26 10.0 ceramics 2 0 0 1 1 1",
    }


def test_increment_upserts_rows_and_preserves_ids(spark, mart):
    original_ids = values(mart.read(), "id", *MART_KEY)
    result = mart.increment(
        build_star_schema(
            spark,
            ANN_COMPLETED_ORDER,
            BOB_REPEAT_ORDER,
            make_fact(8, CY, loaded=SECOND_RUN_TIME),
        ),
        RUN_DATE,
    )
    expected_sinks = (
        SinkCounts("mart", 3, inserted=2, updated=3),
        SinkCounts("log", 1, inserted=1),
    )
    assert result == IncrementResult(
        RUN_DATE, WATERMARK, 3, 2, 1, date(2022, 1, 1), expected_sinks
    )
    assert get_metrics_by_key(mart.read()) == {
        (ANN, "2022-03"): "250.50 25.05 3 83.50 3.5 jewelry 1 0 1 0 2 1",
        (ANN, "2022-04"): "100.00 10.00 1 100.00 4.0 jewelry 1 0 0 0 1 0",
        (BOB, "2022-03"): "60.51 6.05 2 30.26 10.0 ceramics 2 0 0 1 1 1",
        (BOB, "2022-04"): "100.00 10.00 1 100.00 0.0 ceramics 2 1 0 0 0 1",
        (CY, "2022-03"): "100.00 10.00 1 100.00 0.0 jewelry 1 1 0 0 0 1",
    }
    assert original_ids < values(mart.read(), "id", *MART_KEY)
    assert len(values(mart.read(), "id")) == 5
    assert mart.log.watermark() == WATERMARK


def test_address_change_updates_customer_without_rewriting_other_partitions(
    spark, mart
):
    april_files = set(mart.rows.read(["2022-04"]).inputFiles())
    updated_customer = make_person("customer", "Bob", BOB, address="New Row") | {
        "load_dttm": SECOND_RUN_TIME
    }
    mart.increment(
        build_star_schema(
            spark, d_customer=[DIMENSION_ROWS["d_customer"][0], updated_customer]
        ),
        RUN_DATE,
    )
    assert set(
        values(mart.last_refresh(), "customer_address", "report_period", "action")
    ) == {
        ("1 Ann Row", "2022-03", "kept"),
        ("1 Ann Row", "2022-04", "kept"),
        ("New Row", "2022-03", "updated"),
    }
    assert april_files < set(mart.read().inputFiles())
    assert mart.log.watermark() == SECOND_RUN_TIME.date()


def test_new_order_rewrites_only_its_partition_for_customer_active_in_all_months(
    spark, mart
):
    march_files = set(mart.rows.read(["2022-03"]).inputFiles())
    mart.increment(
        build_star_schema(
            spark, make_fact(7, ANN, 1, 1, "2022-04-09", loaded=SECOND_RUN_TIME)
        ),
        RUN_DATE,
    )
    assert march_files < set(mart.read().inputFiles())
    assert set(values(mart.last_refresh(), *MART_KEY, "count_order", "action")) == {
        (ANN, "2022-03", 3, "updated"),
        (ANN, "2022-04", 2, "updated"),
        (BOB, "2022-03", 2, "kept"),
    }


def test_build_failure_during_computation_leaves_mart_and_log_unchanged(spark, mart):
    star = build_star_schema(spark)
    rows_before = values(mart.read())
    with pytest.raises(Exception, match="unreadable"):
        mart.build(
            star.with_facts(
                star.facts.filter("if(order_id = 3, raise_error('unreadable'), true)")
            ),
            RUN_DATE,
        )
    assert (values(mart.read()), mart.log.watermark()) == (rows_before, WATERMARK)


def test_invalid_row_is_quarantined_until_corrected(spark, mart):
    result = mart.increment(
        build_star_schema(
            spark, make_fact(4, ANN, 1, 4, "2022-04-02", loaded=SECOND_RUN_TIME)
        ),
        RUN_DATE,
    )
    assert result.sinks[0] == SinkCounts("mart", 3, updated=1, removed=1, rejected=1)
    assert set(get_metrics_by_key(mart.read())) == {(ANN, "2022-03"), (BOB, "2022-03")}
    rejected = values(mart.rejected.read(), *MART_KEY, "column_name", "problem")
    assert rejected == {(ANN, "2022-04", "avg_price_order", "overflow"): 1}
    mart.increment(build_star_schema(spark, ANN_COMPLETED_ORDER), RUN_DATE)
    assert (ANN, "2022-04") in get_metrics_by_key(mart.read())
    assert mart.rejected.read().isEmpty()


def test_increment_ignores_row_loaded_exactly_at_watermark_and_logs_run_date(
    spark, mart
):
    folders_before = mart.rows.version().folders
    result = mart.increment(
        build_star_schema(spark, make_fact(9, CY, loaded=datetime(2022, 5, 1))),
        RUN_DATE,
    )
    assert (result.delta_orders, mart.rows.version().folders) == (0, folders_before)
    assert values(mart.last_refresh(), "action") == {("kept",): 3}
    assert set(values(mart.log.table.read())) == {(1, WATERMARK), (2, RUN_DATE)}


def test_increment_retry_after_log_failure_is_idempotent(spark, mart, tmp_path):
    star = build_star_schema(spark, ANN_COMPLETED_ORDER, BOB_REPEAT_ORDER)
    with patch.object(mart.log, "append", side_effect=OSError), pytest.raises(OSError):
        mart.increment(star, RUN_DATE)
    rows_after_failure = values(mart.read())
    restarted_mart = Mart(spark, str(tmp_path))
    restarted_mart.increment(star, RUN_DATE)
    assert values(restarted_mart.read()) == rows_after_failure
    assert values(restarted_mart.with_log_state(), "log_rows", "logged_date") == {
        (2, date(2022, 1, 1)): 4
    }


def test_failed_publish_adds_no_log_entry(spark, mart):
    with patch.object(mart.rows, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        mart.increment(build_star_schema(spark, BOB_REPEAT_ORDER), RUN_DATE)
    assert mart.log.table.read().count() == 1


def test_backfill_overwrites_only_requested_periods_and_ranks_over_full_history(
    spark, mart
):
    march_rows = values(mart.rows.read(["2022-03"]))
    mart.backfill(
        build_star_schema(
            spark, BOB_REPEAT_ORDER, make_fact(8, CY, loaded=SECOND_RUN_TIME)
        ),
        "2022-04",
        "2022-06",
    )
    assert values(mart.rows.read(["2022-03"])) == march_rows
    assert (
        get_metrics_by_key(mart.read())[BOB, "2022-04"]
        == "100.00 10.00 1 100.00 0.0 ceramics 2 1 0 0 0 1"
    )
    assert len(values(mart.read(), "id")) == 4
    with pytest.raises(ValueError, match="lies after"):
        mart.backfill(build_star_schema(spark), "2022-06", "2022-04")
