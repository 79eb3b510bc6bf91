"""Tests that streaming jobs match their batch equivalents, including after a mid-batch failure."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from kilnhouse import schemas
from kilnhouse.analytics.sql import MONEY, PLATFORM_MONEY, PRODUCT_ORDERS
from kilnhouse.cli import STREAMS
from kilnhouse.entities import CUSTOMER, ENTITIES, ORDER
from kilnhouse.plans.load_sql import build_initial_load_sql
from kilnhouse.plans.report_sql import CUSTOMER_REPORT, REPORT_VIOLATIONS
from kilnhouse.sources.sql import EXTERNAL_SOURCE_ORDERS, STAGED_ORDERS
from kilnhouse.streaming import batch_table
from kilnhouse.streaming.batch_table import BatchTable
from kilnhouse.streaming.staging import OrderCustomerJoinJob, StagingJob
from kilnhouse.streaming.totals import DailyRevenueJob, OrderProgressJob
from kilnhouse.streaming.warehouse import CustomerReportJob, WarehouseJob
from tests.builders import (
    SCHEMA_CORRUPTIONS,
    make_fact,
    make_person,
    make_product,
    make_source_order,
)
from tests.support import (
    assert_matches_sql,
    assert_unique,
    append_to_feed,
    run_sql,
    values,
    write_tables,
)


def run_with_failure_and_replay(spark, job_class, data_dir, tmp_path):
    """Stream the shuffled input in two batches, failing the second after its writes and then replaying it."""
    feed_dir = str(tmp_path / "feeds")
    output_dir = str(tmp_path / "out")
    rows_by_table = {
        table: run_sql(data_dir, f"FROM {table}").to_pylist()
        for table in job_class.feeds
    }
    for rows in rows_by_table.values():
        random.Random(8).shuffle(rows)

    class FailingJob(job_class):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise OSError("stopped before the batch was committed")

    for table, rows in rows_by_table.items():
        append_to_feed(feed_dir, table, rows[::2])
    job_class(spark, data_dir, output_dir).start(feed_dir).awaitTermination()
    for table, rows in rows_by_table.items():
        append_to_feed(feed_dir, table, rows[1::2])
    with pytest.raises(StreamingQueryException, match="stopped before"):
        FailingJob(spark, data_dir, output_dir).start(feed_dir).awaitTermination()
    job = job_class(spark, data_dir, output_dir)
    job.start(feed_dir).awaitTermination()
    return job


def test_streaming_staging_matches_batch_staging(spark, awkward_dir, tmp_path):
    assert_matches_sql(
        run_with_failure_and_replay(spark, StagingJob, awkward_dir, tmp_path).result(),
        awkward_dir,
        STAGED_ORDERS,
    )


def test_streaming_warehouse_matches_batch_load(spark, awkward_dir, tmp_path):
    job = run_with_failure_and_replay(spark, WarehouseJob, awkward_dir, tmp_path)
    id_columns = [entity.id for entity in ENTITIES]
    assert_matches_sql(
        job.result(),
        awkward_dir,
        build_initial_load_sql("FROM src1_wide"),
        free=id_columns,
    )
    for entity in ENTITIES:
        assert_unique(job.warehouse.read(entity).toArrow(), entity.id)
    assert job.warehouse.quarantine.partitions() == ["batch-0", "batch-1"]


def test_streaming_report_matches_full_build(spark, awkward_dir, tmp_path):
    job = run_with_failure_and_replay(spark, CustomerReportJob, awkward_dir, tmp_path)
    assert_unique(
        assert_matches_sql(job.result(), awkward_dir, CUSTOMER_REPORT, free=["id"]),
        "id",
    )
    rejected_df = job.mart.rejected.read().select(
        "customer_id", "report_period", "column_name", "problem"
    )
    assert_matches_sql(rejected_df, awkward_dir, REPORT_VIOLATIONS)


def test_daily_revenue_counts_every_order_once(spark, awkward_dir, tmp_path):
    expected_sql = f"""
    SELECT order_created_date, product_type, count(*) AS count_order,
           count(*) FILTER (order_status = 'done') AS count_order_done,
           {MONEY} AS customer_money, {PLATFORM_MONEY} AS platform_money
    FROM ({PRODUCT_ORDERS}) GROUP BY ALL
    """
    assert_matches_sql(
        run_with_failure_and_replay(
            spark, DailyRevenueJob, awkward_dir, tmp_path
        ).result(),
        awkward_dir,
        expected_sql,
    )


def test_order_progress_counts_every_row_once(spark, awkward_dir, tmp_path):
    progress_df = run_with_failure_and_replay(
        spark, OrderProgressJob, awkward_dir, tmp_path
    ).result()
    expected_sql = "SELECT order_id, count(*) AS row_count FROM src1_wide GROUP BY ALL"
    assert_matches_sql(
        progress_df.select("order_id", "row_count"), awkward_dir, expected_sql
    )


def test_matched_orders_equal_batch_join(spark, awkward_dir, tmp_path):
    job = run_with_failure_and_replay(
        spark, OrderCustomerJoinJob, awkward_dir, tmp_path
    )
    assert_matches_sql(job.matched.read(), awkward_dir, EXTERNAL_SOURCE_ORDERS)


def test_late_arriving_status_does_not_regress_order_progress(spark, tmp_path):
    job = OrderProgressJob(spark, str(tmp_path), f"{tmp_path}/out")
    append_to_feed(
        tmp_path,
        "src1_wide",
        [
            make_source_order(
                order_status="done", order_completion_date=date(2022, 3, 9)
            )
        ],
    )
    late_rows = [
        make_source_order(order_status="created"),
        make_source_order(order_status="Done"),
        make_source_order(order_id=2, order_status=None),
    ]
    append_to_feed(tmp_path, "src1_wide", late_rows)
    job.start(batch_bytes=1).awaitTermination()
    assert job.changes.table.partitions() == ["0", "1"]
    assert set(values(job.result())) == {
        (1, 4, "done", "Done", date(2022, 3, 1), date(2022, 3, 9), 3),
        (2, 0, None, None, date(2022, 3, 1), None, 1),
    }


def test_surrogate_keys_are_stable_across_streaming_updates(spark, tmp_path):
    job = WarehouseJob(spark, str(tmp_path), f"{tmp_path}/out")
    append_to_feed(tmp_path, "src1_wide", [make_source_order()])
    job.start().awaitTermination()
    original_ids = values(job.result(), ORDER.id, CUSTOMER.id)
    append_to_feed(
        tmp_path,
        "src1_wide",
        [
            make_source_order(order_status="done", customer_address="9 Row"),
            make_source_order("Abe"),
        ],
    )
    job.start().awaitTermination()
    updated_df = job.result().filter(
        "order_status = 'done' AND customer_address = '9 Row'"
    )
    assert values(updated_df, ORDER.id, CUSTOMER.id) == original_ids


def test_unmatched_order_joins_each_late_arriving_customer_version(spark, tmp_path):
    job = OrderCustomerJoinJob(spark, str(tmp_path), f"{tmp_path}/out")
    append_to_feed(
        tmp_path, "ext_products_orders", [make_source_order(), make_source_order()]
    )
    for customer, expected in [
        (make_person("customer", "Other", 2), {(None, True): 1}),
        (make_person("customer", "Ann"), {("Ann", False): 1}),
        (make_person("customer", "Anne"), {("Ann", False): 1, ("Anne", False): 1}),
    ]:
        append_to_feed(tmp_path, "ext_customers", [customer])
        job.start().awaitTermination()
        assert values(job.result(), "customer_name", "waiting") == expected


def test_batch_compaction_does_not_drop_or_duplicate_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "FOLDERS_PER_MERGE", 2)
    table = BatchTable(spark, str(tmp_path), schemas.build_schema(id=schemas.BIGINT))
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert table.table.partitions() == ["3", "5", "6"]
    assert values(table.read()) == {(row_id,): 1 for row_id in range(7)}
    assert table.read(before=6).count() == 6


def test_append_rejects_earlier_batch_id_after_checkpoint_loss(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), schemas.build_schema(id=schemas.BIGINT))
    table.append(spark.range(1), 1)
    with pytest.raises(RuntimeError, match="do not match"):
        table.append(spark.range(1), 0)


@pytest.fixture
def members_dir(tmp_path):
    return write_tables(
        tmp_path,
        d_customer=[
            make_person("customer", "Ann", 1),
            make_person("customer", "Bob", 2),
        ],
        d_craftsman=[make_person("craftsman", "Max")],
        d_product=[make_product("glass", "5.00")],
    )


def run_batch(job, feed_dir, **overrides):
    for table in job.feeds:
        append_to_feed(
            feed_dir, table, [make_source_order() | make_fact(1) | overrides]
        )
    job.start().awaitTermination()


@pytest.mark.parametrize("kind", STREAMS.values())
def test_new_checkpoint_is_rejected_after_exactly_one_batch(spark, members_dir, kind):
    job = kind(spark, members_dir, f"{members_dir}/out")
    run_batch(job, members_dir)
    job.checkpoint_dir += "-new"
    with pytest.raises(StreamingQueryException, match="do not match"):
        run_batch(job, members_dir, order_id=2)


@pytest.mark.parametrize("spoil", SCHEMA_CORRUPTIONS)
def test_batch_fails_on_missing_column_or_type_mismatch(spark, tmp_path, spoil):
    job = OrderProgressJob(spark, str(tmp_path), f"{tmp_path}/out")
    append_to_feed(tmp_path, "src1_wide", [make_source_order()])
    append_to_feed(tmp_path, "src1_wide", [make_source_order()], spoil)
    with pytest.raises(
        StreamingQueryException, match="missing customer_birthday|TYPE_MISMATCH"
    ):
        job.start().awaitTermination()
    assert not job.changes.table.exists()


@pytest.mark.parametrize(
    ("kind", "tables"),
    [
        (StagingJob, "streamed_orders"),
        (OrderCustomerJoinJob, "arrived_*"),
        (CustomerReportJob, "order_lines"),
    ],
)
def test_batch_reads_only_affected_month_and_customer_partitions(
    spark, members_dir, tmp_path, kind, tables
):
    job = kind(spark, members_dir, f"{members_dir}/out")
    run_batch(job, members_dir)
    # Temporarily corrupt the first batch's files so the second batch fails if it reads any of them.
    original_contents = {
        path: path.read_bytes() for path in tmp_path.glob(f"out/{tables}/**/*.parquet")
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    run_batch(
        job, members_dir, order_id=2, customer_id=2, order_created_date=date(2020, 1, 1)
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert original_contents and values(job.result(), "customer_id") == {
        (1,): 1,
        (2,): 1,
    }
