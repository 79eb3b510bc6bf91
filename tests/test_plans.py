"""Tests for the physical plans the jobs rely on when tables are skewed and too large to broadcast."""

import re
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.analytics.products import top_products_by_month
from kilnhouse.entities import CUSTOMER, DIMENSIONS, ORDER
from kilnhouse.identity.persons import find_fuzzy_matches
from kilnhouse.operators.upsert import MergeOptions, upsert, deduplicate_by_key
from kilnhouse.plans.changes import changed_orders, get_changed_members
from kilnhouse.plans.keys import staged_facts
from kilnhouse.plans.mart import build_valid_report
from kilnhouse.plans.report import order_lines, report_rows
from kilnhouse.plans.star import Star
from kilnhouse.session import written
from kilnhouse.sources.extracts import THREE_TABLE_SOURCE, read_extracts
from kilnhouse.sources.parquet import read_table
from kilnhouse.streaming.staging import StagingJob
from tests.builders import (
    FIRST_RUN_TIME,
    make_fact,
    make_df,
    make_person,
    make_product,
    make_source_order,
)
from tests.support import settings, write_tables

# AQE thresholds are scaled down for the test data. Skew join optimization must apply without being forced.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write a skewed dataset where one customer, one craftsman and one product each have a third of the orders."""
    ids = range(1, 301)
    customers = [make_person("customer", f"c{i}", i) for i in ids]
    craftsmen = [make_person("craftsman", f"m{i}", i) for i in ids]
    products = [make_product("glass", f"{i}.00", i) for i in ids]
    dim_indices = [
        [
            0 if order_id % 3 == dim else order_id * (dim + 7) // 5 % 300
            for dim in range(3)
        ]
        for order_id in range(30_000)
    ]
    orders = [
        make_source_order(order_id=order_id) | customers[c] | craftsmen[m] | products[p]
        for order_id, (c, m, p) in enumerate(dim_indices)
    ]
    tables = {
        "d_customer": customers,
        "d_craftsman": craftsmen,
        "d_product": products,
        "f_order": [
            make_fact(order_id, c + 1, m + 1, p + 1)
            for order_id, (c, m, p) in enumerate(dim_indices)
        ],
        "src1_wide": orders,
        "src3_orders": orders,
        "src3_customers": customers,
        "src3_craftsmen": craftsmen,
    }
    single_file_dir = write_tables(tmp_path_factory.mktemp("single"), **tables)
    output_dir = tmp_path_factory.mktemp("skewed")
    for name in schemas.INPUT_TABLES:
        read_table(spark, single_file_dir, name).repartition(8).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(autouse=True)
def large_cluster(spark):
    with settings(spark, LARGE_CLUSTER_CONF):
        yield


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    plan = capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    return plan


def test_three_table_source_uses_skew_joins(spark, skewed_dir, capsys):
    orders = THREE_TABLE_SOURCE.join(
        read_extracts(spark, skewed_dir, [THREE_TABLE_SOURCE])
    )
    assert get_final_plan(orders, capsys).count("SortMergeJoin(skew=true)") == 2


def test_key_resolution_uses_skew_joins(spark, skewed_dir, capsys):
    facts = staged_facts(
        read_table(spark, skewed_dir, "src1_wide"),
        Star.read(spark, skewed_dir, DIMENSIONS),
    )
    assert (
        get_final_plan(deduplicate_by_key(facts, ORDER), capsys).count(
            "SortMergeJoin(skew=true)"
        )
        == 3
    )


def test_flat_export_uses_skew_joins(spark, skewed_dir, capsys):
    assert (
        get_final_plan(Star.read(spark, skewed_dir).flat_orders(), capsys).count(
            "SortMergeJoin(skew=true)"
        )
        == 3
    )


def test_report_scans_each_table_once_prunes_columns_and_uses_skew_joins(
    spark, skewed_dir, capsys
):
    star = Star.read(spark, skewed_dir)
    plan = get_final_plan(report_rows(order_lines(star), star[CUSTOMER]), capsys)
    assert plan.count("FileScan") == 4
    assert "product_description" not in plan
    assert "SinglePartition" not in plan
    assert plan.count("SortMergeJoin(skew=true)") == 2


def test_mart_validation_adds_no_scan(spark, skewed_dir, capsys):
    assert (
        get_final_plan(build_valid_report(Star.read(spark, skewed_dir)), capsys).count(
            "FileScan"
        )
        == 4
    )


def test_upsert_aggregates_source_once_before_shuffle(spark, skewed_dir, capsys):
    target_df, source_df = (
        read_table(spark, skewed_dir, name) for name in ("d_customer", "src1_wide")
    )
    plan = get_final_plan(
        upsert(target_df, source_df, CUSTOMER, MergeOptions(FIRST_RUN_TIME)), capsys
    )
    assert len(re.findall(r"partial_max\(struct", plan)) == 1


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, skewed_dir, capsys
):
    assert re.search(
        r"WindowGroupLimit.* 10, Partial",
        get_final_plan(top_products_by_month(spark, skewed_dir), capsys),
    )


def test_streaming_staging_uses_skew_joins(spark, skewed_dir, tmp_path, capsys):
    for table in StagingJob.feeds:
        shutil.copytree(f"{skewed_dir}/{table}.parquet", tmp_path / table)
    query = StagingJob(spark, skewed_dir, f"{tmp_path}/out").start(str(tmp_path))
    query.awaitTermination()
    query.explain()
    assert capsys.readouterr().out.count("SortMergeJoin(skew=true)") == 2


def test_recomputing_affected_customers_scans_facts_once(spark, skewed_dir, capsys):
    star = Star.read(spark, skewed_dir)
    with written(
        star[CUSTOMER].filter("customer_id < 200"), "test"
    ) as affected_customers:
        plan = get_final_plan(
            report_rows(
                order_lines(star.of_customers(affected_customers)), star[CUSTOMER]
            ),
            capsys,
        )
    assert plan.count("FileScan") == 5


def test_change_detection_pushes_watermark_filter_down_to_every_scan(
    spark, skewed_dir, capsys
):
    star = Star.read(spark, skewed_dir)
    pushed_filter = "GreaterThan(load_dttm"
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        get_changed_members(star, FIRST_RUN_TIME.date()).explain()
        assert capsys.readouterr().out.count(pushed_filter) == len(DIMENSIONS)
        changed_orders(star, FIRST_RUN_TIME.date()).explain()
        [fact_scan] = re.findall("FileScan.*f_order.*", capsys.readouterr().out)
    assert pushed_filter in fact_scan


def test_fact_lookup_for_changed_dimension_members_uses_skew_joins(
    spark, skewed_dir, capsys
):
    star = Star.read(spark, skewed_dir)
    backdated_star = star.with_facts(
        star.facts.withColumn("load_dttm", F.expr("load_dttm - INTERVAL 2 YEARS"))
    )
    assert (
        get_final_plan(changed_orders(backdated_star, date(2021, 1, 1)), capsys).count(
            "SortMergeJoin(skew=true)"
        )
        == 6
    )


def test_fact_upsert_scans_and_shuffles_target_once(spark, skewed_dir, capsys):
    target_df, source_df = (
        read_table(spark, skewed_dir, name) for name in ("f_order", "src1_wide")
    )
    plan = get_final_plan(
        upsert(
            target_df, source_df, ORDER, MergeOptions(FIRST_RUN_TIME), last_id=30_000
        ),
        capsys,
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)


def test_fuzzy_matching_distributes_same_name_pairs_across_partitions(spark):
    same_name_df = make_df(
        spark, "d_customer", [make_person("customer", "Ann", i) for i in range(3500)]
    )
    partition_counts = [
        count
        for _, count in find_fuzzy_matches(same_name_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_counts) == 3500 * 3499 // 2
    assert max(partition_counts) < 0.6 * sum(partition_counts)
