"""Entry points for the scheduled jobs.

`input_dir` holds the source extracts and an optional seed warehouse, as `<table>.parquet`.
`output_dir` holds all job output, including the state that later runs resume from.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kilnhouse.entities import CUSTOMER, ENTITIES
from kilnhouse.operators.upsert import MergeOptions, OnMatch
from kilnhouse.plans.history import DimensionHistory
from kilnhouse.plans.mart import Mart
from kilnhouse.plans.summary import IncrementResult
from kilnhouse.plans.warehouse import Warehouse, make_run_id
from kilnhouse.sources.extracts import (
    SOURCES,
    Source,
    get_incoming_orders,
    read_extracts,
)
from kilnhouse.sources.json_lines import open_extracts
from kilnhouse.sources.table import save


def first_load(
    spark: SparkSession, input_dir: str, output_dir: str, run_time: datetime
) -> Warehouse:
    """Build a new warehouse from the source extracts alone.

    Raises `FileExistsError` if the warehouse is not empty. Use `load_warehouse` to resume an interrupted initial load.
    """
    warehouse = Warehouse(spark, output_dir)
    if not all(warehouse.tables[entity].read().isEmpty() for entity in ENTITIES):
        raise FileExistsError(f"{output_dir} already holds a warehouse")
    warehouse.create()
    return load_warehouse(spark, input_dir, output_dir, run_time)


def load_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    on_match: OnMatch = OnMatch.OVERWRITE,
    strict: bool = False,
    sources: Sequence[Source] = SOURCES,
) -> Warehouse:
    """Merge the source extracts into the warehouse."""
    warehouse = Warehouse(spark, output_dir, seed_dir=input_dir)
    warehouse.load_extracts(
        input_dir, MergeOptions(run_time, on_match, strict), sources
    )
    return warehouse


def load_text_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    on_match: OnMatch = OnMatch.OVERWRITE,
) -> Warehouse:
    """Merge extracts from directories of JSON Lines files, quarantining malformed records."""
    warehouse = Warehouse(spark, output_dir, seed_dir=input_dir)
    with open_extracts(spark, input_dir, output_dir) as extracts:
        warehouse.load(get_incoming_orders(extracts), run_time, on_match)
    return warehouse


def build_report(
    spark: SparkSession, input_dir: str, output_dir: str, run_time: datetime
) -> Mart:
    """Rebuild the customer report and its log from the full warehouse."""
    mart = Mart(spark, output_dir)
    mart.build(Warehouse(spark, output_dir, seed_dir=input_dir).star(), run_time.date())
    return mart


def update_report(
    spark: SparkSession, input_dir: str, output_dir: str, run_time: datetime
) -> IncrementResult:
    """Incrementally update the customer report from its watermark and return change counts for the mart and log."""
    return Mart(spark, output_dir).increment(
        Warehouse(spark, output_dir, seed_dir=input_dir).star(), run_time.date()
    )


def backfill_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    first_period: str,
    last_period: str,
) -> Mart:
    """Rebuild a range of months in the customer report."""
    mart = Mart(spark, output_dir)
    mart.backfill(
        Warehouse(spark, output_dir, seed_dir=input_dir).star(),
        first_period,
        last_period,
    )
    return mart


def export_orders(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Export the warehouse as a denormalized table partitioned by month, overwriting the previous export."""
    orders = Warehouse(spark, output_dir, seed_dir=input_dir).star().flat_orders()
    return save(orders, f"{output_dir}/flat_orders", "report_period")


def full_run(
    spark: SparkSession, input_dir: str, output_dir: str, run_time: datetime
) -> Mart:
    """Load the warehouse, then rebuild the customer report."""
    load_warehouse(spark, input_dir, output_dir, run_time)
    return build_report(spark, input_dir, output_dir, run_time)


def nightly_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    on_match: OnMatch = OnMatch.OVERWRITE,
    sources: Sequence[Source] = SOURCES,
) -> IncrementResult:
    """Load the warehouse, update the existing customer report, and return change counts for every table."""
    warehouse = load_warehouse(
        spark, input_dir, output_dir, run_time, on_match, sources=sources
    )
    result = update_report(spark, input_dir, output_dir, run_time)
    return replace(
        result, sinks=warehouse.last_load_counts(make_run_id(run_time)) + result.sinks
    )


def extend_customer_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Merge new addresses and birthdays from the extracts into the customer history as SCD Type 2 versions."""
    history = DimensionHistory(spark, output_dir, CUSTOMER)
    dimension_df = (
        None
        if history.table.exists()
        else Warehouse(spark, output_dir, seed_dir=input_dir).read(CUSTOMER)
    )
    history.merge(
        get_incoming_orders(read_extracts(spark, input_dir, sources)),
        dimension_df,
        run_time,
    )
    return history.table.read()
