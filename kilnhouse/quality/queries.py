"""Named data quality queries that run on a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.entities import DIMENSIONS
from kilnhouse.operators.relations import union_all
from kilnhouse.plans import jobs
from kilnhouse.plans.load_queries import RUN_TIME
from kilnhouse.plans.star import Star
from kilnhouse.quality import extracts, merges, recovery
from kilnhouse.session import materialize, create_session_folder
from kilnhouse.sources.extracts import (
    SOURCES,
    get_incoming_orders,
    read_extracts,
    get_staged_orders,
)


def source_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between each source and staging."""
    return extracts.reconcile_row_counts(read_extracts(spark, data_dir))


def source_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders dropped during staging because they have no matching lookup row."""
    return extracts.find_unmatched_orders(
        read_extracts(spark, data_dir, [source for source in SOURCES if source.lookups])
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile value counts and string lengths for every column of every source table."""
    return extracts.profile_columns(read_extracts(spark, data_dir))


def source_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source's member IDs to warehouse surrogate keys."""
    return extracts.build_id_crosswalk(
        read_extracts(spark, data_dir), Star.read(spark, data_dir, DIMENSIONS)
    )


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension members with conflicting attributes in the source data."""
    staged_df = get_staged_orders(read_extracts(spark, data_dir))
    return merges.find_member_conflicts(
        staged_df, Star.read(spark, data_dir, DIMENSIONS)
    )


def order_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged orders that would be deduplicated into a single fact row."""
    return merges.find_order_collisions(
        get_staged_orders(read_extracts(spark, data_dir))
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the status transitions that the next load would apply, including backward transitions."""
    return merges.count_status_transitions(
        get_incoming_orders(read_extracts(spark, data_dir)), Star.read(spark, data_dir)
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose incomplete keys can be filled unambiguously from the same source."""
    return recovery.recover_quarantined_orders(read_extracts(spark, data_dir))
