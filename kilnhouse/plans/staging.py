"""Staging steps that write their output so that a batch can be inspected before it is loaded."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnhouse.entities import DIMENSIONS, ORDER
from kilnhouse.operators.narrowing import (
    ROW_LOCATION_COLUMNS,
    filter_by_row_locations,
    add_row_locations,
)
from kilnhouse.plans.keys import is_resolved, resolve_warehouse_ids
from kilnhouse.plans.star import Star
from kilnhouse.plans.validation import validate_orders
from kilnhouse.session import (
    HIGH_COMPRESSION_CODEC,
    cached,
    materialize,
    run_concurrently,
    scratch_folder,
)
from kilnhouse.sources.table import save


def stage_valid_orders(staged: DataFrame, output_dir: str) -> DataFrame:
    """Write accepted and quarantined orders separately, and return the rows from both that violate a rule."""
    with cached(validate_orders(staged)) as validated_df:
        accepted_df, quarantined_df = run_concurrently(
            staged.sparkSession,
            partial(
                save,
                validated_df.filter(~F.col("quarantined")),
                f"{output_dir}/staged_accepted",
            ),
            partial(
                save,
                validated_df.filter("quarantined").hint("rebalance"),
                f"{output_dir}/staged_quarantined",
            ),
        )
    return accepted_df.unionByName(quarantined_df).filter(F.col("reasons") != "")


def stage_facts(staged: DataFrame, star: Star, output_dir: str) -> DataFrame:
    """Resolve the warehouse ids of the staged orders, then write and return the resolved facts.

    Unresolved orders are written in full to `unresolved_orders`, where a null id marks the failed dimension lookup.
    The staged rows are materialized once, so text columns are shuffled only for unresolved orders.
    """
    id_columns = [dimension.id for dimension in DIMENSIONS]
    with scratch_folder(staged.sparkSession, "staging") as scratch:
        indexed_df = add_row_locations(
            materialize(staged, scratch, HIGH_COMPRESSION_CODEC)
        )
        keyed_df = resolve_warehouse_ids(indexed_df, star).select(
            *ORDER.key, *ORDER.attributes, *ROW_LOCATION_COLUMNS
        )
        keyed_df = materialize(keyed_df, scratch, HIGH_COMPRESSION_CODEC)
        unresolved_keys_df = keyed_df.filter(~is_resolved()).select(
            *ROW_LOCATION_COLUMNS, *id_columns
        )
        source_rows_df = filter_by_row_locations(
            indexed_df, unresolved_keys_df, scratch
        ).withColumnsRenamed({name: f"source_{name}" for name in id_columns})
        unresolved_df = source_rows_df.join(
            unresolved_keys_df, list(ROW_LOCATION_COLUMNS)
        ).drop(*ROW_LOCATION_COLUMNS)
        facts, _ = run_concurrently(
            staged.sparkSession,
            partial(
                save,
                keyed_df.filter(is_resolved()).drop(*ROW_LOCATION_COLUMNS),
                f"{output_dir}/staged_facts",
            ),
            partial(save, unresolved_df, f"{output_dir}/unresolved_orders"),
        )
    return facts
