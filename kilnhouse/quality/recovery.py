"""Recover quarantined orders by filling missing key values from other records in the same source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import DIMENSIONS, Dimension
from kilnhouse.operators.relations import lookup
from kilnhouse.plans.validation import has_complete_keys, get_incomplete_orders
from kilnhouse.sources.extracts import (
    Extracts,
    get_source_members,
    get_orders_by_source,
)


def recover_quarantined_orders(extracts: Extracts) -> DataFrame:
    """Return the recoverable orders with their keys filled in and their original quarantine `reasons`.

    A missing key value is filled only when the source maps the member ID to exactly one complete
    natural key and the order's other key values match it. The rows can be loaded after review.
    """
    orders_df = get_incomplete_orders(get_orders_by_source(extracts))
    for dimension in DIMENSIONS:
        keys_match = " AND ".join(
            f"coalesce({name} = known.{name}, true)" for name in dimension.key
        )
        fill_exprs = {
            name: F.expr(f"coalesce({name}, if({keys_match}, known.{name}, NULL))")
            for name in dimension.key
        }
        orders_df = lookup(
            orders_df,
            _get_unambiguous_keys(extracts, dimension),
            ["source", dimension.id],
            "left",
        )
        orders_df = orders_df.withColumns(fill_exprs).drop("known")
    return orders_df.filter(has_complete_keys()).select(
        "source", *schemas.STAGED.names, "reasons"
    )


def _get_unambiguous_keys(extracts: Extracts, dimension: Dimension) -> DataFrame:
    key = F.struct(*dimension.key)
    members_df = get_source_members(extracts, dimension).filter(dimension.has_key())
    return members_df.groupBy("source", dimension.id).agg(
        F.when(F.min(key) == F.max(key), F.min(key)).alias("known")
    )
