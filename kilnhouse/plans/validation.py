"""Data quality checks applied to staged orders before they are merged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnhouse.entities import DIMENSIONS, Dimension
from kilnhouse.functions.dates import completion_days
from kilnhouse.functions.nulls import all_not_null
from kilnhouse.functions.status import is_done, status_to_stage


def key_rules(dimensions: Sequence[Dimension] = DIMENSIONS) -> dict[str, Column]:
    """Return the rules that exclude a row from a merge. Null keys never match, so every load would reinsert the row."""
    return {
        f"null_{dimension.name}_key": ~dimension.has_key() for dimension in dimensions
    }


def warning_rules() -> dict[str, Column]:
    """Return the non-blocking rules, which flag values that can be loaded but distort the report."""
    return {
        "unknown_status": status_to_stage() == 0,
        "done_without_date": is_done() & F.isnull("order_completion_date"),
        "completed_before_created": completion_days() < 0,
        "price_not_positive": F.col("product_price") <= 0,
    }


def has_complete_keys(dimensions: Sequence[Dimension] = DIMENSIONS) -> Column:
    """Return a predicate that is true when all natural key columns of the given dimensions are non-null."""
    return all_not_null(name for dimension in dimensions for name in dimension.key)


def get_incomplete_orders(
    incoming_df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return the distinct rows with a null in any dimension's natural key, along with their `reasons`."""
    return (
        incoming_df.filter(~has_complete_keys(dimensions))
        .distinct()
        .withColumn("reasons", _violation_reasons(key_rules(dimensions)))
    )


def validate_orders(staged: DataFrame) -> DataFrame:
    """Add a `reasons` column listing each row's violated rules (empty if none) and a `quarantined` flag."""
    return staged.withColumns(
        {
            "reasons": _violation_reasons(key_rules() | warning_rules()),
            "quarantined": ~has_complete_keys(),
        }
    )


def _violation_reasons(rules: Mapping[str, Column]) -> Column:
    return F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
