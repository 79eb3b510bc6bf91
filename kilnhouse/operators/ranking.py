"""Top-N rows and most frequent values per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def most_frequent_value(value_column: str, count_column: str = "count") -> Column:
    """Return an aggregate for the non-null value with the highest count, breaking ties by smallest value.

    Unlike a ranking window, this allows map-side aggregation of high-cardinality groups.
    """
    return F.expr(
        f"min(if({value_column} IS NULL, NULL, struct(-{count_column}, {value_column}))).{value_column}"
    )


def get_top_rows_with_ties(
    counts: DataFrame, group: Sequence[str], count_column: str
) -> DataFrame:
    """Return all rows tied for the highest count in their group."""
    rank = F.rank().over(Window.partitionBy(*group).orderBy(F.desc(count_column)))
    return counts.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def get_top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in the `place` column.

    Spark also applies the limit before the shuffle, so each task emits at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
