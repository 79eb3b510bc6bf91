"""Exact percentiles from histograms.

Values are first counted using map-side aggregation, so only one row per distinct value is
sorted, regardless of group size.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEDIAN = Fraction(1, 2)


def with_cumulative_counts(
    histogram: DataFrame, group: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add the cumulative and total counts that `percentile` needs. Null values are kept but not counted."""
    non_null_count = F.sum(F.when(F.isnotnull(value_column), F.col(count_column)))
    window = Window.partitionBy(*group).orderBy(value_column)
    return histogram.withColumns(
        {
            "_up_to": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_of": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def percentile(value_column: str, quantile: Fraction) -> Column:
    """Return an aggregate expression for the exact `quantile` over the output of `with_cumulative_counts`.

    Interpolates linearly between adjacent values and yields null if there are none. Positions are
    scaled to integers by the quantile's denominator to avoid floating-point error.
    """
    position = f"(_of - 1) * {quantile.numerator}"
    scale = quantile.denominator
    lower = f"min(if(_up_to * {scale} > {position}, {value_column}, NULL))"
    upper = f"min(if((_up_to - 1) * {scale} >= {position}, {value_column}, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} % {scale}) / {scale}"
    )
