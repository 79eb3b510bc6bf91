"""Exact money arithmetic. Amounts stay decimal and are rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilnhouse import schemas

# The marketplace's commission as a fraction of each order's price.
PLATFORM_RATE = Decimal("0.1")


def total(amount_col: Column | str = "product_price") -> Column:
    """Sum an amount column, treating nulls as zero."""
    return F.zeroifnull(F.sum(amount_col)).cast(schemas.MONEY_TOTAL)


def platform_share(amount_col: str) -> Column:
    """Return the marketplace's commission on an amount, rounded to the cent."""
    return (F.col(amount_col) * F.lit(PLATFORM_RATE)).cast(schemas.MONEY_TOTAL)


def mean_amount(amount_col: str, count_col: str) -> Column:
    """Divide a total by a count and round to the cent. Return null if the count is zero.

    Spark's built-in decimal average rounds to six places first, which can put the result off by
    a cent for a very large group. Dividing the sum keeps fifteen decimal places.
    """
    return F.try_divide(
        F.col(amount_col).cast(schemas.MONEY_TOTAL), F.col(count_col)
    ).cast(schemas.MONEY_TOTAL)
