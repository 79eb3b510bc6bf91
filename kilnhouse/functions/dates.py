"""Date helpers for reporting periods, durations and load timestamps."""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnhouse import schemas

PERIOD_FORMAT = "yyyy-MM"


def period(date_col: Column | str = "order_created_date") -> Column:
    """Format a date as its reporting period, such as 2024-09."""
    return F.date_format(date_col, PERIOD_FORMAT)


def month_start(date_col: Column | str = "order_created_date") -> Column:
    """Truncate a date to the first of the month, a cheaper grouping key than the period string."""
    return F.trunc(date_col, "month")


def collect_periods(orders: DataFrame) -> list[str]:
    """Return the sorted, distinct order creation periods. Safe to collect, as there is at most one row per month."""
    months = orders.select(month_start().alias("month")).distinct()
    return sorted(name for (name,) in months.select(period("month")).collect())


def periods_between(first: str, last: str) -> list[str]:
    """Return all periods from `first` to `last`, inclusive."""
    start, end = (date.fromisoformat(f"{name}-01") for name in (first, last))
    if start > end:
        raise ValueError(f"the first period {first} lies after the last, {last}")
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{month // 12:04d}-{month % 12 + 1:02d}" for month in months]


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def completion_days() -> Column:
    """Return days from creation to completion: null for open orders, negative if the source dates are out of order."""
    return F.datediff("order_completion_date", "order_created_date")


def timestamp_ntz_literal(value: date) -> Column:
    """Build a TIMESTAMP_NTZ literal independent of the session time zone. A date maps to the start of that day."""
    return F.lit(value.isoformat()).cast(schemas.TIMESTAMP_NTZ)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how load timestamps are stored."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
