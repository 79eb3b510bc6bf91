"""Compare and filter wide rows while shuffling only narrow projections."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnhouse.session import materialize

# Broadcast row limit. With a few numeric columns, this many rows stay below 200 MB.
SHORT_LIST = 2_000_000
DIGEST_BYTES = 16
ROW_LOCATION_COLUMNS = ("_file", "_row")
_WORD = "shiftright(_row, 6) AS _word"
_BIT = "shiftleft(1L, int(_row % 64))"


def digest(columns: Iterable[str]) -> Column:
    """Hash `columns` with SHA-256 truncated to 128 bits, treating null as distinct from every value.

    Values are length-prefixed, so different values never produce the same hash input. The probability
    of any collision among a trillion distinct inputs is about one in 10^15.
    """
    values = (
        f"coalesce(concat(octet_length(string({name})), ':', string({name})), '-')"
        for name in columns
    )
    # Coalesce makes the expression non-nullable; otherwise a join would evaluate it again to filter out nulls.
    return F.expr(
        f"coalesce(unhex(left(sha2(concat({', '.join(values)}), 256), {2 * DIGEST_BYTES})), X'')"
    )


def is_small_count(count: int) -> bool:
    return count <= SHORT_LIST


def broadcast_if_short(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to narrow, materialized `rows` unless they exceed the limit or broadcasts are disabled."""
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        F.broadcast(rows)
        if broadcast_enabled
        and is_small_count(rows.count() if count is None else count)
        else rows
    )


def add_row_locations(df: DataFrame) -> DataFrame:
    """Add `ROW_LOCATION_COLUMNS` (file path digest and row index) to a DataFrame read directly from Parquet."""
    if not df.inputFiles():
        return df.withColumns({"_file": F.lit(b""), "_row": F.lit(0).cast("long")})
    return df.withColumns(
        {"_file": digest(["_metadata.file_path"]), "_row": F.col("_metadata.row_index")}
    )


def filter_by_row_locations(df: DataFrame, places: DataFrame, folder: str) -> DataFrame:
    """Filter `add_row_locations` output to the locations in `places`. The scratch `folder` must outlive the result.

    Locations are packed into a bitmap with one bit per row, which is broadcast to avoid shuffling
    `df`. The rows are shuffled only if the bitmap cannot be broadcast.
    """
    return filter_by_bitmap(df, marks_of(places, folder))


def marks_of(places: DataFrame, folder: str) -> DataFrame:
    """Build a bitmap for `filter_by_bitmap` from row locations, which may span multiple tables."""
    bitmap = places.groupBy("_file", F.expr(_WORD)).agg(
        F.expr(f"bit_or({_BIT}) AS _bits")
    )
    return broadcast_if_short(materialize(bitmap, folder))


def filter_by_bitmap(df: DataFrame, bitmap: DataFrame) -> DataFrame:
    joined = df.selectExpr("*", _WORD).join(bitmap, ["_file", "_word"])
    return joined.filter(f"(_bits & {_BIT}) != 0").select(*df.columns)


def filter_with_late_materialization(
    df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame], folder: str
) -> DataFrame:
    """Apply `filter_fn`, which may only drop rows, so that only the columns it reads pass through its joins."""
    with_locations = add_row_locations(df)
    return filter_by_row_locations(
        with_locations, filter_fn(with_locations), folder
    ).drop(*ROW_LOCATION_COLUMNS)
