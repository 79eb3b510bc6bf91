"""Surrogate ids, row numbers and running totals without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnhouse.session import materialize

# Exceeds any practical partition count for a Spark stage.
ID_STRIDE = 1 << 20
# Number of low bits in which `monotonically_increasing_id` stores the row's position within its partition.
_POSITION_BITS = 33


def get_max_id(df: DataFrame, id_column: str) -> Column:
    """Return the maximum id as a scalar subquery that evaluates to 0 if `df` is empty."""
    return df.select(F.zeroifnull(F.max(id_column))).scalar()


def assign_surrogate_ids(
    df: DataFrame, id_column: str, key: Sequence[str], last_id: Column
) -> DataFrame:
    """Assign unique, non-consecutive ids greater than `last_id` to rows with distinct keys.

    Each partition numbers its own rows and ids are interleaved across partitions, so no shuffle
    or counting pass is needed. Rows are sorted by key first, which keeps the ids deterministic
    when a task is retried after executor loss.
    """
    partition_id = f"if(spark_partition_id() < {ID_STRIDE}, spark_partition_id(), raise_error('too many partitions to number'))"
    offset = F.expr(
        f"1 + {partition_id} + monotonically_increasing_id() % {1 << _POSITION_BITS} * {ID_STRIDE}"
    )
    numbered = df.sortWithinPartitions(*key).withColumn(id_column, offset)
    return numbered.withColumn(id_column, last_id + F.col(id_column))


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    totals: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add running totals over groups of any size. `order_by` must be a total order; summing 1 gives the row number.

    Rows are range-partitioned and summed within each partition, then offset by the totals of the
    preceding partitions. Range boundaries are sampled, so the partitioned data is materialized to keep
    both passes consistent. Only groups that span a boundary need an offset, so there are
    fewer offsets to broadcast than shuffle partitions. Group keys must not be null.
    """
    partitioned = df.repartitionByRange(*group, *order_by)
    materialized = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_whole": F.lit(0), **totals}
        )
    )
    group = group or ["_whole"]
    partition_key = ["_range", *group]
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        materialized.groupBy(*partition_key)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(
            *partition_key,
            F.count("*").over(preceding_window).alias("_earlier_pieces"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
        .filter(F.col("_earlier_pieces") > 0)
    )
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = (
        (F.sum(name).over(running_window) + F.zeroifnull(f"_before_{name}")).alias(name)
        for name in totals
    )
    return materialized.join(F.broadcast(offsets), partition_key, "left").select(
        *df.columns, *running_totals
    )
