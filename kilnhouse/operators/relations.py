"""Joins and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnhouse.session import get_shuffle_partitions

BLOCK_ROWS = 1000
# A single task handles this many rows quickly, so keys up to this size are never hot, whatever their share of the data.
HOT_KEY_ROWS = 20_000
_KEY_HASH = "_key_hash"
# Far more buckets than shuffle partitions, at a cost of only two bytes per row.
_KEY_BUCKETS = 1 << 16


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With `allow_missing`, missing columns are null."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def shared(rows: DataFrame) -> DataFrame:
    """Repartition `rows` so that multiple branches of a query compute them once through exchange reuse.

    Otherwise each branch would prune different columns and recompute all upstream joins. A shuffle on
    all columns is identical in every branch, so Spark reuses its files. Unlike a cache, it does not
    need to be unpersisted. Include a unique column to distribute rows evenly regardless of skew.
    """
    return rows.repartition(*rows.columns)


def shared_by(rows: DataFrame, key: str) -> DataFrame:
    """Enable exchange reuse like `shared`, for branches that all group by `key` plus other columns.

    Rows are co-located by key, so each branch fully aggregates its groups before its own shuffle. Rebalancing
    on the key's hash gives no partitioning guarantee, so Spark can still split a hot key across tasks.
    """
    rebalanced = rows.withColumn(
        _KEY_HASH, F.pmod(F.xxhash64(key), F.lit(_KEY_BUCKETS))
    ).hint("rebalance", _KEY_HASH)
    return _prevent_column_pruning(rebalanced, rows.columns)


def gathered_by(rows: DataFrame, key: str) -> DataFrame:
    """Like `shared_by`, for data without `hot_keys`. No key is split, so grouping or joining on it needs no shuffle."""
    return _prevent_column_pruning(rows.repartition(key), rows.columns)


def _prevent_column_pruning(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # This always-true filter references every column and cannot be pushed down, so all branches get the same shuffle.
    return df.filter(
        (F.spark_partition_id() >= 0) | (F.xxhash64(*columns) == 0)
    ).select(*columns)


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the non-null keys that would each fill over half a shuffle partition (at most two per partition).

    A shuffle-free pass finds candidate keys, and only those are counted exactly.
    """
    total = rows.count()
    support = max(0.5 / get_shuffle_partitions(rows.sparkSession), 1e-4)
    if total <= HOT_KEY_ROWS:
        return []
    [candidates] = rows.freqItems([key], support).first()
    counts = rows.filter(F.col(key).isin(candidates)).groupBy(key).count().collect()
    return sorted(
        value for value, count in counts if count > max(HOT_KEY_ROWS, support * total)
    )


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` that was aggregated by the join key.

    Adaptive query execution (AQE) splits skewed partitions only if both sides of the join come
    directly from a shuffle. A table just aggregated by the key keeps its partitioning,
    which silently disables that optimization. Also joining on the key's hash forces a separate
    shuffle of the table and lets the sort compare numbers instead of long strings. The hash is not
    stored as a column, so it adds no shuffle data. Spark still broadcasts the table if it is small at runtime.

    Raises TypeError if the key types differ, since equal values would hash differently and never match.
    """
    left_types, right_types = (
        [df.schema[name].dataType.simpleString() for name in key]
        for df in (rows, table)
    )
    if left_types != right_types:
        raise TypeError(
            f"the key {list(key)} has the types {left_types} on one side and {right_types} on the other"
        )
    aliases = {name: f"_their_{name}" for name in key}
    conditions = [
        F.xxhash64(*key) == F.xxhash64(*aliases.values()),
        *(F.col(a) == F.col(b) for a, b in aliases.items()),
    ]
    reordered = rows.select(*key, *(name for name in rows.columns if name not in key))
    return reordered.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_in_blocks(
    rows: DataFrame, other: DataFrame, key: Sequence[str], block_size: int = BLOCK_ROWS
) -> DataFrame:
    """Perform a salted inner join for keys that may be skewed on both sides.

    AQE splits tasks by input size, not by join output size. Each key's rows in `other` are therefore
    salted into blocks of about `block_size` rows, and `rows` are replicated to every block of their key.
    """
    block_counts = (
        other.groupBy(*key)
        .agg(F.ceil(F.count("*") / block_size).alias("_blocks"))
        .filter("_blocks > 1")
    )
    num_blocks = F.coalesce("_blocks", F.lit(1))
    salted_key = [*key, "_block"]
    replicated, salted = (
        lookup(df, block_counts, key, "left")
        .select(*df.columns, salt.alias("_block"))
        .repartition(get_shuffle_partitions(rows.sparkSession), *salted_key)
        for df, salt in (
            (rows, F.explode(F.sequence(F.lit(0), num_blocks - 1))),
            (other, F.pmod(F.xxhash64(*other.columns), num_blocks)),
        )
    )
    return replicated.join(salted.hint("merge"), salted_key).drop("_block")
