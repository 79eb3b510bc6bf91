"""Map natural keys to warehouse IDs (surrogate keys)."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnhouse.entities import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    ORDER,
    PRODUCT,
    Dimension,
)
from kilnhouse.functions.nulls import all_not_null
from kilnhouse.operators.narrowing import digest
from kilnhouse.operators.numbering import get_max_id, with_running_totals
from kilnhouse.operators.relations import lookup, union_all
from kilnhouse.plans.star import Star

MEMBER_KEY = ("entity", "key_name", "key_detail", "key_price")
UNKNOWN_KEYS = {dimension: f"unknown_{dimension.name}" for dimension in DIMENSIONS}


def get_ids_by_natural_key(star: Star, dimension: Dimension) -> DataFrame:
    """Return the smallest ID for each complete natural key, so duplicate keys do not duplicate orders in a join."""
    members = star[dimension].filter(dimension.has_key())
    return members.groupBy(*dimension.key).agg(F.min(dimension.id).alias(dimension.id))


def get_canonical_ids(star: Star, dimension: Dimension) -> DataFrame:
    """Return the ID and key of each row with a complete key, plus `first_id`, the smallest ID for that key."""
    canonical_ids = _get_ids_by_digest(star, dimension).withColumnRenamed(
        dimension.id, "first_id"
    )
    return lookup(_hash_member_keys(star, dimension), canonical_ids, ["digest"]).drop(
        "digest"
    )


def resolve_warehouse_ids(
    staged: DataFrame,
    star: Star,
    how: str = "left",
    dimensions: Collection[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Add warehouse IDs for `dimensions` to the staged rows, renaming all source dimension IDs to `source_<id>`.

    Keys are looked up by hash, so text columns that the caller does not select are never shuffled.
    The hash of an unmatched key is kept in that dimension's `UNKNOWN_KEYS` column.
    """
    df = staged.withColumnsRenamed(
        {dimension.id: f"source_{dimension.id}" for dimension in DIMENSIONS}
    )
    df = df.withColumns(
        {UNKNOWN_KEYS[dimension]: digest(dimension.key) for dimension in dimensions}
    )
    for dimension in sorted(dimensions, key=(PRODUCT, CRAFTSMAN, CUSTOMER).index):
        hash_column = UNKNOWN_KEYS[dimension]
        df = lookup(
            df,
            _get_ids_by_digest(star, dimension).withColumnRenamed(
                "digest", hash_column
            ),
            [hash_column],
            how,
        )
        df = df.withColumn(
            hash_column, F.when(F.isnull(dimension.id), F.col(hash_column))
        )
    return df


def _hash_member_keys(star: Star, dimension: Dimension) -> DataFrame:
    members = star[dimension].filter(dimension.has_key())
    return members.select(
        *dimension.key, dimension.id, digest(dimension.key).alias("digest")
    )


def _get_ids_by_digest(star: Star, dimension: Dimension) -> DataFrame:
    return (
        _hash_member_keys(star, dimension)
        .groupBy("digest")
        .agg(F.min(dimension.id).alias(dimension.id))
    )


def is_resolved() -> Column:
    """Return a predicate for rows from `resolve_warehouse_ids` that matched all three dimensions."""
    return all_not_null(dimension.id for dimension in DIMENSIONS)


def staged_facts(staged: DataFrame, star: Star) -> DataFrame:
    """Return the fact key and attribute columns of the staged rows that match all three dimensions."""
    return resolve_warehouse_ids(staged, star, "inner").select(
        *ORDER.key, *ORDER.attributes
    )


def extract_order_members(
    orders: DataFrame, extra_columns: Callable[[Dimension], list[Column]] = lambda _: []
) -> DataFrame:
    """Explode each order into up to three rows, one per complete dimension key, in a single pass."""
    member_structs = (
        F.struct(
            dimension.has_key().alias("complete"),
            *dimension.labelled_key(),
            *extra_columns(dimension),
        )
        for dimension in DIMENSIONS
    )
    return (
        orders.select(F.inline(F.array(*member_structs)))
        .filter("complete")
        .drop("complete")
    )


def get_stored_members(star: Star) -> DataFrame:
    """Return the complete keys of all stored dimension rows, with the same schema as `extract_order_members`."""
    return union_all(
        star[dimension].filter(dimension.has_key()).select(*dimension.labelled_key())
        for dimension in DIMENSIONS
    )


def generate_dense_ids(incoming: DataFrame, star: Star) -> DataFrame:
    """Generate consecutive IDs for new members, in key order, starting after each dimension's maximum ID.

    Intended for deployments whose consumers need gap-free IDs; the merges use cheaper IDs that have gaps.
    """
    incoming_keys = extract_order_members(incoming).withColumn("stored", F.lit(False))
    all_keys = incoming_keys.unionByName(
        get_stored_members(star).withColumn("stored", F.lit(True))
    )
    new_keys = (
        all_keys.groupBy(*MEMBER_KEY)
        .agg(F.bool_or("stored").alias("stored"))
        .filter(~F.col("stored"))
    )
    entity_column, *sort_columns = MEMBER_KEY
    numbered_keys = with_running_totals(
        new_keys,
        [F.col(name) for name in sort_columns],
        {"position": F.lit(1)},
        group=[entity_column],
    )
    max_id = F.coalesce(
        *(
            F.when(
                F.col(entity_column) == dimension.name,
                get_max_id(star[dimension], dimension.id),
            )
            for dimension in DIMENSIONS
        )
    )
    return numbered_keys.select(
        *MEMBER_KEY, (max_id + F.col("position")).alias("new_id")
    )
