"""Prepare incoming orders as inputs for each step of a warehouse load."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.entities import DIMENSIONS, ORDER, Dimension
from kilnhouse.operators.narrowing import (
    ROW_LOCATION_COLUMNS,
    filter_by_bitmap,
    filter_by_row_locations,
    digest,
    marks_of,
    add_row_locations,
)
from kilnhouse.operators.relations import lookup, union_all
from kilnhouse.plans.keys import staged_facts, resolve_warehouse_ids
from kilnhouse.plans.star import Star
from kilnhouse.plans.validation import has_complete_keys
from kilnhouse.session import materialize, run_concurrently
from kilnhouse.sources.extracts import (
    Extracts,
    Source,
    get_incoming_orders,
    read_extracts,
)


@dataclass(frozen=True)
class Delivery:
    """A batch of orders: their dimension `members`, creation `dates`, and `facts` resolved to a star schema's IDs.

    `suspects` holds the orders to validate, in the staging schema, and includes every order with an incomplete key.
    Any of the DataFrames may contain duplicates.
    """

    members: Mapping[Dimension, DataFrame]
    dates: DataFrame
    facts: Callable[[Star], DataFrame]
    suspects: DataFrame

    @classmethod
    def of_staged(cls, staged: DataFrame) -> "Delivery":
        return cls(
            dict.fromkeys(DIMENSIONS, staged),
            staged,
            partial(staged_facts, staged),
            staged,
        )

    @classmethod
    def of_extracts(
        cls, spark: SparkSession, data_dir: str, sources: Sequence[Source], folder: str
    ) -> "Delivery":
        """Build a batch equivalent to `get_incoming_orders` from a directory of extracts.

        Source tables are joined on their IDs alone to find the rows that belong to an order. Members are then
        read from their own source tables and deduplicated by hash, keeping the first row for each hash.
        Only orders with incomplete keys are joined in full. The result depends on files in the scratch `folder`.
        """
        extracts = read_extracts(spark, data_dir, sources)
        located_extracts = {
            table: add_row_locations(df) for table, df in extracts.items()
        }
        matched_extracts = dict(located_extracts)
        suspect_extracts = dict(located_extracts)
        if multi_table_sources := [source for source in sources if source.lookups]:
            locations = union_all(
                run_concurrently(
                    spark,
                    *(
                        partial(_locate_order_rows, source, located_extracts, folder)
                        for source in multi_table_sources
                    ),
                )
            )
            bitmap_tasks = (
                partial(marks_of, df, folder)
                for df in (locations, locations.filter("incomplete"))
            )
            for tables, bitmap in zip(
                (matched_extracts, suspect_extracts),
                run_concurrently(spark, *bitmap_tasks),
                strict=True,
            ):
                tables.update(
                    {
                        table: filter_by_bitmap(located_extracts[table], bitmap)
                        for source in multi_table_sources
                        for table in source.tables
                    }
                )

        def get_distinct_members(dimension: Dimension) -> DataFrame:
            members = union_all(
                matched_extracts[source.table_of(dimension)].select(
                    *ROW_LOCATION_COLUMNS, *dimension.values
                )
                for source in sources
            )
            first_locations = members.groupBy(digest(dimension.values)).agg(
                F.min(F.struct(*ROW_LOCATION_COLUMNS)).alias("place")
            )
            return filter_by_row_locations(
                members, first_locations.select("place.*"), folder
            ).drop(*ROW_LOCATION_COLUMNS)

        return cls(
            dict(
                zip(
                    DIMENSIONS,
                    run_concurrently(
                        spark,
                        *(
                            partial(get_distinct_members, dimension)
                            for dimension in DIMENSIONS
                        ),
                    ),
                    strict=True,
                )
            ),
            union_all(
                matched_extracts[source.orders].select("order_created_date")
                for source in sources
            ),
            lambda star: union_all(
                _build_source_facts(source, extracts, star) for source in sources
            ),
            get_incoming_orders(
                {
                    table: df.drop(*ROW_LOCATION_COLUMNS)
                    for table, df in suspect_extracts.items()
                }
            ),
        )


def _locate_order_rows(source: Source, placed: Extracts, folder: str) -> DataFrame:
    """Return the location of each source row used by an order, flagged if any such order has an `incomplete` key."""

    def has_incomplete_key(table: str) -> Column:
        return (
            ~has_complete_keys(dimensions)
            if (dimensions := source.described_in(table))
            else F.lit(False)
        )

    orders = placed[source.orders].select(
        *ROW_LOCATION_COLUMNS,
        *source.joined_on,
        has_incomplete_key(source.orders).alias("incomplete"),
    )
    for table, join_key in source.lookups.items():
        key_flags = (
            placed[table]
            .groupBy(*join_key)
            .agg(F.bool_or(has_incomplete_key(table)).alias("lacking"))
        )
        orders = (
            lookup(orders, key_flags, join_key)
            .withColumn("incomplete", F.expr("incomplete OR lacking"))
            .drop("lacking")
        )
    orders = materialize(orders, folder)
    matched_lookups = (
        lookup(
            placed[table],
            orders.groupBy(*join_key).agg(F.bool_or("incomplete").alias("incomplete")),
            join_key,
        )
        for table, join_key in source.lookups.items()
    )
    return union_all(
        df.select(*ROW_LOCATION_COLUMNS, "incomplete")
        for df in (orders, *matched_lookups)
    )


def _build_source_facts(source: Source, extracts: Extracts, star: Star) -> DataFrame:
    """Build the equivalent of `staged_facts` for one source, resolving each table's natural keys before joining."""
    orders = resolve_warehouse_ids(
        extracts[source.orders], star, "inner", source.described_in(source.orders)
    )
    for table, join_key in source.lookups.items():
        source_key, dimensions = [
            f"source_{name}" for name in join_key
        ], source.described_in(table)
        members = resolve_warehouse_ids(extracts[table], star, "inner", dimensions)
        orders = lookup(
            orders,
            members.select(
                *source_key, *(dimension.id for dimension in dimensions)
            ).distinct(),
            source_key,
        )
    return orders.select(*ORDER.key, *ORDER.attributes)
