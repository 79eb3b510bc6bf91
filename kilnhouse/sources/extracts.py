"""The four order sources and the joins that map their tables to the common staging schema."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import DIMENSIONS, Dimension
from kilnhouse.operators.relations import lookup, union_all
from kilnhouse.sources.parquet import read_tables

Extracts = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Source:
    """A source system, defined by its order table and its lookup tables with their join keys."""

    name: str
    orders: str
    lookups: Mapping[str, tuple[str, ...]]

    @property
    def tables(self) -> list[str]:
        return [self.orders, *self.lookups]

    @property
    def joined_on(self) -> list[str]:
        return sorted({name for join_key in self.lookups.values() for name in join_key})

    def table_of(self, dimension: Dimension) -> str:
        """Return the name of the single table in this source that contains the dimension's members."""
        return next(
            name
            for name in self.tables
            if dimension.key[0] in schemas.SOURCE_TABLES[name].names
        )

    def described_in(self, table: str) -> list[Dimension]:
        return [
            dimension for dimension in DIMENSIONS if self.table_of(dimension) == table
        ]

    def join(self, extracts: Extracts) -> DataFrame:
        """Join the source's orders to its lookup tables and select the staging columns.

        Orders with no matching lookup row are dropped, and orders with several distinct matches
        produce one row per match. Lookup tables are deduplicated first, so exact duplicates on
        both sides of a join cannot cause fan-out.
        """
        orders_df = extracts[self.orders]
        for table, join_key in self.lookups.items():
            orders_df = lookup(orders_df, extracts[table].distinct(), join_key)
        return orders_df.select(*schemas.STAGED.names)


WIDE_SOURCE = Source("src1", "src1_wide", {})
TWO_TABLE_SOURCE = Source(
    "src2",
    "src2_orders_customers",
    {"src2_masters_products": ("product_id", "craftsman_id")},
)
THREE_TABLE_SOURCE = Source(
    "src3",
    "src3_orders",
    {"src3_craftsmen": ("craftsman_id",), "src3_customers": ("customer_id",)},
)
EXTERNAL_SOURCE = Source(
    "ext", "ext_products_orders", {"ext_customers": ("customer_id",)}
)

SOURCES = (WIDE_SOURCE, TWO_TABLE_SOURCE, THREE_TABLE_SOURCE, EXTERNAL_SOURCE)


def read_extracts(
    spark: SparkSession, data_dir: str, sources: Iterable[Source] = SOURCES
) -> Extracts:
    """Read the tables of the given sources, keyed by table name."""
    return read_tables(
        spark, data_dir, [table for source in sources for table in source.tables]
    )


def read_members(spark: SparkSession, data_dir: str, dimension: Dimension) -> DataFrame:
    """Return the result of `get_source_members`, reading only the tables that contain the dimension's members."""
    tables = [source.table_of(dimension) for source in SOURCES]
    return get_source_members(read_tables(spark, data_dir, tables), dimension)


def get_source_members(extracts: Extracts, dimension: Dimension) -> DataFrame:
    """Return all source rows for a dimension with their `source` name and source ID, even those without orders."""
    return union_all(
        extracts[source.table_of(dimension)].selectExpr(
            f"'{source.name}' AS source", dimension.id, *dimension.values
        )
        for source in SOURCES
    )


def get_orders_by_source(extracts: Extracts) -> DataFrame:
    """Return orders from all sources in the staging schema plus a `source` column, including duplicates."""
    return union_all(
        source.join(extracts).withColumn("source", F.lit(source.name))
        for source in SOURCES
    )


def get_incoming_orders(extracts: Extracts) -> DataFrame:
    """Return orders from every source present in `extracts`, in the staging schema, including duplicates.

    The merges already deduplicate their input by key, so they consume these rows directly and avoid
    the job's widest shuffle.
    """
    return union_all(
        source.join(extracts) for source in SOURCES if source.orders in extracts
    )


def get_staged_orders(extracts: Extracts) -> DataFrame:
    """Return the distinct orders from all sources. Rows that differ in any column, even a source ID, are kept."""
    return get_incoming_orders(extracts).distinct()
