"""A consistent snapshot of the star schema."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    ENTITIES,
    ORDER,
    PRODUCT,
    Dimension,
    Entity,
)
from kilnhouse.functions.dates import completion_days, period, timestamp_ntz_literal
from kilnhouse.operators.relations import lookup, union_all
from kilnhouse.sources.parquet import read_tables


def load_time(entity: Entity) -> str:
    """Return the alias used for an entity's `load_dttm` column in joins."""
    return f"{entity.name}_load_dttm"


@dataclass(frozen=True)
class Star:
    """A snapshot of the fact table and its dimensions, fixed for the duration of a job."""

    tables: Mapping[str, DataFrame]

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, entities: Iterable[Entity] = ENTITIES
    ) -> "Star":
        """Read all or part of the star schema from a directory of plain Parquet tables."""
        return cls(read_tables(spark, data_dir, (entity.table for entity in entities)))

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self.tables[entity.table]

    @property
    def facts(self) -> DataFrame:
        return self[ORDER]

    def with_facts(self, facts: DataFrame) -> "Star":
        return Star({**self.tables, ORDER.table: facts})

    def as_of(self, cutoff: date) -> "Star":
        """Filter every table to the rows last loaded at or before `cutoff`."""
        return Star(
            {
                name: df.filter(F.col("load_dttm") <= timestamp_ntz_literal(cutoff))
                for name, df in self.tables.items()
            }
        )

    def of_customers(self, customers: DataFrame) -> "Star":
        """Filter the facts to the given `customer_id` values."""
        return self.with_facts(
            lookup(
                self.facts, customers.select(CUSTOMER.id), [CUSTOMER.id], "left_semi"
            )
        )

    def highest_ids(self) -> dict[Entity, int]:
        """Return the maximum id in use for each entity, or 0 if there is none.

        Ids found only in the fact table are included, so a new dimension row cannot inherit orphaned orders.
        """
        id_columns = [entity.id for entity in ENTITIES]
        dimension_id_dfs = (
            self[dimension].select(dimension.id) for dimension in DIMENSIONS
        )
        used_ids_df = union_all(
            [self.facts.select(*id_columns), *dimension_id_dfs], allow_missing=True
        )
        return dict(
            zip(
                ENTITIES,
                used_ids_df.selectExpr(
                    *(f"zeroifnull(max({name}))" for name in id_columns)
                ).first(),
                strict=True,
            )
        )

    def joinable(self, entity: Entity) -> DataFrame:
        """Return an entity's table with `load_dttm` prefixed by the entity name."""
        return self[entity].withColumnRenamed("load_dttm", load_time(entity))

    def joined(self, *dimensions: Dimension, how: str = "inner") -> DataFrame:
        """Join the facts to the given dimensions.

        A job that groups by a dimension's id should omit that dimension here and join it
        after aggregating, when there are fewer rows and no hot keys.
        """
        df = self.joinable(ORDER)
        for dimension in dimensions:
            df = df.join(self.joinable(dimension), dimension.id, how)
        return df

    def orders(self, how: str = "inner") -> DataFrame:
        """Join the facts to all three dimensions.

        Products are joined first, so a product's orders are adjacent in the craftsman shuffle and its repeated
        strings compress well. Customers are joined last, so their strings are never shuffled once per order.
        """
        return self.joined(PRODUCT, CRAFTSMAN, CUSTOMER, how=how)

    def only_known(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        """Return the rows whose foreign key exists in the dimension."""
        return df.join(self[dimension].select(dimension.id), dimension.id)

    def flat_orders(self) -> DataFrame:
        """Return one denormalized row per order, with its latest load time across tables, for tools that cannot join."""
        return self.orders().select(
            *schemas.STAGED.names,
            period().alias("report_period"),
            completion_days().alias("diff_order_date"),
            F.greatest(*map(load_time, ENTITIES)).alias("last_load_dttm"),
        )


def read_product_orders(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Read the facts joined to the product dimension, for jobs that need no customer or craftsman attributes."""
    return Star.read(spark, data_dir, (ORDER, PRODUCT)).joined(PRODUCT, how=how)
