"""Definitions of the four warehouse entities, with their natural keys and update rules."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilnhouse import schemas
from kilnhouse.functions.nulls import all_not_null
from kilnhouse.functions.status import is_done


@dataclass(frozen=True)
class Entity:
    """A warehouse table used as a merge target.

    `key` is the natural key that identifies a record across source systems. `attributes` are the
    columns that a later load may overwrite.
    """

    name: str
    table: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def schema(self) -> StructType:
        return schemas.WAREHOUSE_TABLES[self.table]

    @property
    def values(self) -> list[str]:
        """The natural key and attribute columns in schema order, excluding the surrogate key and load timestamp."""
        return [
            name for name in self.schema.names if name in (*self.key, *self.attributes)
        ]

    def has_key(self) -> Column:
        """Return a predicate that is true when all natural key columns are non-null."""
        return all_not_null(self.key)

    def state(self) -> Column:
        """Return the attributes as a struct. For rows with the same key, the greatest struct takes precedence."""
        return F.struct(*self.attributes)


@dataclass(frozen=True)
class Dimension(Entity):
    """A dimension table: craftsman, product or customer."""

    def labelled_key(self) -> list[Column]:
        """Return the entity name and natural key with standard aliases, for reports that combine dimensions."""
        name_col, detail_col, *price_cols = self.key
        return [
            F.lit(self.name).alias("entity"),
            F.col(name_col).alias("key_name"),
            F.col(detail_col).alias("key_detail"),
            (
                F.col(*price_cols) if price_cols else F.lit(None).cast(schemas.MONEY)
            ).alias("key_price"),
        ]


@dataclass(frozen=True)
class Fact(Entity):
    """The order fact table. A `done` status takes precedence over any other, regardless of dates."""

    def state(self) -> Column:
        return F.struct(is_done().alias("done"), *self.attributes)


CRAFTSMAN = Dimension(
    name="craftsman",
    table="d_craftsman",
    key=("craftsman_name", "craftsman_email"),
    attributes=("craftsman_address", "craftsman_birthday"),
)
PRODUCT = Dimension(
    name="product",
    table="d_product",
    key=("product_name", "product_description", "product_price"),
    attributes=("product_type",),
)
CUSTOMER = Dimension(
    name="customer",
    table="d_customer",
    key=("customer_name", "customer_email"),
    attributes=("customer_address", "customer_birthday"),
)
ORDER = Fact(
    name="order",
    table="f_order",
    key=("product_id", "craftsman_id", "customer_id", "order_created_date"),
    attributes=("order_completion_date", "order_status"),
)

DIMENSIONS = (CRAFTSMAN, PRODUCT, CUSTOMER)
ENTITIES = (*DIMENSIONS, ORDER)

# Identifies an order in the source systems, without warehouse surrogate keys.
ORDER_NATURAL_KEY = (*CRAFTSMAN.key, *PRODUCT.key, *CUSTOMER.key, "order_created_date")
