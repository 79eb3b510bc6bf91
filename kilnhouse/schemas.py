"""Schema definitions for the source extracts, the star schema and the report mart."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
DAYS = DecimalType(10, 1)


def build_schema(
    *field_groups: Iterable[StructField], **columns: DataType
) -> StructType:
    """Build a schema from groups of fields followed by individual columns."""
    fields = [field for group in field_groups for field in group]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_COLUMNS = build_schema(
    order_id=BIGINT,
    order_created_date=DATE,
    order_completion_date=DATE,
    order_status=TEXT,
)
CRAFTSMAN_COLUMNS = build_schema(
    craftsman_id=BIGINT,
    craftsman_name=TEXT,
    craftsman_address=TEXT,
    craftsman_birthday=DATE,
    craftsman_email=TEXT,
)
PRODUCT_COLUMNS = build_schema(
    product_id=BIGINT,
    product_name=TEXT,
    product_description=TEXT,
    product_type=TEXT,
    product_price=MONEY,
)
CUSTOMER_COLUMNS = build_schema(
    customer_id=BIGINT,
    customer_name=TEXT,
    customer_address=TEXT,
    customer_birthday=DATE,
    customer_email=TEXT,
)

STAGED = build_schema(
    ORDER_COLUMNS, CRAFTSMAN_COLUMNS, PRODUCT_COLUMNS, CUSTOMER_COLUMNS
)

SOURCE_TABLES = {
    "src1_wide": STAGED,
    "src2_masters_products": build_schema(CRAFTSMAN_COLUMNS, PRODUCT_COLUMNS),
    "src2_orders_customers": build_schema(
        ORDER_COLUMNS, CUSTOMER_COLUMNS, product_id=BIGINT, craftsman_id=BIGINT
    ),
    "src3_orders": build_schema(
        ORDER_COLUMNS, PRODUCT_COLUMNS, craftsman_id=BIGINT, customer_id=BIGINT
    ),
    "src3_craftsmen": CRAFTSMAN_COLUMNS,
    "src3_customers": CUSTOMER_COLUMNS,
    "ext_products_orders": build_schema(
        ORDER_COLUMNS, CRAFTSMAN_COLUMNS, PRODUCT_COLUMNS, customer_id=BIGINT
    ),
    "ext_customers": CUSTOMER_COLUMNS,
}

# Columns that must not be null in any source or warehouse table.
REQUIRED_COLUMNS = (
    "order_id",
    "order_created_date",
    "craftsman_id",
    "product_id",
    "customer_id",
    "load_dttm",
)

WAREHOUSE_TABLES = {
    "d_craftsman": build_schema(CRAFTSMAN_COLUMNS, load_dttm=TIMESTAMP_NTZ),
    "d_product": build_schema(PRODUCT_COLUMNS, load_dttm=TIMESTAMP_NTZ),
    "d_customer": build_schema(CUSTOMER_COLUMNS, load_dttm=TIMESTAMP_NTZ),
    "f_order": build_schema(
        order_id=BIGINT,
        product_id=BIGINT,
        craftsman_id=BIGINT,
        customer_id=BIGINT,
        order_created_date=DATE,
        order_completion_date=DATE,
        order_status=TEXT,
        load_dttm=TIMESTAMP_NTZ,
    ),
}

INPUT_TABLES = SOURCE_TABLES | WAREHOUSE_TABLES

# All report columns must be non-null; rows that violate the schema are quarantined.
CUSTOMER_REPORT = build_schema(
    CUSTOMER_COLUMNS,
    customer_money=MONEY,
    platform_money=MONEY,
    count_order=BIGINT,
    avg_price_order=DecimalType(10, 2),
    median_time_order_completed=DAYS,
    top_product_category=TEXT,
    top_craftsman_id=BIGINT,
    count_order_created=BIGINT,
    count_order_in_progress=BIGINT,
    count_order_delivery=BIGINT,
    count_order_done=BIGINT,
    count_order_not_done=BIGINT,
    report_period=TEXT,
)
MART = build_schema(build_schema(id=BIGINT), CUSTOMER_REPORT)
LOAD_LOG = build_schema(id=BIGINT, load_dttm=DATE)
