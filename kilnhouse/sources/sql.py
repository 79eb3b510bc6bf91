"""Reference SQL (DuckDB) for the staging queries, used by the tests to verify the Spark results."""

from kilnhouse import schemas

_COLUMNS = ", ".join(schemas.STAGED.names)

JOINED_ORDERS = f"""
SELECT 'src1' AS source, {_COLUMNS} FROM src1_wide
UNION ALL
SELECT 'src2', {_COLUMNS} FROM src2_orders_customers JOIN src2_masters_products USING (product_id, craftsman_id)
UNION ALL
SELECT 'src3', {_COLUMNS}
FROM src3_orders JOIN src3_craftsmen USING (craftsman_id) JOIN src3_customers USING (customer_id)
UNION ALL
SELECT 'ext', {_COLUMNS} FROM ext_products_orders JOIN ext_customers USING (customer_id)
"""

STAGED_ORDERS = f"SELECT DISTINCT * EXCLUDE (source) FROM ({JOINED_ORDERS})"

WIDE_SOURCE_ORDERS = f"{STAGED_ORDERS} WHERE source = 'src1'"
TWO_TABLE_SOURCE_ORDERS = f"{STAGED_ORDERS} WHERE source = 'src2'"
THREE_TABLE_SOURCE_ORDERS = f"{STAGED_ORDERS} WHERE source = 'src3'"
EXTERNAL_SOURCE_ORDERS = f"{STAGED_ORDERS} WHERE source = 'ext'"
