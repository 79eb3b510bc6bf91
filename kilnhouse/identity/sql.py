"""Reference SQL (DuckDB) for duplicate repair and PII erasure, used by the tests to verify the Spark results."""

from kilnhouse.plans.load_sql import (
    CRAFTSMAN_KEY,
    CUSTOMER_KEY,
    PRODUCT_KEY,
    RUN_TIME,
    key_not_null_sql,
)
from kilnhouse.plans.report_sql import CUSTOMER_REPORT, build_mart_sql, build_orders_sql
from kilnhouse.sources.sql import STAGED_ORDERS


def _survivor_ids_sql(entity: str, key: str) -> str:
    return f"SELECT {entity}_id, min({entity}_id) OVER (PARTITION BY {key}) AS id FROM d_{entity} WHERE {key_not_null_sql(key)}"


REPOINTED_FACTS = f"""
SELECT * REPLACE (CASE WHEN repointed THEN {RUN_TIME} ELSE load_dttm END AS load_dttm)
FROM (
    SELECT order_id, coalesce(p.id, f.product_id) AS product_id, coalesce(m.id, f.craftsman_id) AS craftsman_id,
           coalesce(c.id, f.customer_id) AS customer_id,
           order_created_date, order_completion_date, order_status, load_dttm,
           (p.id <> f.product_id OR m.id <> f.craftsman_id OR c.id <> f.customer_id) IS TRUE AS repointed
    FROM f_order f
    LEFT JOIN ({_survivor_ids_sql("product", PRODUCT_KEY)}) p USING (product_id)
    LEFT JOIN ({_survivor_ids_sql("craftsman", CRAFTSMAN_KEY)}) m USING (craftsman_id)
    LEFT JOIN ({_survivor_ids_sql("customer", CUSTOMER_KEY)}) c USING (customer_id)
)
"""

REPORT_AFTER_REPAIR = build_mart_sql(
    build_orders_sql(f"({REPOINTED_FACTS})", "d_craftsman", "d_product", "d_customer")
)


def _mask_column_sql(column: str, placeholder: str = "'erased-' || customer_id") -> str:
    return f"CASE WHEN erased AND {column} IS NOT NULL THEN {placeholder} ELSE {column} END AS {column}"


CUSTOMERS_AFTER_ERASURE = f"""
WITH inactive AS (
    SELECT customer_id FROM d_customer
    ANTI JOIN (FROM f_order WHERE order_created_date >= DATE '2024-01-01') USING (customer_id)
    ANTI JOIN ({STAGED_ORDERS}) USING ({CUSTOMER_KEY})
    WHERE load_dttm < TIMESTAMP '2024-01-01'
), stored AS (
    SELECT 'd_customer' AS table_name, * FROM d_customer
    UNION ALL BY NAME SELECT 'mart' AS table_name, * FROM ({CUSTOMER_REPORT})
)
SELECT table_name, customer_id, report_period, {_mask_column_sql("customer_name")}, {_mask_column_sql("customer_address")},
       {_mask_column_sql("customer_birthday", "DATE '1900-01-01'")}, {_mask_column_sql("customer_email")}, customer_money, erased
FROM (SELECT *, customer_id IN (FROM inactive) AS erased FROM stored)
"""
