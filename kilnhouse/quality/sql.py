"""Reference SQL (DuckDB) for the data quality audits, used by the tests to verify the Spark results."""

from kilnhouse import schemas
from kilnhouse.plans.load_sql import (
    STATE_PRECEDENCE_ORDER,
    CRAFTSMAN_KEY,
    CUSTOMER_KEY,
    FACT_KEY,
    MERGED_ORDERS,
    ORDER_KEY,
    PRODUCT_KEY,
    STAGED_MEMBERS,
    STORED_MEMBERS,
    key_not_null_sql,
)
from kilnhouse.plans.report_sql import CUSTOMER_REPORT, ORDERS
from kilnhouse.sources.sql import JOINED_ORDERS, STAGED_ORDERS

_MEMBER_KEYS = {
    "craftsman": CRAFTSMAN_KEY,
    "product": PRODUCT_KEY,
    "customer": CUSTOMER_KEY,
}
_MEMBER_TABLES = {
    "src1": ["src1_wide", "src1_wide", "src1_wide"],
    "src2": ["src2_masters_products", "src2_masters_products", "src2_orders_customers"],
    "src3": ["src3_craftsmen", "src3_orders", "src3_customers"],
    "ext": ["ext_products_orders", "ext_products_orders", "ext_customers"],
}

ROW_COUNT_RECONCILIATION = f"""
WITH joined AS ({JOINED_ORDERS}),
sent AS (
    SELECT 'src1' AS source, count(*) AS order_rows, count(*) AS matched FROM src1_wide
    UNION ALL
    SELECT 'src2', (SELECT count(*) FROM src2_orders_customers), count(*)
    FROM src2_orders_customers SEMI JOIN src2_masters_products USING (product_id, craftsman_id)
    UNION ALL
    SELECT 'src3', (SELECT count(*) FROM src3_orders), count(*)
    FROM src3_orders SEMI JOIN src3_craftsmen USING (craftsman_id) SEMI JOIN src3_customers USING (customer_id)
    UNION ALL
    SELECT 'ext', (SELECT count(*) FROM ext_products_orders), count(*)
    FROM ext_products_orders SEMI JOIN ext_customers USING (customer_id)
),
copies AS (SELECT *, count(*) AS copies FROM joined GROUP BY ALL),
senders AS (
    SELECT source, copies, count(*) OVER (PARTITION BY {", ".join(schemas.STAGED.names)}) AS senders FROM copies
)
SELECT source, order_rows, order_rows - matched AS unmatched_rows, coalesce(sum(copies), 0)::BIGINT AS joined_rows,
       count(copies) AS distinct_rows, count(*) FILTER (senders > 1) AS shared_rows
FROM sent LEFT JOIN senders USING (source) GROUP BY ALL
"""

_UNMATCHED = " UNION ALL ".join(
    f"SELECT '{lookup}' AS lookup_table, order_id, {FACT_KEY} FROM {orders} ANTI JOIN {lookup} USING ({join_key})"
    for orders, lookup, join_key in [
        ("src2_orders_customers", "src2_masters_products", "product_id, craftsman_id"),
        ("src3_orders", "src3_craftsmen", "craftsman_id"),
        ("src3_orders", "src3_customers", "customer_id"),
        ("ext_products_orders", "ext_customers", "customer_id"),
    ]
)
UNMATCHED_ORDERS = f"""
SELECT lookup_table, order_id, product_id, craftsman_id, customer_id, count(*) AS row_count,
       min(order_created_date) AS first_created_date
FROM ({_UNMATCHED}) GROUP BY ALL
"""


def _build_profile_sql(table: str, column: str, is_text: bool) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count,
           CASE WHEN {is_text} THEN count(*) FILTER ({column}::VARCHAR = '') END AS empty_count,
           CASE WHEN {is_text} THEN max(length({column}::VARCHAR))::INT END AS max_length
    FROM {table}
    """


COLUMN_PROFILE = " UNION ALL ".join(
    _build_profile_sql(table, field.name, field.dataType == schemas.TEXT)
    for table, schema in schemas.SOURCE_TABLES.items()
    for field in schema
)

ID_CROSSWALK = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{entity}' AS entity, {entity}_id AS source_id, warehouse_id, count(*) AS row_count
    FROM {table} LEFT JOIN (SELECT {key}, min({entity}_id) AS warehouse_id FROM d_{entity} GROUP BY ALL) USING ({key})
    GROUP BY ALL
    """
    for source, tables in _MEMBER_TABLES.items()
    for table, (entity, key) in zip(tables, _MEMBER_KEYS.items(), strict=True)
)

MEMBER_CONFLICTS = f"""
WITH stored AS ({STORED_MEMBERS}),
conflicts AS (
    SELECT entity, key_name, key_detail, key_price, count(DISTINCT (text, day)) AS variants, count(*) AS staged_rows
    FROM ({STAGED_MEMBERS}) WHERE complete GROUP BY ALL HAVING variants > 1
)
SELECT *, (SELECT count(*) FROM stored s WHERE s.entity = c.entity AND s.key_name = c.key_name
           AND s.key_detail = c.key_detail AND s.key_price IS NOT DISTINCT FROM c.key_price) AS stored_rows
FROM conflicts c
"""

ORDER_COLLISIONS = f"""
SELECT {ORDER_KEY}, count(*) AS staged_rows, count(DISTINCT (order_status, order_completion_date)) AS states,
       first(order_status ORDER BY {STATE_PRECEDENCE_ORDER}) AS order_status,
       first(order_completion_date ORDER BY {STATE_PRECEDENCE_ORDER}) AS order_completion_date
FROM ({STAGED_ORDERS}) WHERE {key_not_null_sql(ORDER_KEY)} GROUP BY {ORDER_KEY} HAVING count(*) > 1
"""

STATUS_TRANSITIONS = f"""
WITH moves AS (
    SELECT was.order_status AS old_status, now.order_status AS new_status,
           list_position(['created', 'in progress', 'delivery', 'done'], new_status)
           - list_position(['created', 'in progress', 'delivery', 'done'], old_status) AS steps
    FROM ({MERGED_ORDERS}) now JOIN f_order was USING (order_id) WHERE action = 'updated'
)
SELECT old_status, new_status,
       CASE WHEN old_status IS NOT DISTINCT FROM new_status THEN 'same' WHEN steps > 0 THEN 'forward'
            WHEN steps < 0 THEN 'backward' ELSE 'other' END AS direction,
       count(*) AS count_order
FROM moves GROUP BY ALL
"""

EXTERNAL_IMPACT = f"WITH joined AS ({JOINED_ORDERS}), d_order AS ({ORDERS}) " + " UNION ALL ".join(
    f"""
    (WITH sent AS (SELECT DISTINCT {key} FROM joined WHERE source = 'ext' AND {key_not_null_sql(key)}),
     unstored AS (FROM sent EXCEPT SELECT {key} FROM d_{entity}),
     unshared AS (FROM unstored EXCEPT SELECT {key} FROM joined WHERE source <> 'ext')
     SELECT '{entity}' AS entity, count(*) AS external_keys, count(*) - (SELECT count(*) FROM unstored) AS in_warehouse,
            (SELECT count(*) FROM unstored) - (SELECT count(*) FROM unshared) AS in_other_sources,
            (SELECT count(*) FROM unshared) AS only_external
     FROM sent)
    """ for entity, key in (_MEMBER_KEYS | {"order": ORDER_KEY}).items()
)

MONTHLY_RECONCILIATION = f"""
WITH sent AS (
    SELECT {ORDER_KEY}, list_sort(list(DISTINCT (order_status, order_completion_date))) AS states
    FROM ({STAGED_ORDERS}) WHERE {key_not_null_sql(ORDER_KEY)} GROUP BY ALL
), stored AS (
    SELECT {ORDER_KEY}, list_sort(list(DISTINCT (order_status, order_completion_date))) AS states
    FROM ({ORDERS}) WHERE {key_not_null_sql(ORDER_KEY)} GROUP BY ALL
)
SELECT strftime(order_created_date, '%Y-%m') AS report_period,
       CASE WHEN stored.states IS NULL THEN 'source_only' WHEN sent.states IS NULL THEN 'warehouse_only'
            WHEN sent.states IS NOT DISTINCT FROM stored.states THEN 'same' ELSE 'differs' END AS outcome,
       count(*) AS order_keys, sum(product_price)::DECIMAL(25, 2) AS money
FROM sent FULL JOIN stored USING ({ORDER_KEY}) GROUP BY ALL
"""

INTEGRITY_FINDINGS = f"""
SELECT 'f_order' AS table_name, order_id AS row_id, 'repeated_key' AS finding
FROM f_order QUALIFY count(*) OVER (PARTITION BY {FACT_KEY}) > 1
""" + "".join(
    f"""
    UNION ALL SELECT 'f_order', order_id, 'missing_{entity}' FROM f_order ANTI JOIN d_{entity} USING ({entity}_id)
    UNION ALL SELECT 'd_{entity}', {entity}_id, 'unused' FROM d_{entity} ANTI JOIN f_order USING ({entity}_id)
    UNION ALL SELECT 'd_{entity}', {entity}_id, 'null_key' FROM d_{entity} WHERE NOT ({key_not_null_sql(key)})
    UNION ALL SELECT 'd_{entity}', {entity}_id, 'repeated_key' FROM d_{entity} WHERE {key_not_null_sql(key)}
              QUALIFY count(*) OVER (PARTITION BY {key}) > 1
    """ for entity, key in _MEMBER_KEYS.items()
)

MONTHLY_CUSTOMER_TOTALS = f"""
SELECT customer_id, report_period, count(*) AS count_order, sum(product_price)::DECIMAL(25, 2) AS customer_money
FROM ({ORDERS}) GROUP BY ALL
"""

MULTIPLIED_INSERTS = f"""
WITH orders AS ({ORDERS}),
leaders AS (
    SELECT customer_id, product_type FROM orders GROUP BY customer_id, product_type
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY customer_id)
),
breadth AS (SELECT customer_id, count(DISTINCT craftsman_id) AS copies FROM orders GROUP BY ALL)
SELECT customer_id, report_period, product_type AS top_product_category, count_order, customer_money, copies
FROM ({MONTHLY_CUSTOMER_TOTALS}) JOIN leaders USING (customer_id) JOIN breadth USING (customer_id)
"""

_ACCOUNTS = ", ".join(
    f"""count(*) FILTER ({condition}) AS {category}_orders,
        coalesce(sum(product_price) FILTER ({condition}), 0)::DECIMAL(25, 2) AS {category}_money"""
    for category, condition in [
        ("fact", "true"),
        ("orphan", "NOT whole"),
        ("reported", "whole AND in_mart"),
        ("rejected", "whole AND NOT in_mart"),
    ]
)
CONTROL_TOTALS = f"""
WITH facts AS (SELECT *, strftime(order_created_date, '%Y-%m') AS report_period FROM f_order)
SELECT report_period, {_ACCOUNTS}, true AS balanced
FROM (
    SELECT report_period, product_price, order_id IN (SELECT order_id FROM ({ORDERS})) AS whole,
           count_order IS NOT NULL AS in_mart
    FROM facts LEFT JOIN d_product USING (product_id) LEFT JOIN ({CUSTOMER_REPORT}) USING (customer_id, report_period)
)
GROUP BY report_period
"""


def _build_key_fill_sql(orders_sql: str, dim_index: int) -> str:
    entity, key = list(_MEMBER_KEYS.items())[dim_index]
    key_columns = key.split(", ")
    members_sql = " UNION ".join(
        f"SELECT '{source}' AS source, {entity}_id AS id, {key} FROM {tables[dim_index]} WHERE {key_not_null_sql(key)}"
        for source, tables in _MEMBER_TABLES.items()
    )
    return f"""
    SELECT o.* REPLACE ({", ".join(f"coalesce(o.{name}, k.{name}) AS {name}" for name in key_columns)})
    FROM ({orders_sql}) o LEFT JOIN (FROM ({members_sql}) QUALIFY count(*) OVER (PARTITION BY source, id) = 1) k
    ON k.source = o.source AND k.id = o.{entity}_id
    AND {" AND ".join(f"(o.{name} IS NULL OR o.{name} = k.{name})" for name in key_columns)}
    """


_REASONS = ", ".join(
    f"CASE WHEN NOT ({key_not_null_sql(key)}) THEN 'null_{name}_key' END"
    for name, key in _MEMBER_KEYS.items()
)
_QUARANTINED = f"SELECT DISTINCT *, concat_ws(',', {_REASONS}) AS reasons FROM ({JOINED_ORDERS}) WHERE reasons <> ''"
RECOVERABLE_ORDERS = f"FROM ({_build_key_fill_sql(_build_key_fill_sql(_build_key_fill_sql(_QUARANTINED, 0), 1), 2)}) WHERE {key_not_null_sql(ORDER_KEY)}"
