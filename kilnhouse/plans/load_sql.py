"""Reference SQL (DuckDB) for the load queries, which the tests compare with the Spark results.

IDs of new rows are implementation-specific. They are numbered consecutively here and are not compared.
"""

from kilnhouse.sources.sql import (
    EXTERNAL_SOURCE_ORDERS,
    STAGED_ORDERS,
    THREE_TABLE_SOURCE_ORDERS,
    TWO_TABLE_SOURCE_ORDERS,
    WIDE_SOURCE_ORDERS,
)

RUN_TIME = "TIMESTAMP '2025-01-01 03:00:00'"
CRAFTSMAN_KEY = "craftsman_name, craftsman_email"
PRODUCT_KEY = "product_name, product_description, product_price"
CUSTOMER_KEY = "customer_name, customer_email"
FACT_KEY = "product_id, craftsman_id, customer_id, order_created_date"
ORDER_KEY = f"{CRAFTSMAN_KEY}, {PRODUCT_KEY}, {CUSTOMER_KEY}, order_created_date"
STATE_PRECEDENCE_ORDER = "(order_status = 'done') IS TRUE DESC, order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST"


def key_not_null_sql(key: str) -> str:
    """Build a SQL predicate requiring all key columns to be non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in key.split(", "))


def _build_merge_sql(
    table: str,
    id_column: str,
    key: str,
    attributes: str,
    source_sql: str,
    order_by: str = "",
) -> str:
    attribute_names = attributes.split(", ")
    order_by = order_by or ", ".join(
        f"{name} DESC NULLS LAST" for name in attribute_names
    )
    return f"""
    WITH winners AS (
        SELECT {key}, {attributes} FROM ({source_sql}) WHERE {key_not_null_sql(key)}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1
    )
    SELECT {id_column} AS prior_id, *, 'kept' AS action FROM {table} ANTI JOIN winners USING ({key})
    UNION ALL BY NAME
    SELECT {id_column} AS prior_id, {id_column}, winners.*, {RUN_TIME} AS load_dttm, 'updated' AS action
    FROM winners JOIN {table} USING ({key})
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max({id_column}), 0) FROM {table}) + row_number() OVER (ORDER BY {key}) AS {id_column},
           *, {RUN_TIME} AS load_dttm, 'inserted' AS action
    FROM winners ANTI JOIN {table} USING ({key})
    """


def _build_key_resolution_sql(
    craftsman_table: str, product_table: str, customer_table: str
) -> str:
    return f"""
    SELECT p.id AS product_id, m.id AS craftsman_id, c.id AS customer_id,
           order_created_date, order_completion_date, order_status
    FROM ({STAGED_ORDERS})
    JOIN (SELECT {CRAFTSMAN_KEY}, min(craftsman_id) AS id FROM {craftsman_table} GROUP BY ALL) m USING ({CRAFTSMAN_KEY})
    JOIN (SELECT {PRODUCT_KEY}, min(product_id) AS id FROM {product_table} GROUP BY ALL) p USING ({PRODUCT_KEY})
    JOIN (SELECT {CUSTOMER_KEY}, min(customer_id) AS id FROM {customer_table} GROUP BY ALL) c USING ({CUSTOMER_KEY})
    """


def _build_fact_merge_sql(resolved_sql: str) -> str:
    return _build_merge_sql(
        "f_order",
        "order_id",
        FACT_KEY,
        "order_completion_date, order_status",
        resolved_sql,
        STATE_PRECEDENCE_ORDER,
    )


MERGED_CRAFTSMEN = _build_merge_sql(
    "d_craftsman",
    "craftsman_id",
    CRAFTSMAN_KEY,
    "craftsman_address, craftsman_birthday",
    STAGED_ORDERS,
)
MERGED_PRODUCTS = _build_merge_sql(
    "d_product", "product_id", PRODUCT_KEY, "product_type", STAGED_ORDERS
)
MERGED_CUSTOMERS = _build_merge_sql(
    "d_customer",
    "customer_id",
    CUSTOMER_KEY,
    "customer_address, customer_birthday",
    STAGED_ORDERS,
)
RESOLVED_ORDERS = _build_key_resolution_sql("d_craftsman", "d_product", "d_customer")
MERGED_ORDERS = _build_fact_merge_sql(RESOLVED_ORDERS)

# CTEs for the four warehouse tables after a complete load.
LOADED_TABLE_CTES = f"""
craftsmen AS ({MERGED_CRAFTSMEN}), products AS ({MERGED_PRODUCTS}), customers AS ({MERGED_CUSTOMERS}),
facts AS ({_build_fact_merge_sql(_build_key_resolution_sql("craftsmen", "products", "customers"))})
"""

LOADED_ORDERS = f"""
WITH {LOADED_TABLE_CTES}
SELECT facts.prior_id, {ORDER_KEY}, order_completion_date, order_status, facts.load_dttm,
       craftsman_address, craftsman_birthday, product_type, customer_address, customer_birthday
FROM facts LEFT JOIN craftsmen USING (craftsman_id) LEFT JOIN products USING (product_id)
LEFT JOIN customers USING (customer_id)
"""


def build_initial_load_sql(source_sql: str) -> str:
    """Build a query for the facts and their dimension attributes after loading `source_sql` into empty tables."""
    return f"""
    SELECT {ORDER_KEY}, order_completion_date, order_status,
           first_value(craftsman_address) OVER craftsman AS craftsman_address,
           first_value(craftsman_birthday) OVER craftsman AS craftsman_birthday,
           max(product_type) OVER (PARTITION BY {PRODUCT_KEY}) AS product_type,
           first_value(customer_address) OVER customer AS customer_address,
           first_value(customer_birthday) OVER customer AS customer_birthday
    FROM ({source_sql}) s
    WINDOW craftsman AS (
        PARTITION BY {CRAFTSMAN_KEY} ORDER BY s.craftsman_address DESC NULLS LAST, s.craftsman_birthday DESC NULLS LAST
    ), customer AS (
        PARTITION BY {CUSTOMER_KEY} ORDER BY s.customer_address DESC NULLS LAST, s.customer_birthday DESC NULLS LAST
    )
    QUALIFY row_number() OVER (PARTITION BY {ORDER_KEY} ORDER BY {STATE_PRECEDENCE_ORDER}) = 1 AND {key_not_null_sql(ORDER_KEY)}
    """


INITIAL_LOAD_ORDERS = (
    f"SELECT *, {RUN_TIME} AS load_dttm FROM ({build_initial_load_sql(STAGED_ORDERS)})"
)

_OVERWRITTEN = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, was.{id_column} AS row_id, '{column}' AS column_name,
           was.{column}::VARCHAR AS old_value, now.{column}::VARCHAR AS new_value
    FROM {table} was JOIN {merged_cte} now USING ({id_column}) WHERE was.{column} IS DISTINCT FROM now.{column}
    """
    for table, merged_cte, id_column, columns in [
        (
            "d_craftsman",
            "craftsmen",
            "craftsman_id",
            ["craftsman_address", "craftsman_birthday"],
        ),
        ("d_product", "products", "product_id", ["product_type"]),
        (
            "d_customer",
            "customers",
            "customer_id",
            ["customer_address", "customer_birthday"],
        ),
        ("f_order", "facts", "order_id", ["order_completion_date", "order_status"]),
    ]
    for column in columns
)
OVERWRITTEN_VALUES = f"WITH {LOADED_TABLE_CTES} {_OVERWRITTEN}"

REPEATED_LOAD_SUMMARY = f"""
WITH {LOADED_TABLE_CTES},
actions AS (
    SELECT 'd_craftsman' AS table_name, action FROM craftsmen UNION ALL SELECT 'd_product', action FROM products
    UNION ALL SELECT 'd_customer', action FROM customers UNION ALL SELECT 'f_order', action FROM facts
),
changes AS (SELECT table_name, count(DISTINCT row_id) AS changed FROM ({_OVERWRITTEN}) GROUP BY ALL),
first_run AS (
    SELECT 1 AS run_no, table_name, count(*) FILTER (action <> 'inserted') AS rows_before,
           count(*) FILTER (action = 'inserted') AS inserted, count(*) FILTER (action = 'updated') AS matched,
           coalesce(any_value(changed), 0) AS changed, count(action) AS rows_after
    FROM (SELECT unnest(['d_craftsman', 'd_product', 'd_customer', 'f_order']) AS table_name)
    LEFT JOIN actions USING (table_name) LEFT JOIN changes USING (table_name) GROUP BY table_name
)
SELECT * FROM first_run
UNION ALL SELECT 2, table_name, rows_after, 0, matched + inserted, 0, rows_after FROM first_run
"""


def _members(craftsman_table: str, product_table: str, customer_table: str) -> str:
    return f"""
    SELECT 'craftsman' AS entity, craftsman_id AS id, craftsman_name AS key_name, craftsman_email AS key_detail,
           NULL::DECIMAL(15, 2) AS key_price, craftsman_address AS text, craftsman_birthday AS day,
           {key_not_null_sql(CRAFTSMAN_KEY)} AS complete
    FROM {craftsman_table}
    UNION ALL
    SELECT 'product', product_id, {PRODUCT_KEY}, product_type, NULL, {key_not_null_sql(PRODUCT_KEY)} FROM {product_table}
    UNION ALL
    SELECT 'customer', customer_id, {CUSTOMER_KEY}, NULL, customer_address, customer_birthday, {key_not_null_sql(CUSTOMER_KEY)}
    FROM {customer_table}
    """


STAGED_MEMBERS = (
    f"WITH staged AS ({STAGED_ORDERS}) {_members('staged', 'staged', 'staged')}"
)
STORED_MEMBERS = _members("d_craftsman", "d_product", "d_customer")

DENSE_MEMBER_IDS = f"""
WITH stored AS ({STORED_MEMBERS}),
unknown AS (
    SELECT entity, key_name, key_detail, key_price FROM ({STAGED_MEMBERS}) WHERE complete
    EXCEPT SELECT entity, key_name, key_detail, key_price FROM stored
)
SELECT *, (SELECT coalesce(max(id), 0) FROM stored WHERE stored.entity = unknown.entity)
          + row_number() OVER (PARTITION BY entity ORDER BY key_name, key_detail, key_price) AS new_id
FROM unknown
"""

INVALID_STAGED_ORDERS = f"""
SELECT *,
       concat_ws(',',
           CASE WHEN NOT ({key_not_null_sql(CRAFTSMAN_KEY)}) THEN 'null_craftsman_key' END,
           CASE WHEN NOT ({key_not_null_sql(PRODUCT_KEY)}) THEN 'null_product_key' END,
           CASE WHEN NOT ({key_not_null_sql(CUSTOMER_KEY)}) THEN 'null_customer_key' END,
           CASE WHEN (order_status IN ('created', 'in progress', 'delivery', 'done')) IS NOT TRUE
                THEN 'unknown_status' END,
           CASE WHEN order_status = 'done' AND order_completion_date IS NULL THEN 'done_without_date' END,
           CASE WHEN order_completion_date < order_created_date THEN 'completed_before_created' END,
           CASE WHEN product_price <= 0 THEN 'price_not_positive' END) AS reasons,
       NOT ({key_not_null_sql(ORDER_KEY)}) AS quarantined
FROM ({STAGED_ORDERS}) WHERE reasons <> ''
"""

CUSTOMER_VERSIONS = f"""
WITH merged AS ({MERGED_CUSTOMERS}),
moved AS (
    SELECT merged.* FROM merged JOIN d_customer was USING (customer_id)
    WHERE was.customer_address IS DISTINCT FROM merged.customer_address
       OR was.customer_birthday IS DISTINCT FROM merged.customer_birthday
)
SELECT customer_id AS prior_id, customer_name, customer_address, customer_birthday, customer_email, 1 AS version,
       load_dttm AS valid_from, CASE WHEN customer_id IN (SELECT customer_id FROM moved) THEN {RUN_TIME} END AS valid_to
FROM d_customer
UNION ALL
SELECT prior_id, customer_name, customer_address, customer_birthday, customer_email, 2, {RUN_TIME}, NULL FROM moved
UNION ALL
SELECT NULL, customer_name, customer_address, customer_birthday, customer_email, 1, {RUN_TIME}, NULL
FROM merged WHERE action = 'inserted'
"""

_NIGHTLY_SOURCE_BATCHES = " UNION ALL ".join(
    f"SELECT {CUSTOMER_KEY}, customer_address, customer_birthday, {day_offset} AS night FROM ({source_sql})"
    for day_offset, source_sql in enumerate(
        [
            WIDE_SOURCE_ORDERS,
            TWO_TABLE_SOURCE_ORDERS,
            THREE_TABLE_SOURCE_ORDERS,
            EXTERNAL_SOURCE_ORDERS,
        ]
    )
)
CUSTOMER_VERSIONS_BY_NIGHT = f"""
WITH sent AS (
    SELECT *, {RUN_TIME} + to_days(night) AS valid_from FROM ({_NIGHTLY_SOURCE_BATCHES}) WHERE {key_not_null_sql(CUSTOMER_KEY)}
    QUALIFY row_number() OVER (
        PARTITION BY night, {CUSTOMER_KEY} ORDER BY customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST
    ) = 1
), states AS (
    SELECT customer_id AS prior_id, sent.* FROM sent LEFT JOIN d_customer USING ({CUSTOMER_KEY})
    UNION ALL
    SELECT customer_id, {CUSTOMER_KEY}, customer_address, customer_birthday, -1, load_dttm FROM d_customer
), changes AS (
    FROM states
    WINDOW member AS (PARTITION BY prior_id, {CUSTOMER_KEY} ORDER BY night)
    QUALIFY row_number() OVER member = 1
         OR customer_address IS DISTINCT FROM lag(customer_address) OVER member
         OR customer_birthday IS DISTINCT FROM lag(customer_birthday) OVER member
)
SELECT prior_id, customer_name, customer_address, customer_birthday, customer_email,
       (row_number() OVER member)::INTEGER AS version, valid_from, lead(valid_from) OVER member AS valid_to
FROM changes
WINDOW member AS (PARTITION BY prior_id, {CUSTOMER_KEY} ORDER BY night)
"""
