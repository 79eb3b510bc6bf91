"""Reference SQL (DuckDB) for the report queries, used by the tests to verify the Spark results.

The mart's surrogate ids are implementation-specific and are omitted.
"""

from kilnhouse import schemas
from kilnhouse.plans.load_sql import LOADED_TABLE_CTES

WATERMARK = "TIMESTAMP '2024-12-01'"


def build_orders_sql(facts: str, craftsmen: str, products: str, customers: str) -> str:
    """Build SQL that inner joins the facts to all three dimensions and adds derived columns."""
    return f"""
    SELECT {", ".join(schemas.STAGED.names)},
           strftime(order_created_date, '%Y-%m') AS report_period,
           date_diff('day', order_created_date, order_completion_date)::INT AS diff_order_date,
           f.load_dttm AS fact_time, m.load_dttm AS craftsman_time, p.load_dttm AS product_time,
           c.load_dttm AS customer_time, greatest(m.load_dttm, p.load_dttm, c.load_dttm) AS member_time,
           greatest(f.load_dttm, member_time) AS last_load_dttm
    FROM {facts} f JOIN {craftsmen} m USING (craftsman_id) JOIN {products} p USING (product_id)
    JOIN {customers} c USING (customer_id)
    """


def build_report_sql(orders_sql: str) -> str:
    """Build SQL for the customer-month report before the mart's constraints apply. The mean is rounded to cents."""
    return f"""
    WITH lines AS (
        SELECT *, count(product_type) OVER (PARTITION BY customer_id, product_type) AS type_orders,
               count(*) OVER (PARTITION BY customer_id, craftsman_id) AS craftsman_orders
        FROM ({orders_sql})
    ), favourites AS (
        SELECT customer_id, first(product_type ORDER BY type_orders DESC, product_type) AS top_product_category,
               first(craftsman_id ORDER BY craftsman_orders DESC, craftsman_id) AS top_craftsman_id
        FROM lines GROUP BY customer_id
    )
    SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email,
           sum(product_price)::DECIMAL(25, 2) AS customer_money,
           round(sum(product_price)::DECIMAL(25, 2) * 0.1, 2)::DECIMAL(25, 2) AS platform_money,
           count(*) AS count_order,
           ((sign(sum(product_price)) * (((abs(sum(product_price)) * 200)::HUGEINT + count(product_price))
               // (2 * count(product_price))))::DECIMAL(25, 0) * 0.01)::DECIMAL(25, 2) AS avg_price_order,
           coalesce(median(diff_order_date), 0)::DECIMAL(10, 1) AS median_time_order_completed,
           top_product_category, top_craftsman_id,
           count(*) FILTER (order_status = 'created') AS count_order_created,
           count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
           count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
           count(*) FILTER (order_status = 'done') AS count_order_done,
           count(*) FILTER (order_status <> 'done') AS count_order_not_done,
           report_period
    FROM lines JOIN favourites USING (customer_id) GROUP BY ALL
    """


def build_mart_sql(orders_sql: str) -> str:
    """Build SQL for the report rows that satisfy the mart's constraints."""
    return f"""
    SELECT * REPLACE (customer_money::DECIMAL(15, 2) AS customer_money,
                      platform_money::DECIMAL(15, 2) AS platform_money,
                      avg_price_order::DECIMAL(10, 2) AS avg_price_order)
    FROM ({build_report_sql(orders_sql)}) r
    WHERE COLUMNS(r.*) IS NOT NULL AND abs(r.customer_money) < 10000000000000 AND abs(r.avg_price_order) < 100000000
    """


ORDERS = build_orders_sql("f_order", "d_craftsman", "d_product", "d_customer")
CUSTOMER_REPORT = build_mart_sql(ORDERS)
CUSTOMER_MONTH_METRICS = f"SELECT * EXCLUDE (top_product_category, top_craftsman_id) FROM ({build_report_sql(ORDERS)})"
FLAT_ORDERS = f"""
SELECT {', '.join(schemas.STAGED.names)}, report_period, diff_order_date, last_load_dttm FROM ({ORDERS})
"""
ORDERS_PER_CATEGORY = f"SELECT customer_id, product_type, count(*) AS count_order FROM ({ORDERS}) GROUP BY ALL"
ORDERS_PER_CRAFTSMAN = f"SELECT customer_id, craftsman_id, count(*) AS count_order FROM ({ORDERS}) GROUP BY ALL"

_LOADED_ORDERS = build_orders_sql("facts", "craftsmen", "products", "customers")

REPORT_AFTER_LOAD = f"""
WITH {LOADED_TABLE_CTES} SELECT * FROM ({build_mart_sql(_LOADED_ORDERS)})
"""

REPORT_AFTER_NIGHTLY_RUN = f"""
WITH {LOADED_TABLE_CTES}, loaded AS ({_LOADED_ORDERS}),
affected AS (SELECT customer_id FROM loaded WHERE last_load_dttm > (SELECT max(member_time)::DATE FROM ({ORDERS})))
SELECT now.*,
       CASE WHEN now.customer_id NOT IN (FROM affected) THEN 'kept'
            WHEN was.count_order IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM ({build_mart_sql("FROM loaded")}) now LEFT JOIN ({CUSTOMER_REPORT}) was USING (customer_id, report_period)
"""

REPORT_VIOLATIONS = f"""
WITH report AS ({build_report_sql(ORDERS)})
SELECT customer_id, report_period, column_name, 'null' AS problem
FROM (
    UNPIVOT (SELECT customer_id, report_period, COLUMNS(* EXCLUDE (customer_id, report_period)) IS NULL FROM report)
    ON COLUMNS(* EXCLUDE (customer_id, report_period)) INTO NAME column_name VALUE missing
) WHERE missing
UNION ALL
SELECT customer_id, report_period, 'customer_money', 'overflow' FROM report WHERE abs(customer_money) >= 10000000000000
UNION ALL
SELECT customer_id, report_period, 'platform_money', 'overflow' FROM report WHERE abs(platform_money) >= 10000000000000
UNION ALL
SELECT customer_id, report_period, 'avg_price_order', 'overflow' FROM report WHERE abs(avg_price_order) >= 100000000
"""

CHANGED_CUSTOMERS = f"""
SELECT customer_id, count(*) FILTER (last_load_dttm > {WATERMARK}) AS delta_orders,
       count(*) FILTER (fact_time > {WATERMARK}) AS by_fact,
       count(*) FILTER (craftsman_time > {WATERMARK}) AS by_craftsman,
       count(*) FILTER (product_time > {WATERMARK}) AS by_product,
       count(*) FILTER (customer_time > {WATERMARK}) AS by_customer,
       count(*) AS history_orders, count(DISTINCT report_period) AS history_months
FROM ({ORDERS}) GROUP BY customer_id HAVING delta_orders > 0
"""

ORDER_DETAIL_COLUMNS = """
order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email, product_id, product_price,
product_type, craftsman_id, order_status, diff_order_date, report_period
"""

HISTORY_OF_CHANGED_CUSTOMERS = f"""
SELECT {ORDER_DETAIL_COLUMNS} FROM ({ORDERS}) QUALIFY max(last_load_dttm) OVER (PARTITION BY customer_id) > {WATERMARK}
"""


def _build_catch_up_sql(run_dates: list[str]) -> str:
    ctes = [
        f"orders AS MATERIALIZED ({ORDERS})",
        "log_0 AS (SELECT DATE '1900-01-01' AS watermark)",
    ]
    ctes.append(
        "mart_0 AS (SELECT 0::BIGINT AS customer_id, 0::DECIMAL(15, 2) AS customer_money WHERE false)"
    )
    for prev_run, run_date in enumerate(run_dates):
        run, snapshot_sql = (
            prev_run + 1,
            f"FROM orders WHERE last_load_dttm <= DATE '{run_date}'",
        )
        recomputed_sql = build_mart_sql(
            f"{snapshot_sql} AND customer_id IN (SELECT customer_id FROM delta_{run})"
        )
        ctes.append(f"""
        delta_{run} AS MATERIALIZED (
            SELECT *, customer_id IN (SELECT customer_id FROM mart_{prev_run}) AS known
            {snapshot_sql} AND last_load_dttm > (FROM log_{prev_run})
        ), mart_{run} AS MATERIALIZED (
            FROM mart_{prev_run} ANTI JOIN delta_{run} USING (customer_id)
            UNION ALL SELECT customer_id, customer_money FROM ({recomputed_sql})
        ), run_{run} AS MATERIALIZED (
            SELECT DATE '{run_date}' AS run_date, (FROM log_{prev_run}) AS watermark, count(*) AS delta_orders,
                   count(DISTINCT customer_id) FILTER (known) AS known_customers,
                   count(DISTINCT customer_id) FILTER (NOT known) AS new_customers,
                   (SELECT count(*) FROM mart_{run}) AS mart_rows,
                   (SELECT coalesce(sum(customer_money), 0)::DECIMAL(25, 2) FROM mart_{run}) AS mart_money,
                   coalesce(max(member_time)::DATE, DATE '{run_date}') AS logged_date
            FROM delta_{run}
        ), log_{run} AS (SELECT greatest(watermark, logged_date) FROM run_{run})
        """)
    return f"WITH {', '.join(ctes)} " + " UNION ALL ".join(
        f"FROM run_{run + 1}" for run in range(len(run_dates))
    )


CATCH_UP_RUNS = _build_catch_up_sql(
    ["2023-01-01", "2024-01-01", "2024-12-01", "2025-01-01"]
)
