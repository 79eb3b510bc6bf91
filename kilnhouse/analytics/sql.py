"""Reference SQL (DuckDB) for the exact reports, used by the tests to validate the Spark results."""

from kilnhouse.plans.report_sql import ORDERS

MONEY = "coalesce(sum(product_price), 0)::DECIMAL(25, 2)"
PLATFORM_MONEY = f"round({MONEY} * 0.1, 2)::DECIMAL(25, 2)"

PRODUCT_ORDERS = """
SELECT *, strftime(order_created_date, '%Y-%m') AS report_period,
       date_diff('day', order_created_date, order_completion_date) AS days
FROM f_order JOIN d_product USING (product_id)
"""

TIED_TOP_CATEGORIES = f"""
SELECT *, count(*) OVER (PARTITION BY customer_id) AS tied_categories
FROM (
    SELECT customer_id, product_type, count(*) AS count_product FROM ({ORDERS}) GROUP BY customer_id, product_type
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY customer_id)
)
"""

MONTHLY_TOP_CATEGORIES = f"""
SELECT customer_id, report_period, first(product_type ORDER BY typed DESC, product_type) AS top_product_category,
       max(typed) AS count_product, count(*) AS count_order
FROM (SELECT *, count(product_type) OVER (PARTITION BY customer_id, report_period, product_type) AS typed
      FROM ({ORDERS}))
GROUP BY ALL
"""

FAVOURITE_CRAFTSMEN = f"""
WITH ties AS (
    SELECT customer_id, craftsman_id, count(*) AS n, n = max(count(*)) OVER (PARTITION BY customer_id) AS leads
    FROM ({ORDERS}) GROUP BY customer_id, craftsman_id
)
SELECT customer_id, min(craftsman_id) FILTER (leads) AS top_craftsman_id, max(n) AS top_orders,
       count(*) FILTER (leads) AS tied_craftsmen, count(*) AS craftsmen, sum(n)::BIGINT AS count_order
FROM ties GROUP BY ALL
"""

SPEND_TREND = f"""
WITH months AS (
    SELECT customer_id, report_period, date_trunc('month', order_created_date) AS start, {MONEY} AS money
    FROM ({ORDERS}) GROUP BY ALL
), pairs AS (
    SELECT now.*, was.money AS earlier, date_diff('month', was.start, now.start) AS age
    FROM months now JOIN months was ON was.customer_id = now.customer_id AND was.start <= now.start
)
SELECT customer_id, report_period, money AS customer_money,
       coalesce(sum(earlier) FILTER (age = 1), 0)::DECIMAL(25, 2) AS previous_money,
       (sum(earlier) FILTER (age < 3))::DECIMAL(25, 2) AS trailing_money,
       sum(earlier)::DECIMAL(25, 2) AS lifetime_money,
       (min(age) FILTER (age > 0))::INT AS months_since_previous
FROM pairs GROUP BY ALL
"""

COHORT_RETENTION = """
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_created_date)) AS start,
           count(*) OVER (PARTITION BY start) AS cohort_size
    FROM f_order GROUP BY customer_id
)
SELECT strftime(start, '%Y-%m') AS cohort_period, date_diff('month', start, order_created_date)::INT AS months_after,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM f_order JOIN cohorts USING (customer_id) GROUP BY cohort_period, months_after, cohort_size
"""

CRAFTSMAN_MONTHS = f"""
SELECT craftsman_id, report_period, craftsman_name, {MONEY} AS order_money, {PLATFORM_MONEY} AS platform_money,
       ({MONEY} - {PLATFORM_MONEY})::DECIMAL(25, 2) AS craftsman_money,
       count(*) AS count_order, count(DISTINCT customer_id) AS count_customer,
       coalesce(median(diff_order_date), 0)::DECIMAL(10, 1) AS median_time_order_completed,
       first(product_type ORDER BY typed DESC, product_type) AS top_product_category,
       count(*) FILTER (order_status = 'done') AS count_order_done,
       count(*) FILTER (order_status <> 'done') AS count_order_not_done
FROM (SELECT *, count(product_type) OVER (PARTITION BY craftsman_id, report_period, product_type) AS typed
      FROM ({ORDERS}))
GROUP BY ALL
"""

REVENUE_CONCENTRATION = f"""
SELECT *, row_number() OVER leaders AS place, (sum(order_money) OVER leaders)::DECIMAL(25, 2) AS cumulative_money,
       cumulative_money::DOUBLE / nullif(sum(order_money) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT craftsman_id, {MONEY} AS order_money FROM ({PRODUCT_ORDERS}) GROUP BY ALL)
WINDOW leaders AS (ORDER BY order_money DESC, craftsman_id)
"""

MONTHLY_BEST_SELLERS = f"""
SELECT report_period, product_type,
       (row_number() OVER (PARTITION BY report_period, product_type ORDER BY {MONEY} DESC, product_id))::INT AS place,
       product_id, product_name, count(*) AS count_order, {MONEY} AS order_money
FROM ({PRODUCT_ORDERS}) WHERE product_price IS NOT NULL
GROUP BY report_period, product_type, product_id, product_name QUALIFY place <= 10
"""

PRICE_HISTORY = f"""
SELECT product_name, product_description, product_price, (row_number() OVER in_turn)::INT AS price_no,
       min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date, count(*) AS count_order,
       (product_price - lag(product_price) OVER in_turn)::DECIMAL(16, 2) AS price_change
FROM ({PRODUCT_ORDERS}) WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
GROUP BY product_name, product_description, product_price
WINDOW in_turn AS (PARTITION BY product_name, product_description ORDER BY min(order_created_date), product_price)
QUALIFY count(*) OVER (PARTITION BY product_name, product_description) > 1
"""

REVENUE_CUBE = " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level, {month}::VARCHAR AS report_period, {category}::VARCHAR AS product_type,
           count(*) AS count_order, count(DISTINCT customer_id) AS count_customer,
           {MONEY} AS customer_money, {PLATFORM_MONEY} AS platform_money
    FROM ({ORDERS}) GROUP BY 2, 3
    """
    for level, month, category in [
        ("month_type", "report_period", "product_type"),
        ("month", "report_period", "NULL"),
        ("type", "NULL", "product_type"),
        ("all", "NULL", "NULL"),
    ]
)

DAILY_BACKLOG = f"""
WITH orders AS ({PRODUCT_ORDERS}),
calendar AS (
    SELECT unnest(generate_series(min(order_created_date), max(order_created_date), INTERVAL 1 DAY))::DATE
           AS backlog_date
    FROM orders
)
SELECT backlog_date, product_type, count(*) AS open_orders, {MONEY} AS open_money
FROM calendar JOIN orders ON order_created_date <= backlog_date
WHERE coalesce(order_completion_date > backlog_date, order_status IN ('created', 'in progress', 'delivery'))
GROUP BY ALL
"""


def _percentile(percent: int) -> str:
    index = f"(completed_orders - 1) * {percent} // 100 + 1"
    remainder = f"(completed_orders - 1) * {percent} % 100"
    return f"sorted[{index}] + coalesce(sorted[{index} + 1] - sorted[{index}], 0) * ({remainder}) / 100"


COMPLETION_PERCENTILES = f"""
SELECT report_period, product_type, completed_orders,
       {_percentile(50)} AS median_days, {_percentile(90)} AS p90_days, {_percentile(99)} AS p99_days
FROM (
    SELECT report_period, product_type, count(*) AS completed_orders, list(days ORDER BY days) AS sorted
    FROM ({PRODUCT_ORDERS}) WHERE days IS NOT NULL GROUP BY ALL
)
"""

PRODUCT_PAIRS = """
WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT product_id, customer_id FROM f_order)
), pairs AS (
    SELECT a.product_id, b.product_id AS other_id, a.buyers, b.buyers AS other_buyers, count(*) AS common_buyers
    FROM purchases a JOIN purchases b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT *, common_buyers / buyers AS confidence, common_buyers / other_buyers AS other_confidence,
       common_buyers * (SELECT count(DISTINCT customer_id) FROM f_order) / buyers / other_buyers AS lift
FROM pairs
"""
