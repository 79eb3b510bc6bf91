"""Tests that sketch estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from kilnhouse.analytics import sketches
from kilnhouse.analytics.sql import PRODUCT_ORDERS
from tests.support import run_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def close_to(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_active_customers(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT report_period, product_type, count(*), count(DISTINCT customer_id), count(DISTINCT craftsman_id)
            FROM ({PRODUCT_ORDERS}) GROUP BY ALL""",
    )
    assert {
        row[:2]: row[2:]
        for row in sketches.approx_active_customers(spark, data_dir).collect()
    } == {
        (month, product_type): (orders, close_to(customers), close_to(craftsmen))
        for month, product_type, orders, customers, craftsmen in zip(
            *exact.to_pydict().values(), strict=True
        )
    }


def test_trailing_customers(spark, data_dir):
    customers_by_month = defaultdict(list)
    for row in run_sql(
        data_dir, "SELECT customer_id, order_created_date AS day FROM f_order"
    ).to_pylist():
        customers_by_month[row["day"].year * 12 + row["day"].month - 1].append(
            row["customer_id"]
        )

    def expect_distinct_count(end_month, window_months):
        return close_to(
            len(
                set().union(
                    *(
                        ids
                        for month, ids in customers_by_month.items()
                        if 0 <= end_month - month < window_months
                    )
                )
            )
        )

    assert {
        row[0]: row[1:]
        for row in sketches.approx_trailing_customers(spark, data_dir).collect()
    } == {
        f"{month // 12}-{month % 12 + 1:02d}": (
            len(ids),
            *(
                expect_distinct_count(month, window_months)
                for window_months in (1, 12, month)
            ),
        )
        for month, ids in customers_by_month.items()
    }


def test_order_quantiles(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT product_type, measure, list(value ORDER BY value)
            FROM (UNPIVOT (SELECT product_type, product_price::DOUBLE AS price, days::DOUBLE AS days
                           FROM ({PRODUCT_ORDERS}))
                  ON price, days INTO NAME measure VALUE value)
            GROUP BY ALL""",
    )
    groups = {
        (product_type, measure): sorted_values
        for product_type, measure, sorted_values in zip(
            *exact.to_pydict().values(), strict=True
        )
    }
    estimates = sketches.approx_order_quantiles(spark, data_dir).collect()
    expected_keys = Counter(
        (*group, pct) for group in groups for pct in (25, 50, 75, 90, 99)
    )
    assert Counter(row[:3] for row in estimates) == expected_keys
    for product_type, measure, pct, count, estimate in estimates:
        sorted_values = groups[product_type, measure]
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = count / 100 + 1
        assert count == len(sorted_values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_hot_keys(spark, data_dir):
    facts = run_sql(data_dir, "FROM f_order")
    entities = ("customer", "craftsman", "product")
    exact = Counter(
        (entity, key)
        for entity in entities
        for key in facts[f"{entity}_id"].to_pylist()
    )
    hot_keys = sketches.approx_hot_keys(spark, data_dir).collect()
    assert {key for key, count in exact.items() if count >= facts.num_rows / 100} <= {
        row[:2] for row in hot_keys
    }
    for entity, key, estimate, total in hot_keys:
        assert total == facts.num_rows
        assert exact[entity, key] >= total / 200
        assert estimate == pytest.approx(exact[entity, key], abs=max(1, total / 1000))


def test_source_overlap(spark, data_dir):
    tables = {
        "ext": "ext_customers",
        "src1": "src1_wide",
        "src2": "src2_orders_customers",
        "src3": "src3_customers",
    }
    customers = {}
    for source, table in tables.items():
        keys = run_sql(
            data_dir, f"SELECT customer_name, customer_email FROM {table}"
        ).drop_null()
        customers[source] = set(zip(*keys.to_pydict().values(), strict=True))
    expected = {}
    for (left_source, left_keys), (right_source, right_keys) in combinations(
        customers.items(), 2
    ):
        sizes = (
            len(left_keys),
            len(right_keys),
            len(left_keys | right_keys),
            len(left_keys & right_keys),
        )
        expected[left_source, right_source] = pytest.approx(
            sizes, abs=max(2, len(left_keys | right_keys) / 20)
        )
    assert {
        row[:2]: row[2:]
        for row in sketches.approx_source_overlap(spark, data_dir).collect()
    } == expected
