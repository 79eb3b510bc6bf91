"""Tests for the nightly run summary: row counts and audits of the stored tables."""

from datetime import date

from kilnhouse.plans.report_queries import nightly_run_summary
from tests.builders import make_fact, make_person, make_product, make_source_order
from tests.support import values, write_tables


def test_summary_reports_row_counts_per_run_and_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        d_customer=[
            make_person("customer", "Ann", 1),
            make_person("customer", "Bob", 2),
        ],
        d_craftsman=[
            make_person("craftsman", "Max", 1),
            make_person("craftsman", "Mia", 2),
        ],
        d_product=[
            make_product("jewelry", "100.00", 1),
            make_product("glass", "5.00", 2),
        ],
        f_order=[make_fact(1), make_fact(2, 2, 2, 2)],
        src1_wide=[
            make_source_order("Ann", order_status="done"),
            make_source_order("Cy"),
            *[make_source_order("Di", customer_email=None)] * 2,
        ],
        ext_products_orders=[make_source_order(craftsman="Mia", price="999999999.99")],
        ext_customers=[make_person("customer", "Bob")],
    )
    first_run_dates = (date(2022, 1, 1), date(2025, 1, 1))
    second_run_dates = (date(2025, 1, 1), date(2025, 1, 2))
    assert set(values(nightly_run_summary(spark, data_dir))) == {
        (1, "d_craftsman", 2, 0, 1, 0, 0, 2, *first_run_dates),
        (1, "d_product", 2, 0, 1, 0, 0, 2, *first_run_dates),
        (1, "d_customer", 2, 1, 1, 0, 1, 3, *first_run_dates),
        (1, "f_order", 2, 1, 1, 0, 1, 3, *first_run_dates),
        # Bob is also recomputed because the existing rows were loaded after 00:00 on the watermark date.
        (1, "mart", 2, 1, 2, 0, 0, 3, *first_run_dates),
        (1, "log", 1, 1, 0, 0, 0, 2, *first_run_dates),
        (2, "d_craftsman", 2, 0, 1, 0, 0, 2, *second_run_dates),
        (2, "d_product", 2, 1, 0, 0, 0, 3, *second_run_dates),
        (2, "d_customer", 3, 0, 1, 0, 0, 3, *second_run_dates),
        (2, "f_order", 3, 1, 0, 0, 0, 4, *second_run_dates),
        (2, "mart", 3, 0, 2, 1, 1, 2, *second_run_dates),
        (2, "log", 2, 1, 0, 0, 0, 3, *second_run_dates),
    }
