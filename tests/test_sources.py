"""Tests for reading source extracts from Parquet and JSON Lines files."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kilnhouse.plans import jobs
from kilnhouse.sources.extracts import (
    THREE_TABLE_SOURCE,
    read_extracts,
    get_staged_orders,
)
from kilnhouse.sources.json_lines import (
    export_extracts,
    ingest,
    get_corrupt_records_table,
)
from kilnhouse.sources.parquet import SchemaMismatchError, read_table
from kilnhouse.sources.queries import stage_sources
from tests.builders import (
    FIRST_RUN_TIME,
    SCHEMA_CORRUPTIONS,
    make_person,
    make_source_order,
)
from tests.support import make_arrow_table, values, write_tables


def test_missing_column_raises_schema_mismatch(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        make_arrow_table("src1_wide", [make_source_order()]).drop_columns(
            "customer_address"
        ),
        f"{data_dir}/src1_wide.parquet",
    )
    with pytest.raises(
        SchemaMismatchError, match="customer_address should be string but is missing"
    ):
        stage_sources(spark, data_dir)


def test_wrong_column_type_raises_schema_mismatch(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    table_without_price = make_arrow_table(
        "src3_orders", [make_source_order()]
    ).drop_columns("product_price")
    invalid_table = table_without_price.append_column("product_price", pa.array([1.5]))
    pq.write_table(invalid_table, f"{data_dir}/src3_orders.parquet")
    with pytest.raises(SchemaMismatchError, match="product_price .* but is double"):
        stage_sources(spark, data_dir)


@pytest.mark.parametrize("spoil", SCHEMA_CORRUPTIONS)
def test_schema_mismatch_in_one_file_fails_load_before_publishing(
    spark, tmp_path, spoil
):
    valid_table = make_arrow_table("src1_wide", [make_source_order()])
    data_dir = write_tables(
        tmp_path, files={"src1_wide": [valid_table, spoil(valid_table), valid_table]}
    )
    with pytest.raises(SchemaMismatchError):
        jobs.load_warehouse(spark, data_dir, f"{tmp_path}/out", FIRST_RUN_TIME)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "column", ["product_id", "product_type", "product_price", "load_dttm"]
)
def test_reports_missing_column_of_any_type_but_accepts_all_null_columns(
    spark, tmp_path, column
):
    null_table = make_arrow_table("d_product", [{}])
    valid_dir = write_tables(
        tmp_path / "whole", files={"d_product": [null_table, null_table]}
    )
    assert read_table(spark, valid_dir, "d_product").count() == 2
    with pytest.raises(SchemaMismatchError, match=f"missing {column}$"):
        read_table(
            spark,
            write_tables(
                tmp_path,
                files={"d_product": [null_table, null_table.drop_columns(column)]},
            ),
            "d_product",
        )


def test_duplicate_lookup_rows_do_not_fan_out_orders(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        src3_orders=[make_source_order()] * 10,
        src3_craftsmen=[make_person("craftsman", "Max")] * 10,
        src3_customers=[make_person("customer", "Ann")] * 10,
    )
    assert THREE_TABLE_SOURCE.join(read_extracts(spark, data_dir)).count() == 10


def test_json_round_trip_preserves_values_and_quarantines_only_corrupt_records(
    spark, awkward_dir, tmp_path
):
    extracts = read_extracts(spark, awkward_dir)
    export_extracts(spark, extracts, f"{tmp_path}/files")
    # Synthetic records, each malformed in a different way.
    corrupt_lines = [
        "broken",
        '{"customer_id": 1, "customer_name": "cut off',
        '{"customer_id": "one"}',
        '{"customer_id": 1, "customer_birthday": "someday"}',
        '{"customer_name": "No Id"}',
    ]
    Path(f"{tmp_path}/files/ext_customers/damaged.json").write_text(
        "\n".join(corrupt_lines) + "\n\n"
    )

    staged = ingest(spark, f"{tmp_path}/files", f"{tmp_path}/out")

    assert values(staged) == values(get_staged_orders(extracts))
    corrupt_records = (
        get_corrupt_records_table(spark, f"{tmp_path}/out").read().collect()
    )
    assert sorted(row.raw_text for row in corrupt_records) == sorted(corrupt_lines)
    assert {(row.table_name, Path(row.file_path).name) for row in corrupt_records} == {
        ("ext_customers", "damaged.json")
    }
