"""Tests for table versioning, partition overwrites and failed writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.sources.parquet import SchemaMismatchError
from kilnhouse.sources.table import Table, Version, save
from tests.support import values

SCHEMA = schemas.build_schema(number=schemas.BIGINT, month=schemas.TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, "month")


def rows(spark, *records):
    return spark.createDataFrame(records, SCHEMA)


def test_new_table_is_empty_with_declared_schema(table):
    assert not table.exists()
    table.create()
    assert table.exists()
    assert table.read().schema == SCHEMA
    assert table.read().isEmpty()


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, table):
    table.write(rows(spark, (1, "2024-01")))
    snapshot_df = table.read()
    table.write(snapshot_df.withColumn("number", F.col("number") + 1))
    assert list(values(snapshot_df)) == [(1, "2024-01")]
    assert list(values(table.read())) == [(2, "2024-01")]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    table.write(rows(spark, (1, "2024-01"), (2, "2024-02"), (3, "2024-03")))
    january_files = set(table.read(["2024-01"]).inputFiles())
    table.write(rows(spark, (20, "2024-02")), ["2024-02", "2024-03"])
    assert set(values(table.read())) == {(1, "2024-01"), (20, "2024-02")}
    assert january_files < set(table.read().inputFiles())
    assert table.partitions() == ["2024-01", "2024-02"]


def test_write_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="2024-05"):
        table.write(rows(spark, (1, "2024-05")), ["2024-01"])
    assert not table.exists()


def test_failed_write_is_not_visible_to_readers(spark, table):
    table.write(rows(spark, (1, "2024-01")))
    failing_expr = "if(id = 7, raise_error('lost'), id) AS number"
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        failing_expr, "'2024-01' AS month"
    )
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df)
    assert list(values(table.read())) == [(1, "2024-01")]


def test_superseded_writes_are_listed_and_not_deleted(spark, table):
    table.write(rows(spark, (1, "2024-01")))
    first_write_id = table.version().write
    table.write(rows(spark, (2, "2024-01")))
    assert table.unused_writes() == [f"{table.path}/write={first_write_id}"]
    assert Path(table.unused_writes()[0]).exists()


def test_two_writers_cannot_publish_the_same_version(table):
    table.create()
    with pytest.raises(FileExistsError):
        table.publish(Version(1))


def test_reader_sees_versions_published_by_another_writer(spark, table):
    table.create()
    assert table.read().isEmpty()
    Table(spark, table.path, SCHEMA, table.partition_by).write(
        rows(spark, (1, "2024-01"))
    )
    assert table.read().count() == 1


def test_schema_is_enforced_on_write_and_read(spark, table):
    with pytest.raises(SchemaMismatchError, match="number"):
        table.write(spark.sql("SELECT '1' AS number, '2024-01' AS month"))
    table.create()
    with pytest.raises(SchemaMismatchError, match="price"):
        Table(spark, table.path, schemas.build_schema(price=schemas.MONEY)).read()


def test_save_overwrites_existing_output(spark, tmp_path):
    save(rows(spark, (1, "2024-01"), (2, "2024-02")), str(tmp_path), "month")
    assert list(values(save(rows(spark, (3, "2024-02")), str(tmp_path), "month"))) == [
        (3, "2024-02")
    ]
