"""Test helpers for writing small tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kilnhouse import schemas


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the table's declared schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.INPUT_TABLES[table_name])
    )


def write_tables(data_dir, files=(), **tables):
    """Write all twelve input tables to a directory, leaving unspecified tables empty.

    `files` maps table names to Arrow tables that are written as separate part files.
    """
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in schemas.INPUT_TABLES:
        if name in files:
            Path(data_dir, f"{name}.parquet").mkdir()
            for part_index, part in enumerate(files[name]):
                pq.write_table(part, f"{data_dir}/{name}.parquet/{part_index}.parquet")
        else:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                f"{data_dir}/{name}.parquet",
            )
    return str(data_dir)


def append_to_feed(feed_dir, table_name, rows, transform=lambda table: table):
    """Append rows to a table's feed as a new Parquet file, applying `transform` to the Arrow table first."""
    table_dir = Path(feed_dir, table_name)
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        transform(make_arrow_table(table_name, rows)),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def run_sql(data_dir, query):
    """Run a query in DuckDB against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def values(df, *columns):
    """Collect the given DataFrame columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def assert_matches_sql(df, data_dir, query, free=()):
    """Assert that a DataFrame has the same columns, types and rows as the query result.

    The ID columns in `free` must be present and non-null, but their values are not compared.
    """
    actual, expected = df.toArrow(), run_sql(data_dir, query)
    expected = expected.select(
        [name for name in expected.column_names if name not in free]
    )
    assert sorted(actual.column_names) == sorted([*expected.column_names, *free])
    assert [actual[name].null_count for name in free] == [0] * len(free)
    projected = actual.select(expected.column_names)
    assert projected.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        Counter(zip(*table.to_pydict().values(), strict=True))
        for table in (projected, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])
    return actual


def assert_unique(table, *columns):
    assert table.group_by(list(columns)).aggregate([]).num_rows == table.num_rows


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
