"""Source extracts delivered as text files, with one JSON Lines directory per table.

JSON Lines distinguishes nulls from empty strings and escapes line breaks, so values round-trip
losslessly and large files remain splittable.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.functions.nulls import all_not_null
from kilnhouse.operators.relations import union_all
from kilnhouse.session import cached, run_concurrently
from kilnhouse.sources.extracts import Extracts, get_staged_orders
from kilnhouse.sources.table import Table, save

CORRUPT_RECORDS_SCHEMA = schemas.build_schema(
    table_name=schemas.TEXT, file_path=schemas.TEXT, raw_text=schemas.TEXT
)


def export_extracts(spark: SparkSession, extracts: Extracts, files_dir: str) -> None:
    """Write each table as UTF-8 JSON Lines to a new directory named after the table."""
    run_concurrently(
        spark,
        *(
            partial(df.write.json, f"{files_dir}/{name}")
            for name, df in extracts.items()
        ),
    )


def get_corrupt_records_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of corrupt records from the latest ingest, with their source table, file and raw text."""
    return Table(spark, f"{output_dir}/unreadable_records", CORRUPT_RECORDS_SCHEMA)


@contextmanager
def open_extracts(
    spark: SparkSession, files_dir: str, output_dir: str
) -> Iterator[Extracts]:
    """Parse every source table once, quarantine corrupt records and yield the valid rows."""
    with ExitStack() as stack:
        parsed_dfs = {
            name: stack.enter_context(cached(_parse_json_lines(spark, files_dir, name)))
            for name in schemas.SOURCE_TABLES
        }
        records_df = union_all(
            df.select(F.lit(name).alias("table_name"), "file_path", "raw_text")
            for name, df in parsed_dfs.items()
        )
        get_corrupt_records_table(spark, output_dir).write(
            records_df.filter(F.isnotnull("raw_text"))
        )
        yield {
            name: df.filter(F.isnull("raw_text")).drop("file_path", "raw_text")
            for name, df in parsed_dfs.items()
        }


def ingest(spark: SparkSession, files_dir: str, output_dir: str) -> DataFrame:
    """Stage orders from the JSON Lines extracts, then save and return the result."""
    with open_extracts(spark, files_dir, output_dir) as extracts:
        return save(get_staged_orders(extracts), f"{output_dir}/staged_orders")


def _parse_json_lines(
    spark: SparkSession, files_dir: str, table_name: str
) -> DataFrame:
    """Parse a table's declared columns, setting `raw_text` for lines that are malformed or lack a required value."""
    schema = schemas.SOURCE_TABLES[table_name]
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed"}
    record = F.from_json(
        "value", schemas.build_schema(schema, malformed=schemas.TEXT), options
    )
    required_columns = [
        f"record.{name}" for name in schemas.REQUIRED_COLUMNS if name in schema.names
    ]
    is_valid = F.isnull("record.malformed") & all_not_null(required_columns)
    return (
        spark.read.text(f"{files_dir}/{table_name}")
        .filter(F.trim("value") != "")
        .select("value", "_metadata.file_path", record.alias("record"))
        .select(
            "record.*", "file_path", F.when(~is_valid, F.col("value")).alias("raw_text")
        )
        .drop("malformed")
    )
