"""Read Parquet inputs and validate them against their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kilnhouse import schemas
from kilnhouse.session import run_concurrently

# Sentinel values that never occur in real data. Spark's reader uses them instead of null for columns missing from a file.
MISSING_COLUMN_SENTINELS = {
    schemas.BIGINT: "-9123456789012345678L",
    schemas.TEXT: "'\U0010ffff no such column'",
    schemas.MONEY: "-9876543210987.65BD",
    schemas.DATE: "DATE '9876-05-04'",
    schemas.TIMESTAMP_NTZ: "TIMESTAMP_NTZ '9876-05-04 03:02:01'",
}


class InputOverlay(str):
    """An input directory path whose `tables` override the tables stored in that directory."""

    def __new__(cls, data_dir: str, tables: Mapping[str, DataFrame]):
        overlay = super().__new__(cls, data_dir)
        overlay.tables = tables
        return overlay


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def check_schema(actual: StructType, expected: StructType, location: str) -> None:
    """Raise unless every expected column is present with the expected type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{location}: {'; '.join(mismatches)}")


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a read schema that fills columns missing from a file with `MISSING_COLUMN_SENTINELS`."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                True,
                {"EXISTS_DEFAULT": MISSING_COLUMN_SENTINELS[field.dataType]},
            )
            for field in schema
        ]
    )


def has_missing_columns(fields: Iterable[StructField]) -> Column:
    """Return a predicate matching rows from files that are missing any of `fields`.

    The rows must be read using `with_sentinel_defaults`. Parquet statistics let Spark skip all other files.
    """
    return F.expr(
        " OR ".join(
            f"{field.name} = {MISSING_COLUMN_SENTINELS[field.dataType]}"
            for field in fields
        )
    )


def missing_columns_message(schema: StructType) -> Column:
    """Build an error message listing the missing columns for a row that matches `has_missing_columns`."""
    missing_names = (
        F.expr(
            f"if({field.name} = {MISSING_COLUMN_SENTINELS[field.dataType]}, '{field.name}', NULL)"
        )
        for field in schema
    )
    return F.concat(F.lit("a file is missing "), F.concat_ws(", ", *missing_names))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema.

    Spark fills columns missing from a file with nulls, which a merge would then write over valid
    values. To prevent this, the executors first check every file's footer: schema merging detects
    type mismatches, and a scan for sentinel values detects columns missing from only some files.
    """
    if isinstance(data_dir, InputOverlay) and name in data_dir.tables:
        return data_dir.tables[name]
    path = f"{data_dir}/{name}.parquet"
    schema = schemas.INPUT_TABLES[name]
    try:
        merged_df = spark.read.parquet(path, mergeSchema=True)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" in str(error):
            raise SchemaMismatchError(
                f"{path}: its files hold a column under different types"
            ) from error
        raise
    check_schema(merged_df.schema, schema, path)
    if len(merged_df._jdf.inputFiles()) > 1:
        incomplete_df = (
            spark.read.schema(with_sentinel_defaults(schema))
            .parquet(path)
            .filter(has_missing_columns(schema))
        )
        if message := incomplete_df.select(
            F.max(missing_columns_message(schema))
        ).first()[0]:
            raise SchemaMismatchError(f"{path}: {message}")
    return spark.read.schema(schema).parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables by name, validating their Parquet footers concurrently."""
    names = list(names)
    tables = run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )
    return dict(zip(names, tables, strict=True))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty, so joins against it are eliminated."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Embed a few rows, such as model weights, in the plan as literals to avoid starting a Python worker."""
    structs = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    if not structs:
        return create_empty_df(spark, schema)
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
