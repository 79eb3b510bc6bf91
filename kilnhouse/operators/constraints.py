"""Not-null and numeric range constraints, which Parquet tables do not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kilnhouse.functions.nulls import all_not_null


def filter_valid_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to `schema`, dropping rows with a null or a failed cast in any of the schema's columns."""
    cast_exprs = _build_cast_exprs(df, schema)
    return (
        df.filter(all_not_null(cast_exprs.values()))
        .selectExpr(*cast_exprs.values())
        .toDF(*cast_exprs)
    )


def find_violations(df: DataFrame, schema: StructType) -> DataFrame:
    """Return each invalid row once per violating `column_name`, with `problem` set to 'null' or 'overflow'."""
    cast_exprs = _build_cast_exprs(df, schema)
    problem_entries = ", ".join(
        f"'{name}', CASE WHEN {name} IS NULL THEN 'null' WHEN {expr} IS NULL THEN 'overflow' END"
        for name, expr in cast_exprs.items()
    )
    # Using this all-column predicate as a filter would make the optimizer infer exponentially many constraints.
    has_violation = " OR ".join(f"{expr} IS NULL" for expr in cast_exprs.values())
    violations_expr = f"explode(CASE WHEN {has_violation} THEN map({problem_entries}) END) AS (column_name, problem)"
    return df.selectExpr("*", violations_expr).filter("problem IS NOT NULL")


def _build_cast_exprs(df: DataFrame, schema: StructType) -> dict[str, str]:
    """Map each column to a SQL expression that casts it to its declared type, yielding null on failure."""
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    return {
        name: name if actual[name] == dtype else f"try_cast({name} AS {dtype})"
        for name, dtype in expected.items()
    }
