"""Run summaries with row counts for each output table."""

from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kilnhouse import schemas
from kilnhouse.sources.parquet import create_literal_df

RUN_SUMMARY_SCHEMA = schemas.build_schema(
    sink=schemas.TEXT,
    **dict.fromkeys(
        ("rows_before", "inserted", "updated", "removed", "rejected", "rows_after"),
        schemas.BIGINT,
    ),
    watermark=schemas.DATE,
    logged_date=schemas.DATE,
)


@dataclass(frozen=True)
class SinkCounts:
    """Row counts for one sink in a run.

    `updated` counts retained rows that were recomputed or given a new load timestamp.
    `rejected` counts quarantined rows.
    """

    sink: str
    rows_before: int
    inserted: int = 0
    updated: int = 0
    removed: int = 0
    rejected: int = 0

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.inserted - self.removed


@dataclass(frozen=True)
class IncrementResult:
    """Result of an incremental run: the detected changes, per-sink row counts and logged date."""

    run_date: date
    watermark: date
    delta_orders: int
    known_customers: int
    new_customers: int
    logged_date: date
    sinks: tuple[SinkCounts, ...]

    def by_sink(self, spark: SparkSession) -> DataFrame:
        rows = [
            (*astuple(sink), sink.rows_after, self.watermark, self.logged_date)
            for sink in self.sinks
        ]
        return create_literal_df(spark, RUN_SUMMARY_SCHEMA, rows)
