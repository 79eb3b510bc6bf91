"""Shuffle tests for streaming deduplication."""

from pyspark.sql import functions as F

from kilnhouse.streaming.batch_table import DeduplicatedTable
from tests.support import values


def test_deduplication_does_not_shuffle_payload_columns(spark, tmp_path, shuffles):
    first_df, second_df = (
        spark.range(300).selectExpr(f"string(nullif(id % {cardinality}, 0)) AS note")
        for cardinality in (70, 100)
    )
    table = DeduplicatedTable(spark, str(tmp_path), first_df.schema, F.lit("all"))
    table.append_unseen(first_df, 0)
    exchanges = shuffles(table.append_unseen, second_df, 1)
    assert exchanges and not any("note" in columns for columns in exchanges)
    assert values(table.read()) == values(second_df.distinct())
