"""Shuffle tests for micro-batch writes."""

from pyspark.sql import functions as F

from kilnhouse.streaming.batch_table import BatchTable


def test_batch_append_does_not_shuffle(spark, tmp_path, shuffles):
    df = spark.range(9)
    table = BatchTable(spark, str(tmp_path), df.schema, F.expr("string(id % 2)"))
    assert shuffles(table.append, df, 0) == []
    assert table.read().count() == 9
