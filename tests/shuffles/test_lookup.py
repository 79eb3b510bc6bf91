"""Shuffle tests for lookup joins."""

from kilnhouse.operators.relations import lookup


def test_lookup_does_not_shuffle_extra_columns(spark, shuffles):
    df, lookup_df = (
        spark.range(20).selectExpr(f"id % {cardinality} AS key")
        for cardinality in (3, 20)
    )
    assert [len(columns) for columns in shuffles(lookup, df, lookup_df, ["key"])] == [
        1,
        1,
    ]
