"""Test key digests and filtering with late materialization."""

from itertools import product

import pytest

from kilnhouse.operators import narrowing
from kilnhouse.operators.narrowing import filter_with_late_materialization, digest
from kilnhouse.session import materialize
from tests.support import values


def test_digest_distinguishes_nulls_and_ambiguous_concatenations(spark):
    keys = list(product([None, "", "-", "a", "A", "a ", "aa", "1:a", "0:"], repeat=2))
    df = spark.createDataFrame(keys * 2, "one string, two string")
    assert df.select(digest(df.columns)).distinct().count() == len(keys)


@pytest.mark.parametrize("short_list", [0, narrowing.SHORT_LIST])
def test_late_materialization_matches_plain_filter(
    spark, tmp_path, monkeypatch, short_list
):
    monkeypatch.setattr(narrowing, "SHORT_LIST", short_list)
    stored_df = materialize(
        spark.range(1000, numPartitions=3).selectExpr("id % 400 AS number"),
        str(tmp_path),
    )
    filtered_df = filter_with_late_materialization(
        stored_df, lambda df: df.filter("number % 3 = 0"), str(tmp_path)
    )
    assert values(filtered_df) == values(stored_df.filter("number % 3 = 0"))
