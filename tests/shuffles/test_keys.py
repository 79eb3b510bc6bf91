"""Shuffle tests for surrogate key lookups."""

from kilnhouse.entities import DIMENSIONS
from kilnhouse.plans.keys import staged_facts
from kilnhouse.plans.star import Star
from kilnhouse.sources.parquet import read_table


def test_key_resolution_does_not_shuffle_natural_keys(spark, small_dir, shuffles):
    exchanges = shuffles(
        staged_facts,
        read_table(spark, small_dir, "src1_wide"),
        Star.read(spark, small_dir, DIMENSIONS),
    )
    assert exchanges and set().union(*exchanges).isdisjoint(
        name for dimension in DIMENSIONS for name in dimension.key
    )
