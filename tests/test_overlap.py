"""Tests for the set overlap join against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pytest

from kilnhouse.operators.overlap import find_overlapping_sets
from tests.support import values


@pytest.mark.parametrize("at_least", [1, 2, 5])
def test_pairs_and_counts_match_brute_force(spark, at_least):
    rng = random.Random(at_least)
    sets = {
        set_id: {member for member in range(25) if rng.random() < 2 / (2 + member)}
        for set_id in range(-5, 60)
    }
    rows = ", ".join(
        f"({set_id}, {member})"
        for set_id, members in sets.items()
        for member in members
    )
    overlaps = (
        (left_id, right_id, len(sets[left_id] & sets[right_id]))
        for left_id, right_id in combinations(sets, 2)
    )
    expected = Counter(pair for pair in overlaps if pair[2] >= at_least)
    assert (
        expected
        and values(find_overlapping_sets(spark.sql(f"VALUES {rows}"), at_least))
        == expected
    )


def test_member_of_every_set_is_counted_without_generating_all_pairs(spark):
    hot_member_df = spark.range(100_000).selectExpr("id", "0 AS member")
    rare_members_df = spark.range(2).selectExpr(
        "id", "explode(sequence(1, 4)) AS member"
    )
    assert values(find_overlapping_sets(hot_member_df.union(rare_members_df), 5)) == {
        (0, 1, 5): 1
    }
