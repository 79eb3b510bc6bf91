"""Shuffle tests for the edit-distance join."""

from itertools import product

import pytest

from kilnhouse.operators.edit_distance import near_pairs
from tests.support import values


@pytest.fixture
def texts(spark):
    words = [
        "".join(letters) for size in range(6) for letters in product("ab", repeat=size)
    ]
    rows = [(block, word) for block in (1, 5) for word in words[::block]]
    return spark.createDataFrame(rows, "block int, text string")


def test_small_blocks_do_not_shuffle_signatures(texts, shuffles):
    exchanges = shuffles(near_pairs, texts, "block", "text")
    assert exchanges and not any("signature" in columns for columns in exchanges)


def test_finds_all_pairs_with_skewed_block_sizes(texts):
    pairs_df = texts.join(texts.withColumnRenamed("text", "other_text"), "block")
    pairs_df = pairs_df.selectExpr(
        "*", "levenshtein(text, other_text) AS distance"
    ).filter("text < other_text")
    actual_df = near_pairs(texts, "block", "text", crowd_size=20)
    actual_df = actual_df.selectExpr(
        "block", "least(text, other_text)", "greatest(text, other_text)", "distance"
    )
    assert values(actual_df) == values(pairs_df.filter("distance <= 2"))
