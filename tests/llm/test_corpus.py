"""Tests for filtering a corpus by row key, with and without a broadcast join."""

from collections import Counter

import pytest

from kilnhouse.llm.corpus import BROADCAST_KEYS, row_key, filter_by_row_keys
from tests.llm.corpora import collect_row_counts, corpus


@pytest.mark.parametrize("bound", [BROADCAST_KEYS, 0])
def test_keeps_one_row_per_selected_key_with_and_without_broadcast(
    spark, monkeypatch, bound
):
    monkeypatch.setattr("kilnhouse.llm.corpus.BROADCAST_KEYS", bound)
    expected_rows = [
        (1, "alone"),
        (2, "twice"),
        (None, "nameless"),
        (3, None),
        (4, "shares its id"),
    ]
    dropped_rows = [
        (2, "twice"),
        (None, "nameless"),
        (None, "unwanted"),
        (4, "unwanted"),
        (5, "both"),
        (5, "both"),
    ]
    documents_df = corpus(spark, expected_rows + dropped_rows)
    key_col = row_key().alias("key")
    filtered_df = filter_by_row_keys(
        documents_df,
        documents_df.select(key_col),
        corpus(spark, expected_rows).select(key_col),
    )
    assert filtered_df.columns == documents_df.columns
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(expected_rows)
