"""Tests for perfect hashing, and for exact deduplication against a group-by-text reference."""

import hashlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from kilnhouse.llm.exact_dedup import (
    FalseDuplicateError,
    History,
    build_digest_index,
    deduplicate_documents,
    find_duplicates,
)
from kilnhouse.llm.perfect_hash import PerfectHash
from kilnhouse.llm.queries import exact_duplicates
from kilnhouse.llm.sql import EXACT_DUPLICATES
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower, collect_row_counts, corpus


def expected_decisions(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256(ascii_lower(text).encode()).hexdigest()].append(
            doc_id
        )
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_assigns_unique_slots(size):
    # Keys that differ only in the last 64-bit word are the hardest to distinguish.
    keys = np.zeros((size, 4), np.uint64)
    keys[:, 3] = np.arange(size)
    perfect_hash = PerfectHash.over(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert size < 100 or sum(perfect_hash.level_sizes) < 3.5 * size


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.over(np.ones((2, 4), np.uint64))


def test_decisions_match_reference_with_skewed_data_and_many_shards(spark):
    rows = EDGE_CASE_ROWS + [
        (doc_id, f"Text {doc_id % 3 and doc_id}") for doc_id in range(-200, -20)
    ]
    decisions_df = find_duplicates(corpus(spark, rows), digests_per_shard=10)
    assert collect_row_counts(decisions_df, *decisions_df.columns[:5]) == Counter(
        expected_decisions(rows)
    )


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
        )
        assert collect_row_counts(exact_duplicates(spark, small_dir), "*") == Counter(
            connection.sql(EXACT_DUPLICATES).fetchall()
        )


def test_deduplicates_against_stored_history_and_within_batch(spark, tmp_path):
    history_df = corpus(
        spark,
        [
            (1, "Seen"),
            (2, "seen"),
            *((doc_id, f"old {doc_id}") for doc_id in range(3, 100)),
        ],
    )
    build_digest_index(history_df).write.parquet(f"{tmp_path}/index")
    new_rows = [(doc_id, f"new {doc_id}") for doc_id in range(200, 400)]
    batch_df = corpus(spark, [(101, "SEEN"), (102, "fresh"), (103, "Fresh"), *new_rows])
    deduplicated_df = deduplicate_documents(
        batch_df, History(spark.read.parquet(f"{tmp_path}/index"), history_df)
    )
    assert deduplicated_df.columns == batch_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [(103, "Fresh"), *new_rows]
    )


def test_raises_when_canonical_document_changed_after_indexing(spark):
    history_df = corpus(spark, [(1, "seen")])
    history = History(
        build_digest_index(history_df),
        history_df.withColumn("text", F.lit("edited since")),
    )
    with pytest.raises(FalseDuplicateError):
        find_duplicates(corpus(spark, [(2, "seen")]), history)
