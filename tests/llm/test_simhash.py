"""Tests for SimHash fingerprints and connected components against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from kilnhouse.llm.queries import near_duplicates
from kilnhouse.llm.simhash import build_fingerprint_edges, drop_near_duplicates
from kilnhouse.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect_row_counts,
    corpus,
    generate_text,
    read_sample_rows,
    split_words,
    write_corpus,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_components(fingerprints, max_distance):
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def test_components_match_brute_force(spark, small_dir, tmp_path):
    # Edits are cumulative, so the ends of the chain are only connected transitively.
    chain_rows = [
        (1000 + num_edits, generate_text(8, 1500) + " more" * num_edits)
        for num_edits in range(12)
    ]
    rows = EDGE_CASE_ROWS + chain_rows + read_sample_rows(small_dir)[60:]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = expected_components({value for _, value in fingerprints}, 2)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    i
                    for i, v in fingerprints
                    if v in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    assert max(map(len, components.values())) > 2
    assert collect_row_counts(
        near_duplicates(spark, write_corpus(tmp_path, rows)), "*"
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("max_distance", "crowd_size"),
    [(0, 3), (1, 1), (2, 0), (2, 5), (2, 1000), (3, 20), (4, 60)],
)
def test_edges_form_expected_components_with_skewed_buckets(
    spark, max_distance, crowd_size
):
    rng = random.Random(max_distance)
    centres = [0, 0, 0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(700)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in noise_masks}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(1)
    edges = (
        build_fingerprint_edges(fingerprints_df, max_distance, crowd_size)
        .distinct()
        .collect()
    )
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert find_connected_components(fingerprints, edges) == expected_components(
        fingerprints, max_distance
    )


def test_fingerprint_variants_are_shuffled_once(spark):
    edges_df = build_fingerprint_edges(materialize(spark.range(20).toDF("fingerprint")))
    assert edges_df.collect()
    plan = edges_df._jdf.queryExecution().executedPlan().toString()
    assert any(
        "ReusedExchange" in line and "wildcard" in line for line in plan.splitlines()
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    documents_df = corpus(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(documents_df)
    components = expected_components(
        {reference_simhash(text) for _, text in EDGE_CASE_ROWS}, 2
    )
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(components[reference_simhash(row.text)] for row in rows) == Counter(
        set(components.values())
    )
    assert {(50, generate_text(3)), (None, generate_text(6)), (0, None)} <= {
        (row.doc_id, row.text) for row in rows
    }
