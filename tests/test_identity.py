"""Test customer entity resolution and craftsman PageRank against brute-force implementations."""

from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from kilnhouse.analytics.craftsmen import craftsman_influence
from kilnhouse.identity.persons import (
    customer_identity_clusters,
    customer_name_near_matches,
)
from tests import brute_force
from tests.support import run_sql, values


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_customer_identities(data_dir):
    """Return (ID, normalized name, birthday, normalized email, raw email) per customer, ordered by ID.

    The placeholder birthday 1900-01-01 is returned as None.
    """

    def normalize(text):
        return (text or "").strip(" ").lower()

    columns = "customer_id, customer_name, customer_birthday, customer_email"
    customers = run_sql(
        data_dir, f"SELECT {columns} FROM d_customer ORDER BY customer_id"
    )
    return [
        (
            customer_id,
            normalize(name),
            None if birthday == date(1900, 1, 1) else birthday,
            normalize(email),
            email,
        )
        for customer_id, name, birthday, email in zip(
            *customers.to_pydict().values(), strict=True
        )
    ]


def test_near_matches_are_all_pairs_with_same_birthday_and_similar_names(
    spark, data_dir
):
    pairs = combinations(read_customer_identities(data_dir), 2)
    expected = Counter(
        (a, b, distance, email is not None and email == other_email)
        for (a, name, birthday, _, email), (
            b,
            other_name,
            other_birthday,
            _,
            other_email,
        ) in pairs
        if birthday and birthday == other_birthday and name and other_name
        if (distance := brute_force.edit_distance(name, other_name)) <= 2
    )
    assert expected
    assert values(customer_name_near_matches(spark, data_dir)) == expected


def test_identity_clusters_match_connected_components(spark, data_dir):
    rows = read_customer_identities(data_dir)
    edges = [
        (a, b)
        for (a, name, birthday, email, _), (
            b,
            other_name,
            other_birthday,
            other_email,
            _,
        ) in combinations(rows, 2)
        if (email and email == other_email)
        or (name and birthday and (name, birthday) == (other_name, other_birthday))
    ]
    root_by_id = brute_force.find_component_roots([row[0] for row in rows], edges)
    cluster_sizes = Counter(root_by_id.values())
    order_counts = Counter(
        map(
            root_by_id.get, run_sql(data_dir, "FROM f_order")["customer_id"].to_pylist()
        )
    )
    expected = Counter(
        (customer_id, root, cluster_sizes[root], order_counts[root])
        for customer_id, root in root_by_id.items()
    )
    assert values(customer_identity_clusters(spark, data_dir)) == expected


def test_craftsman_influence_matches_pagerank_on_order_graph(spark, awkward_dir):
    edges = [
        (row["craftsman_id"], row["customer_id"])
        for row in run_sql(awkward_dir, "FROM f_order").to_pylist()
    ]
    scores = brute_force.page_rank(
        [(craftsman, ("buyer", buyer)) for craftsman, buyer in edges], 20
    )
    order_counts = Counter(craftsman for craftsman, _ in edges)
    buyer_counts = Counter(craftsman for craftsman, _ in set(edges))
    actual = {
        craftsman: metrics
        for craftsman, *metrics in craftsman_influence(spark, awkward_dir).collect()
    }
    assert actual == {
        craftsman: [
            pytest.approx(scores[craftsman], rel=1e-12),
            buyer_counts[craftsman],
            order_counts[craftsman],
        ]
        for craftsman in order_counts
    }
