"""Entity resolution for customer rows that refer to the same person under different natural keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.entities import CUSTOMER, ORDER
from kilnhouse.functions.people import normalize_text, nullify_placeholder_birthday
from kilnhouse.operators.components import find_connected_components
from kilnhouse.operators.edit_distance import near_pairs
from kilnhouse.operators.relations import join_in_blocks, lookup
from kilnhouse.plans.star import Star
from kilnhouse.sources.parquet import read_table


def find_fuzzy_matches(customers: DataFrame) -> DataFrame:
    """Find pairs of customer rows with the same birthday and normalized names within an edit distance of two.

    Each distinct name and birthday is compared once, and matches are expanded to id pairs only at the end.
    """
    normalized = _normalize_for_matching(customers).dropna(subset=["birthday", "name"])
    name_counts = normalized.groupBy("birthday", "name").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "birthday", "name", "name AS other_text", "0 AS distance"
    )
    other_customers = normalized.selectExpr(
        "customer_id AS other_id",
        "customer_email AS other_email",
        "birthday",
        "name AS other_text",
    )
    name_matches = near_pairs(name_counts, "birthday", "name").unionByName(
        exact_matches
    )
    return (
        join_in_blocks(
            name_matches.join(normalized, ["birthday", "name"]),
            other_customers,
            ["birthday", "other_text"],
        )
        .filter("distance > 0 OR customer_id < other_id")
        .selectExpr(
            "least(customer_id, other_id) AS customer_id",
            "greatest(customer_id, other_id) AS other_id",
            "distance",
            "(customer_email = other_email) IS TRUE AS same_email",
        )
    )


def resolve_person_ids(customers: DataFrame) -> DataFrame:
    """Map each `customer_id` to a `person_id`, the smallest id in its connected component.

    Rows are connected by a shared match key: email, or name plus birthday. Each row links only to the
    smallest id with that key, so the number of edges is linear in the group size.
    """
    # Dates contain no spaces, so the space separator keeps distinct (birthday, name) pairs from colliding.
    match_key_expr = (
        "posexplode(array(email, concat(birthday, ' ', name))) AS (kind, mark)"
    )
    match_keys = (
        _normalize_for_matching(customers)
        .selectExpr("customer_id", match_key_expr)
        .dropna()
    )
    shared_keys = (
        match_keys.groupBy("kind", "mark")
        .agg(F.min("customer_id").alias("first_id"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    roots = find_connected_components(
        lookup(match_keys, shared_keys, ["kind", "mark"]).select(
            "customer_id", "first_id"
        )
    )
    linked = customers.select("customer_id").join(
        roots.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    )
    return linked.select(
        "customer_id", F.coalesce("root", "customer_id").alias("person_id")
    )


def customer_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customer rows that likely refer to the same person, allowing for typos in the name."""
    return find_fuzzy_matches(read_table(spark, data_dir, CUSTOMER.table))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each `customer_id` with its `person_id` and that person's customer row and order counts."""
    star = Star.read(spark, data_dir, (ORDER, CUSTOMER))
    person_ids = resolve_person_ids(star[CUSTOMER])
    totals = (
        person_ids.join(
            star.facts.groupBy("customer_id").count(), "customer_id", "left"
        )
        .groupBy("person_id")
        .agg(
            F.count("*").alias("person_rows"),
            F.zeroifnull(F.sum("count")).alias("person_orders"),
        )
    )
    return lookup(person_ids, totals, ["person_id"]).select(
        "customer_id", "person_id", "person_rows", "person_orders"
    )


def _normalize_for_matching(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        "customer_email",
        normalize_text("customer_email").alias("email"),
        normalize_text("customer_name").alias("name"),
        nullify_placeholder_birthday("customer_birthday").alias("birthday"),
    )
