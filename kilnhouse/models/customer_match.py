"""Probabilistic record linkage of customers across sources.

Implements the model from Fellegi and Sunter, "A Theory for Record Linkage" (1969): each field agrees
with probability m among matching pairs and probability u among non-matching pairs. Training is
unsupervised and uses expectation maximization (EM).

Neither training nor scoring generates record pairs. A *pattern* is a set of fields encoded as a
bitmask. Grouping records by a pattern's fields gives the number of pairs that agree on it, so one
count per pattern covers every cross-source pair in training. The same groups contain each record's
match candidates for that pattern, so the search for the best candidate is exact.

A record has up to 32 patterns, but is shuffled only once per field. A pattern's *anchor* is its
first field whose value is not a hot key. All records in a group share the same anchor, so partitioning
by its value co-locates the group. Only groups without an anchor need a shuffle of their own.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import CUSTOMER
from kilnhouse.functions.people import (
    normalize_text,
    normalize_and_strip_accents,
    nullify_placeholder_birthday,
)
from kilnhouse.operators.narrowing import broadcast_if_short
from kilnhouse.operators.relations import lookup, alias_columns
from kilnhouse.session import materialize, create_session_folder, get_shuffle_partitions
from kilnhouse.sources.extracts import SOURCES, read_members
from kilnhouse.sources.parquet import create_literal_df
from kilnhouse.sources.table import Table

# Given and family names are separate fields because a typo rarely affects both.
MATCH_FIELDS = ("given_name", "family_name", "email", "address", "birthday")
AGREEMENT_PATTERNS = range(1 << len(MATCH_FIELDS))
# A value shared by more records than this is a hot key, with too many rows for a single task.
HOT_KEY_THRESHOLD = 50_000

MATCH_PROBABILITY_SCHEMA = schemas.build_schema(
    pattern=schemas.INT, pairs=schemas.DOUBLE, probability=schemas.DOUBLE
)


def normalize_customer_records(customers: DataFrame) -> DataFrame:
    """Deduplicate source customer records, then normalize their match fields for comparison."""
    name_parts = F.split(normalize_and_strip_accents("customer_name"), r"\s+", 2)
    return customers.distinct().select(
        "source",
        "customer_id",
        F.get(name_parts, 0).alias("given_name"),
        F.get(name_parts, 1).alias("family_name"),
        normalize_text("customer_email").alias("email"),
        normalize_and_strip_accents("customer_address").alias("address"),
        nullify_placeholder_birthday("customer_birthday")
        .cast("string")
        .alias("birthday"),
    )


class MatchModel:
    """Fellegi-Sunter model, persisted as a table of match probabilities by agreement pattern."""

    def __init__(
        self, spark: SparkSession, path: str, crowd_size: int = HOT_KEY_THRESHOLD
    ):
        self.crowd_size = crowd_size
        self.table = Table(spark, path, MATCH_PROBABILITY_SCHEMA)

    def train(self, records: DataFrame) -> None:
        """Count cross-source pairs per agreement pattern, then fit and persist the match probabilities."""
        count_sql = {
            source.name: f"double(count_if(source = '{source.name}'))"
            for source in SOURCES
        }
        pair_count_sql = " + ".join(
            f"{count_sql[a]} * {count_sql[b]}"
            for a in count_sql
            for b in count_sql
            if a < b
        )
        anchored, unanchored = _partition_by_match_pattern(records, self.crowd_size)
        keys = ("pattern", F.xxhash64("shared"))
        pair_count = F.expr(pair_count_sql).alias("pairs")
        groups = (
            anchored.groupBy("home", *keys)
            .agg(pair_count)
            .drop("home")
            .union(unanchored.groupBy(*keys).agg(pair_count))
        )
        inclusive_counts = dict(groups.groupBy("pattern").sum("pairs").collect())
        counts = exact_pattern_counts(
            [inclusive_counts.get(pattern, 0.0) for pattern in AGREEMENT_PATTERNS]
        )
        rows = zip(
            AGREEMENT_PATTERNS,
            counts.tolist(),
            estimate_match_probabilities(counts).tolist(),
            strict=True,
        )
        self.table.write(
            create_literal_df(self.table.spark, MATCH_PROBABILITY_SCHEMA, rows)
        )

    def score(self, records: DataFrame) -> DataFrame:
        """Return each customer ID's best candidate in every other source, with no probability threshold.

        `agreeing` lists the fields that agree. `ambiguous` is true if another ID agrees on the same fields.
        """
        pattern_probs = {
            row.pattern: row.probability for row in self.table.read().collect()
        }
        anchored, unanchored = _partition_by_match_pattern(records, self.crowd_size)
        probability = F.get(
            F.lit([pattern_probs[pattern] for pattern in AGREEMENT_PATTERNS]), "pattern"
        )
        agreeing_sql = ", ".join(
            f"if(bit_get(pattern, {bit}) = 1, '{field}', NULL)"
            for bit, field in enumerate(MATCH_FIELDS)
        )
        return (
            _find_candidates_within_partition(anchored)
            .unionByName(_find_candidates_across_partitions(unanchored))
            .filter("source != other_source")
            .withColumn("probability", probability)
            .groupBy("source", "customer_id", "other_source")
            .agg(
                F.max(
                    F.struct("probability", "pattern", "other_id", "ambiguous")
                ).alias("best")
            )
            .select("source", "customer_id", "other_source", "best.*")
            .withColumn("agreeing", F.expr(f"concat_ws(',', {agreeing_sql})"))
            .select(
                "source",
                "customer_id",
                "other_source",
                "other_id",
                "agreeing",
                "ambiguous",
                "probability",
            )
        )


def exact_pattern_counts(at_least: Iterable[float]) -> np.ndarray:
    """Convert counts of pairs agreeing on at least each pattern to exact counts by inclusion-exclusion."""
    counts = np.array(at_least, dtype=float)
    patterns = np.array(AGREEMENT_PATTERNS)
    for bit in range(len(MATCH_FIELDS)):
        patterns_without_bit = patterns[patterns >> bit & 1 == 0]
        counts[patterns_without_bit] -= counts[patterns_without_bit | 1 << bit]
    return counts.clip(min=0)


def estimate_match_probabilities(
    counts: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Estimate each pattern's match probability with EM, initially treating majority agreement as a match."""
    agreement = np.array(
        [
            [pattern >> bit & 1 for bit in range(len(MATCH_FIELDS))]
            for pattern in AGREEMENT_PATTERNS
        ],
        dtype=bool,
    )
    match_probs = (agreement.mean(axis=1) > 0.5).astype(float)
    for _ in range(iterations):
        matches = counts * match_probs
        non_matches = counts * (1 - match_probs)
        # One pseudocount per class keeps m and u away from 0 and 1; m >= u ensures agreement never penalizes a match.
        u_probs = (non_matches @ agreement + 0.01) / (non_matches.sum() + 1)
        m_probs = np.maximum((matches @ agreement + 0.9) / (matches.sum() + 1), u_probs)
        match_scores = (matches.sum() + 1) * np.where(
            agreement, m_probs, 1 - m_probs
        ).prod(axis=1)
        non_match_scores = (non_matches.sum() + 1) * np.where(
            agreement, u_probs, 1 - u_probs
        ).prod(axis=1)
        match_probs = match_scores / (match_scores + non_match_scores)
    return match_probs


def customer_match_model(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Train the model and return each customer's best candidate in every other source, with its match probability."""
    records = materialize(
        normalize_customer_records(read_members(spark, data_dir, CUSTOMER))
    )
    model = MatchModel(spark, keep_in or create_session_folder(spark, "match-model"))
    model.train(records)
    return model.score(records)


def _find_candidates_within_partition(members: DataFrame) -> DataFrame:
    """Pair each record with the minimum customer ID of each source in its group, without a shuffle."""
    window = Window.partitionBy("home", "pattern", "shared")
    candidates = []
    for source in SOURCES:
        ids = F.when(F.col("source") == source.name, F.col("customer_id"))
        min_id = F.min(ids).over(window)
        max_id = F.max(ids).over(window)
        candidate = {
            "other_source": F.lit(source.name),
            "other_id": min_id,
            "ambiguous": min_id < max_id,
        }
        candidates.append(F.struct(*alias_columns(candidate)))
    members = members.withColumn("partners", F.array(*candidates))
    return members.select(
        "source", "customer_id", "pattern", F.inline("partners")
    ).filter("other_id IS NOT NULL")


def _find_candidates_across_partitions(members: DataFrame) -> DataFrame:
    """Like `_find_candidates_within_partition`, but for groups of any size that may span partitions."""
    candidates = members.groupBy(
        "pattern", "shared", F.col("source").alias("other_source")
    ).agg(
        F.min("customer_id").alias("other_id"),
        F.expr("min(customer_id) < max(customer_id) AS ambiguous"),
    )
    # Spark's size estimate ignores the explode, so hint a sort-merge join to prevent a broadcast.
    return lookup(members, candidates.hint("merge"), ["pattern", "shared"]).drop(
        "shared"
    )


def _partition_by_match_pattern(
    records: DataFrame, crowd_size: int
) -> tuple[DataFrame, DataFrame]:
    """Explode each record into one row per pattern of its non-null fields, with their values in `shared`.

    Nulls never match. Returns (anchored, unanchored) rows, the former partitioned by `home`, the anchor value's hash.
    """
    records = _add_anchor_mask(records, crowd_size)
    # A later anchor's patterns never include an earlier anchor, so null it out to reduce shuffle size.
    field_exprs = (
        f"if({bit} < anchor AND bit_get(anchors, {bit}) = 1, NULL, {field}) AS {field}"
        for bit, field in enumerate(MATCH_FIELDS)
    )
    partitioned = (
        records.select(
            "*", F.posexplode(F.array(*MATCH_FIELDS)).alias("anchor", "value")
        )
        .filter("bit_get(anchors, anchor) = 1")
        .selectExpr(
            "source",
            "customer_id",
            "anchor",
            "hash(anchor, value) AS home",
            *field_exprs,
        )
        .repartition(get_shuffle_partitions(records.sparkSession), "home")
    )
    output_cols = ("source", "customer_id", "pattern", "shared")
    return (
        _explode_match_patterns(partitioned)
        .filter("bit_get(pattern, anchor) = 1")
        .select("home", *output_cols),
        _explode_match_patterns(records)
        .filter("pattern & anchors = 0")
        .select(*output_cols),
    )


def _add_anchor_mask(records: DataFrame, crowd_size: int) -> DataFrame:
    """Add `anchors`, a bitmask of the non-null fields whose value occurs in at most `crowd_size` records.

    Values are counted by hash. A collision may misclassify a value as a hot key, which only costs its groups a shuffle.
    """
    hashes = records.select(
        F.explode(
            F.array(*(F.hash(F.lit(field), field) for field in MATCH_FIELDS))
        ).alias("value_hash")
    )
    hot_keys = materialize(
        hashes.groupBy("value_hash").count().filter(F.col("count") > crowd_size)
    )
    hot_key_count = hot_keys.count()
    records = records.withColumn("anchors", F.lit(0))
    for bit, field in enumerate(MATCH_FIELDS):
        hot_key_lookup = broadcast_if_short(
            hot_keys.selectExpr("value_hash AS crowd"), hot_key_count
        )
        is_anchor = F.isnotnull(field) & F.isnull("crowd")
        records = records.join(
            hot_key_lookup, F.hash(F.lit(field), field) == F.col("crowd"), "left"
        )
        records = records.withColumn(
            "anchors", F.col("anchors") + is_anchor.cast("int") * (1 << bit)
        ).drop("crowd")
    return records


def _explode_match_patterns(records: DataFrame) -> DataFrame:
    non_null_mask_sql = " + ".join(
        f"if({field} IS NULL, 0, {1 << bit})" for bit, field in enumerate(MATCH_FIELDS)
    )
    values_sql = ", ".join(
        f"if(bit_get(pattern, {bit}) = 1, {field}, '')"
        for bit, field in enumerate(MATCH_FIELDS)
    )
    return (
        records.selectExpr(
            "*", f"explode(sequence(0, {AGREEMENT_PATTERNS[-1]})) AS pattern"
        )
        .filter(f"pattern & ({non_null_mask_sql}) = pattern")
        .selectExpr("*", f"concat_ws(chr(31), {values_sql}) AS shared")
    )
