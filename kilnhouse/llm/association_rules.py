"""Class association rules: sets of tokens that predict a label (Liu, Hsu and Ma, KDD 1998).

FP-growth generates short candidate itemsets. Those that can still gain confidence are extended one
token at a time until none remain. Rules are matched through an inverted index keyed on each rule's
rarest token, which limits the number of candidate rules checked per basket.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain, combinations

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnhouse.session import materialize, scratch_folder, get_shuffle_partitions

MIN_SUPPORT = 0.001
MIN_EXAMPLES = 10
MIN_CONFIDENCE = 0.9
# Itemset size at which mining switches from FP-growth to level-wise extension. Does not affect the resulting rules.
_SEED_TOKENS = 3
_BLOCK_TOKENS = 4
_BATCH_ROWS = 10_000
_ANTECEDENT = "transform(items, item -> substring(item, 20)) AS antecedent"


def mine_rules(
    examples: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_examples: int = MIN_EXAMPLES,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules (`antecedent`, `label`, `support`, `confidence`) from rows of distinct `tokens` and a `label`.

    An antecedent has any number of tokens, rarest first. A rule must correctly label at least `min_examples`
    examples, a fraction `min_support` of all examples, and a fraction `min_confidence` of those it matches.
    A rule is pruned if removing one of its tokens gives a rule with equal or higher confidence.
    """
    with scratch_folder(examples.sparkSession, "rules") as scratch_dir:
        examples = materialize(
            examples.select(
                "tokens", "label", F.monotonically_increasing_id().alias("row")
            ),
            scratch_dir,
        )
        num_examples = examples.count()
        min_count = max(min_support * num_examples, min_examples, 1)
        candidates = materialize(
            _frequent_combinations(examples, min_count, scratch_dir), scratch_dir
        )
        levels = [
            materialize(
                _count_candidate_labels(examples, candidates, min_count), scratch_dir
            )
        ]
        current_level, previous_level = (
            levels[0].filter(F.size("items") == _SEED_TOKENS),
            levels[0],
        )
        while not (
            extendable := materialize(
                _filter_extendable_candidates(current_level, previous_level),
                scratch_dir,
            )
        ).isEmpty():
            if (
                candidates := materialize(
                    _generate_next_candidates(extendable), scratch_dir
                )
            ).isEmpty():
                break
            current_level, previous_level = (
                materialize(
                    _count_candidate_labels(examples, candidates, min_count),
                    scratch_dir,
                ),
                extendable,
            )
            levels.append(current_level)
        best_labels = reduce(lambda acc, level: acc.unionByName(level), levels).filter(
            "is_best"
        )
        rules = best_labels.select(
            F.expr(_ANTECEDENT),
            "label",
            F.try_divide("count", F.lit(num_examples)).alias("support"),
            F.expr("count / (count + misses) AS confidence"),
        )
        return materialize(
            _drop_redundant_rules(
                materialize(
                    rules.filter(F.col("confidence") >= min_confidence), scratch_dir
                )
            )
        )


def matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to every rule whose `antecedent` is a subset of the basket's `tokens`."""
    index = rules.withColumn("token", F.col("antecedent")[0])
    candidates = baskets.withColumn("token", F.explode("tokens")).join(index, "token")
    return candidates.filter(
        "forall(antecedent, needed -> array_contains(tokens, needed))"
    ).drop("token")


def _frequent_combinations(
    examples: DataFrame, min_count: float, scratch_dir: str
) -> DataFrame:
    """Return a superset of the itemsets of up to `_SEED_TOKENS` `items` that occur in at least `min_count` examples.

    Each item is a token prefixed with its zero-padded count, so sorting an itemset puts the rarest token first.
    """
    tokens = examples.select("row", F.explode("tokens").alias("token"))
    frequent = tokens.groupBy("token").count().filter(F.col("count") >= min_count)
    items = materialize(
        frequent.select(
            "token", F.format_string("%019d%s", "count", "token").alias("item")
        ),
        scratch_dir,
    )
    baskets = (
        tokens.join(items, "token")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    baskets = materialize(_split_wide_baskets(baskets.select("items")), scratch_dir)
    if num_baskets := baskets.count():
        num_partitions = get_shuffle_partitions(examples.sparkSession)
        baskets = (
            FPGrowth(
                minSupport=(min_count - 0.5) / num_baskets, numPartitions=num_partitions
            )
            .fit(baskets)
            .freqItemsets
        )
    return baskets.filter(F.size("items") <= _SEED_TOKENS).select(
        F.sort_array("items").alias("items")
    )


def _split_wide_baskets(baskets: DataFrame) -> DataFrame:
    """Split each wide basket into blocks of items and emit every combination of `_SEED_TOKENS` blocks.

    FP-growth has no limit on itemset size, so one frequent basket of n items would yield 2^n itemsets.
    Every itemset of up to `_SEED_TOKENS` items appears in at least one combination, so none is lost.
    """

    def split_baskets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basket_blocks = (
            list(batched(items, _BLOCK_TOKENS))
            for batch in batches
            for items in batch["items"].to_pylist()
        )
        combos = (
            combo
            for blocks in basket_blocks
            for combo in combinations(blocks, min(_SEED_TOKENS, len(blocks)))
        )
        for combo_batch in batched(combos, _BATCH_ROWS):
            yield pa.record_batch(
                {"items": [list(chain(*combo)) for combo in combo_batch]}
            )

    return baskets.mapInArrow(split_baskets, "items array<string>")


def _count_candidate_labels(
    examples: DataFrame, candidates: DataFrame, min_count: float
) -> DataFrame:
    """Count matching examples per candidate `items` and `label`, keeping pairs with at least `min_count`.

    `count` is the number of matches with that label and `misses` the number with any other.
    `is_best` flags the candidate's most common label.
    """
    label_counts = (
        matching_rules(examples, candidates.selectExpr("items", _ANTECEDENT))
        .groupBy("items", "label")
        .count()
    )
    itemset_counts = label_counts.groupBy("items").agg(
        F.expr("collect_list(struct(count, label)) AS hits"), F.expr("sum(count) AS n")
    )
    return (
        itemset_counts.withColumn("hit", F.explode("hits"))
        .filter(F.col("hit.count") >= min_count)
        .selectExpr(
            "items",
            "hit.label",
            "hit.count",
            "n - hit.count AS misses",
            "hit = array_max(hits) AS is_best",
        )
    )


def _filter_extendable_candidates(
    current_level: DataFrame, previous_level: DataFrame
) -> DataFrame:
    """Keep candidates that still have misses and would have more if any one item were removed.

    An item that excludes no misses here excludes none in a longer rule, which is then at least as confident
    without it (Li, "On Optimal Rule Discovery", 2006). Only redundant rules are therefore pruned.
    """
    generalizations = previous_level.selectExpr("items AS shorter", "label", "misses")
    with_misses = current_level.filter("misses > 0")
    redundant = (
        _explode_leave_one_out(with_misses, "items")
        .join(generalizations, ["shorter", "label", "misses"])
        .select("items", "label")
    )
    return with_misses.join(redundant, ["items", "label"], "left_anti")


def _generate_next_candidates(extendable: DataFrame) -> DataFrame:
    """Generate the (k+1)-itemsets whose k-subsets all appear in `extendable` with the same label, as in Apriori."""
    prefixes = extendable.selectExpr(
        "slice(items, 1, size(items) - 1) AS stem",
        "label",
        "element_at(items, -1) AS last",
    )
    pairs = prefixes.join(
        prefixes.withColumnRenamed("last", "added"), ["stem", "label"]
    ).filter("last < added")
    candidates = pairs.selectExpr("concat(stem, array(last, added)) AS items", "label")
    subsets = _explode_leave_one_out(candidates, "items").join(
        extendable.withColumnRenamed("items", "shorter"), ["shorter", "label"]
    )
    return (
        subsets.groupBy("items", "label")
        .count()
        .filter("count = size(items)")
        .select("items")
        .distinct()
    )


def _explode_leave_one_out(df: DataFrame, column: str) -> DataFrame:
    """Emit one row per element of the array `column`, with the remaining elements in `shorter`."""
    return df.withColumn(
        "shorter",
        F.expr(f"explode(transform({column}, each -> array_remove({column}, each)))"),
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    subsets = _explode_leave_one_out(rules, "antecedent")
    generalizations = rules.selectExpr(
        "antecedent AS shorter", "label", "confidence AS general_confidence"
    )
    redundant = subsets.join(generalizations, ["shorter", "label"]).filter(
        "general_confidence >= confidence"
    )
    return rules.join(redundant.select("antecedent"), "antecedent", "left_anti")
