"""Exact edit-distance self-join that compares only strings sharing a signature.

Each string is split into five segments. Two edits affect at most two of them, so the other three
appear unchanged in any string within two edits, with a shift bounded by the preceding edits (Li et al.,
"Pass-Join", VLDB 2011). Each string is therefore indexed with one signature per pair of omitted
segments, and probes the index for strings of equal or shorter length using the same pairs at
every possible shift. There are no false negatives.

Three segments would be correct too, but in a large block too many strings share a third of their characters.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilnhouse.operators.relations import join_in_blocks, lookup, shared
from kilnhouse.session import materialize, get_shuffle_partitions

MAX_EDITS = 2
NUM_SEGMENTS = 5
# Blocks with more strings than this are split across multiple tasks.
LARGE_BLOCK_THRESHOLD = 5000

# Signature parameters: how much shorter the candidate is, the indices of its two omitted segments,
# and the shift of the segments between them.
SignatureSpec = tuple[int, int, int, int]

_INDEX_SPECS: list[SignatureSpec] = [
    (0, first, second, 0)
    for first, second in combinations(range(NUM_SEGMENTS), MAX_EDITS)
]
_PROBE_SPECS: list[SignatureSpec] = [
    (length_diff, first, second, shift)
    for length_diff in range(MAX_EDITS + 1)
    for first, second in combinations(range(NUM_SEGMENTS), MAX_EDITS)
    for shift in (range(-MAX_EDITS, MAX_EDITS + 1) if second > first + 1 else [0])
    if abs(shift) + abs(length_diff - shift) <= MAX_EDITS
]


def near_pairs(
    texts: DataFrame, block: str, text: str, crowd_size: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Find pairs of distinct strings that share a blocking key and are at most two edits apart.

    `texts` must contain distinct, non-null `block` and `text` values. Each pair is returned once, as
    `text` and `other_text` with their Levenshtein `distance` in code points.

    Each string has dozens of signatures, so strings are partitioned by block first and signatures are generated
    and matched within each partition. Signatures are shuffled only for blocks larger than `crowd_size`.
    """
    texts = shared(texts.select(block, text))
    large_blocks = (
        texts.groupBy(block)
        .agg(F.count(text).alias("_crowd"))
        .filter(F.col("_crowd") > crowd_size)
    )
    texts = materialize(lookup(texts, large_blocks, [block], "left"))
    candidates = _find_candidates_by_block(texts.filter("_crowd IS NULL"), block, text)
    large_block_texts = texts.filter("_crowd > 0")
    if not large_block_texts.isEmpty():
        candidates = candidates.unionByName(
            _find_candidates_by_signature(large_block_texts, block, text)
        )
    return (
        candidates.filter(f"length({text}) > length(other_text) OR {text} > other_text")
        .select(
            block,
            text,
            "other_text",
            F.levenshtein(text, "other_text", MAX_EDITS).alias("distance"),
        )
        .filter("distance > 0")
        .distinct()
    )


def _find_candidates_by_block(texts: DataFrame, block: str, text: str) -> DataFrame:
    partitioned = texts.repartition(get_shuffle_partitions(texts.sparkSession), block)
    indexed_texts = F.collect_list(F.when(F.col("filing"), F.col(text))).over(
        Window.partitionBy("signature", block)
    )
    probes = _compute_signatures(partitioned, block, text, _PROBE_SPECS).withColumn(
        "filed", indexed_texts
    )
    return probes.select(block, text, F.explode("filed").alias("other_text"))


def _find_candidates_by_signature(texts: DataFrame, block: str, text: str) -> DataFrame:
    probes, index = (
        _compute_signatures(texts, block, text, specs).drop("filing")
        for specs in (_PROBE_SPECS, _INDEX_SPECS)
    )
    return join_in_blocks(
        probes, index.withColumnRenamed(text, "other_text"), ["signature", block]
    ).drop("signature")


def _compute_signatures(
    texts: DataFrame, block: str, text: str, specs: list[SignatureSpec]
) -> DataFrame:
    """Return one row per string and spec with a hash of the retained segments. `filing` flags index signatures."""
    spec_structs = ", ".join(f"struct{spec}" for spec in specs)
    bounds = {
        "head_end": "first",
        "middle": "first + 1",
        "middle_end": "second",
        "tail": "second + 1",
    }
    substring_exprs = (
        f"substring({text}, 1, head_end)",
        f"substring({text}, 1 + middle + shift, middle_end - middle)",
        f"substring({text}, 1 + tail + shorter)",
    )
    return (
        texts.selectExpr(
            "*", f"inline(array({spec_structs})) AS (shorter, first, second, shift)"
        )
        .selectExpr("*", f"length({text}) - shorter AS size")
        .filter("size >= 0")
        .selectExpr(
            "*",
            *(
                f"int(size * ({segment}) DIV {NUM_SEGMENTS}) AS {name}"
                for name, segment in bounds.items()
            ),
        )
        .selectExpr(
            block,
            text,
            f"xxhash64({block}, size, first, second, {', '.join(substring_exprs)}) AS signature",
            "shorter = 0 AND shift = 0 AS filing",
        )
    )
