"""Near-duplicate clustering using SimHash fingerprints and a deletion-variant index.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment
differs in at most one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard.
Similar fingerprints share a variant, so an equi-join finds candidate pairs, whose distance is then
verified (Zhang et al., "HmSearch", SSDBM 2013).

No step is quadratic in group size. Identical fingerprints are deduplicated first. In hot buckets, where
many distinct fingerprints share a segment, they are linked through midpoints in Hamming space,
which preserves connectivity without pairwise comparisons.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnhouse.llm.batches import as_bytes, iter_text_chunks
from kilnhouse.llm.corpus import row_key, filter_by_row_keys, sanitize_text
from kilnhouse.operators.components import find_connected_components
from kilnhouse.operators.relations import lookup
from kilnhouse.session import materialize, get_shuffle_partitions

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_BUCKET_THRESHOLD = 32
# Hot-bucket fingerprints expand to a Hamming ball of half the distance, which grows too large beyond this limit.
MAX_SUPPORTED_DISTANCE = 4


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit fingerprint of the bits set in more than half of the text's shingle hashes.

    ASCII letters are lowercased. Text shorter than a shingle counts as one shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are connected. Null, empty and blank texts have
    fingerprint 0 and are clustered normally; a tied SimHash vote leaves the bit unset. Duplicate rows are
    preserved. Rows with null ids are clustered but ignored when choosing `component_id`. Other columns
    are ignored, and empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    members = _with_component_roots(fingerprints, max_distance)
    clusters = members.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    members = lookup(members, clusters, ["root"]).select("fingerprint", "component_id")
    return lookup(fingerprints, members, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per `cluster_near_duplicates` cluster: the one with the smallest id, nulls last."""
    fingerprints = _compute_fingerprints(documents, shingle_words)
    representatives = (
        _with_component_roots(fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    return filter_by_row_keys(
        documents,
        fingerprints,
        representatives.select(F.col("first").dropFields("nameless").alias("key")),
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Build edges that connect all distinct `fingerprint` pairs within `max_distance`, directly or transitively.

    No edge exceeds `max_distance`. A segment value shared by more than `hot_bucket_threshold` fingerprints
    is a hot bucket. If a pair can only match through that bucket, both segments are within one bit of its
    value, and the pair is linked through midpoints. The threshold therefore affects cost, never the components.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_SUPPORTED_DISTANCE}")
    segments = _explode_segments(fingerprints, max_distance // 2 + 1)
    bucket_sizes = segments.groupBy("low", "high", "value").count()
    hot_buckets = materialize(
        bucket_sizes.filter(F.col("count") > hot_bucket_threshold).drop("count")
    )
    flip_masks = (
        "concat(array(0L), transform(sequence(low, high), bit -> shiftleft(1L, bit)))"
    )
    neighbours = hot_buckets.selectExpr(
        "*", f"explode({flip_masks}) AS flip"
    ).selectExpr("low", "value ^ flip AS value")
    hot_fingerprints = (
        segments.join(neighbours, ["low", "value"], "left_semi")
        .select("fingerprint")
        .distinct()
    )
    non_hot_segments = segments.join(hot_buckets, ["low", "value"], "left_anti")
    return _build_variant_edges(
        _repartition_for_fanout(non_hot_segments), max_distance
    ).union(
        _build_midpoint_edges(_repartition_for_fanout(hot_fingerprints), max_distance)
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            fingerprints = [
                simhash(text, shingle_words) for text in as_bytes(chunk["text"])
            ]
            yield pa.record_batch(
                {"key": chunk["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    texts = documents.select(row_key().alias("key"), sanitize_text().alias("text"))
    return materialize(
        texts.mapInArrow(
            fingerprint_partition,
            "key struct<doc_id long, text_hash long>, fingerprint long",
        )
    )


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` row key and the `root` of its connected component."""
    first_key = F.min(F.struct(F.isnull("key.doc_id").alias("nameless"), "key.*"))
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(first_key.alias("first"))
    )
    roots = find_connected_components(
        build_fingerprint_edges(deduplicated, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return deduplicated.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition before an explode, since Spark would choose too few partitions based on the input size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), "fingerprint")


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)


def _explode_segments(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Explode each fingerprint into one row per segment, with `value` holding bits `low` through `high`."""
    bounds = pairwise(
        BITS * segment // num_segments for segment in range(num_segments + 1)
    )
    segments = (
        f"struct({low}, {end - 1}, fingerprint & {_to_signed_int64((1 << end) - (1 << low))}L)"
        for low, end in bounds
    )
    return fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(segments)})) AS (low, high, value)"
    )


def _build_variant_edges(segments: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on deletion variants and keep the pairs within `max_distance`.

    A variant covers two segment values, so the rows per join key are bounded by twice the hot bucket threshold.
    """
    variants = segments.selectExpr(
        "*", "explode(sequence(low, high)) AS wildcard"
    ).selectExpr("value & ~shiftleft(1L, wildcard) AS rest", "wildcard", "fingerprint")
    # Force a sort-merge join: Spark estimates size before the explode and would broadcast far more than estimated.
    candidates = variants.alias("one").join(
        variants.alias("two").hint("merge"), ["rest", "wildcard"]
    )
    # Rename after the join so both sides have identical plans and reuse one shuffle.
    pairs = candidates.selectExpr("one.fingerprint", "two.fingerprint AS other")
    return pairs.filter(
        f"fingerprint < other AND bit_count(fingerprint ^ other) <= {max_distance}"
    )


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link the fingerprints that share a Hamming midpoint to one representative. Every near pair has a midpoint."""
    inner_points = fingerprints.select(
        "fingerprint", _explode_hamming_ball(max_distance // 2)
    )
    outer_points = fingerprints.select(
        "fingerprint", _explode_hamming_ball(max_distance - max_distance // 2)
    )
    representatives = (
        inner_points.groupBy("point")
        .agg(F.min("fingerprint").alias("other"))
        .hint("merge")
    )
    return (
        outer_points.join(representatives, "point")
        .filter("fingerprint != other")
        .select("fingerprint", "other")
    )


def _explode_hamming_ball(radius: int) -> Column:
    flip_masks = (
        sum(1 << bit for bit in bits)
        for distance in range(radius + 1)
        for bits in combinations(range(BITS), distance)
    )
    mask_literals = ", ".join(f"{_to_signed_int64(mask)}L" for mask in flip_masks)
    return F.expr(
        f"explode(transform(array({mask_literals}), flip -> fingerprint ^ flip)) AS point"
    )
