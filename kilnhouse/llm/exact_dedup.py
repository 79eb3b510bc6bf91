"""Exact deduplication against historical digests indexed by a minimal perfect hash.

Texts are duplicates if they are identical after ASCII lowercasing. The history's distinct SHA-256
digests are hash-partitioned into shards of bounded size. Each shard is one row: a minimal perfect
hash whose slots store the full digest and the id of the canonical copy. Lookups compare all 32
bytes, since a perfect hash can also map unknown keys to a slot. Documents found in the index are
duplicates of that slot's canonical copy; the rest form new groups.

Rows are first counted by digest with map-side aggregation, so a text with a billion copies is
looked up once. Adaptive query execution splits the skewed join back to the individual rows.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnhouse.llm.batches import as_bytes, flatten, iter_text_chunks
from kilnhouse.llm.bit_vector import BitVector
from kilnhouse.llm.corpus import (
    ascii_lower,
    broadcast_if_small,
    select_id_and_text,
    row_key,
    filter_by_row_keys,
    sanitize_text,
)
from kilnhouse.llm.perfect_hash import NO_SLOT, PerfectHash
from kilnhouse.operators.relations import lookup
from kilnhouse.session import materialize, written

DIGESTS_PER_SHARD = 1 << 18
INDEX_SCHEMA = "shard long, shards long, level_sizes array<long>, bits binary, digests binary, winners array<long>"


class FalseDuplicateError(RuntimeError):
    """Dropping a row would lose its text: the index is out of sync with the history, or two digests collide."""


@dataclass(frozen=True)
class History:
    """Previously seen documents and their index from `build_digest_index`."""

    index: DataFrame
    documents: DataFrame


def build_digest_index(
    documents: DataFrame, digests_per_shard: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Build a corpus's digest index, one row per shard. Store it as Parquet to deduplicate later batches against it."""
    return _build_index(_materialize_digests(documents), digests_per_shard)


def find_duplicates(
    documents: DataFrame,
    history: History | None = None,
    compare_texts: bool = True,
    digests_per_shard: int = DIGESTS_PER_SHARD,
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the canonical copy), `group_size`, `kept`, `text_sha256` and `key` for each row.

    A copy in the history takes precedence. Otherwise the largest id is kept, with null ids ranked
    lowest. Without a history, the upper half of the id range is indexed instead, so the largest id is always
    kept. `group_size` counts rows of `documents`. Of rows that tie on id and text, exactly one is kept.
    Null and empty texts form one group. Other columns are ignored, and empty input gives an empty result.

    With `compare_texts`, each duplicate's full text is also compared byte for byte with its canonical
    copy, and a mismatch raises `FalseDuplicateError`. This is the only step that shuffles text.
    """
    rows = _materialize_digests(documents)
    index = (
        history.index
        if history
        else _build_index(_filter_upper_id_range(rows), digests_per_shard)
    )
    groups = rows.groupBy("digest").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("key.doc_id", "row")).alias("latest"),
    )
    groups = _lookup_digests(
        groups.select("digest", "group_size", "latest.*"),
        index,
        rows.count() / digests_per_shard,
    )
    keep_id = F.when(F.col("in_history"), F.col("winner")).otherwise(F.col("doc_id"))
    kept_row = F.when(keep_id.eqNullSafe(F.col("doc_id")), F.col("row"))
    groups = materialize(
        groups.select(
            "digest", "group_size", keep_id.alias("keep_id"), kept_row.alias("kept_row")
        )
    )
    decisions = lookup(rows, groups, ["digest"]).selectExpr(
        "key.doc_id",
        "keep_id",
        "group_size",
        "row <=> kept_row AS kept",
        "lower(hex(digest)) AS text_sha256",
        "key",
    )
    if compare_texts:
        texts = select_id_and_text(documents)
        _verify_duplicate_texts(
            texts.union(select_id_and_text(history.documents)) if history else texts,
            decisions,
        )
    return decisions


def deduplicate_documents(
    documents: DataFrame, history: History | None = None, compare_texts: bool = True
) -> DataFrame:
    """Return the rows that `find_duplicates` keeps, with all their columns."""
    decisions = materialize(
        find_duplicates(documents, history, compare_texts).select("key", "kept")
    )
    return filter_by_row_keys(documents, decisions, decisions.filter("kept"))


def _materialize_digests(documents: DataFrame) -> DataFrame:
    """Compute each row's `key`, `digest` and unique `row` id, materialized so the ids are stable across reads."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            digests = [
                hashlib.sha256(text.lower()).digest()
                for text in as_bytes(chunk["text"])
            ]
            yield pa.record_batch({"key": chunk["key"], "digest": digests})

    texts = documents.select(row_key().alias("key"), sanitize_text().alias("text"))
    digests = texts.mapInArrow(
        compute_digests, "key struct<doc_id long, text_hash long>, digest binary"
    )
    return materialize(digests.withColumn("row", F.monotonically_increasing_id()))


def _filter_upper_id_range(rows: DataFrame) -> DataFrame:
    min_id, max_id = rows.select(F.min("key.doc_id"), F.max("key.doc_id")).first()
    return rows.filter(F.col("key.doc_id") >= ((min_id or 0) + (max_id or 0)) // 2)


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_shards))


def _digests_to_keys(digests: pa.ChunkedArray) -> np.ndarray:
    return flatten(digests.combine_chunks(), "<u8")[0].reshape(-1, 4)


def _build_index(rows: DataFrame, digests_per_shard: int) -> DataFrame:
    num_shards = max(
        math.ceil(rows.count() / digests_per_shard),
        rows.sparkSession.sparkContext.defaultParallelism,
    )

    def build_shard(canonical: pa.Table) -> pa.Table:
        keys = _digests_to_keys(canonical["digest"])
        perfect_hash = PerfectHash.over(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        return pa.table(
            {
                "shard": canonical["shard"][:1],
                "shards": [num_shards],
                "level_sizes": [perfect_hash.level_sizes],
                "bits": [perfect_hash.bits.packed.tobytes()],
                "digests": [keys[slot_order].tobytes()],
                "winners": pa.ListArray.from_arrays(
                    [0, len(keys)],
                    canonical["winner"].combine_chunks().take(slot_order),
                ),
            }
        )

    canonical = (
        rows.groupBy("digest")
        .agg(F.max("key.doc_id").alias("winner"))
        .withColumn("shard", _shard_id(num_shards))
    )
    return materialize(
        canonical.groupBy("shard").applyInArrow(build_shard, INDEX_SCHEMA)
    )


def _lookup_digests(
    groups: DataFrame, index: DataFrame, min_partitions: float
) -> DataFrame:
    """Add `in_history` and `winner` (the canonical id in the history) to rows with distinct digests.

    The number of lookup partitions is a multiple of the index's shard count, so each task's
    input stays bounded even when the incoming batch is far larger than the history.
    """
    num_shards = index.select(F.max("shards")).first()[0] or 1
    num_partitions = num_shards * max(1, math.ceil(min_partitions / num_shards))

    def probe_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        found = np.zeros(len(queries), bool)
        canonical_ids = pa.nulls(len(queries), pa.int64())
        if len(queries) and len(shard):
            keys = _digests_to_keys(queries["digest"])
            slots = PerfectHash(
                shard["level_sizes"][0].as_py(), BitVector(shard["bits"][0].as_py())
            ).slots(keys)
            found = (slots != NO_SLOT) & (
                _digests_to_keys(shard["digests"])[slots] == keys
            ).all(axis=1)
            canonical_ids = shard["winners"][0].values.take(
                pa.array(slots, mask=~found)
            )
        return (
            queries.drop_columns("part")
            .append_column("in_history", [found])
            .append_column("winner", canonical_ids)
        )

    replicated_index = index.withColumn(
        "part",
        F.explode(F.sequence("shard", F.lit(num_partitions - 1), F.lit(num_shards))),
    )
    cogrouped = (
        groups.withColumn("part", _shard_id(num_partitions))
        .groupBy("part")
        .cogroup(replicated_index.groupBy("part"))
    )
    return cogrouped.applyInArrow(
        probe_shard, f"{groups.schema.toDDL()}, in_history boolean, winner long"
    )


def _verify_duplicate_texts(texts: DataFrame, decisions: DataFrame) -> None:
    """Fetch duplicates and their canonical copies by id, and raise unless their ASCII-lowercased texts are equal."""
    unpivot_expr = "stack(2, doc_id, false, keep_id, true) AS (id, wins)"
    with written(
        decisions.filter("NOT kept").selectExpr(unpivot_expr, "text_sha256").distinct(),
        "repeats",
    ) as ids_to_verify:
        fetched = (
            texts.join(
                broadcast_if_small(ids_to_verify.select("id")),
                F.col("doc_id").eqNullSafe(F.col("id")),
                "left_semi",
            )
            .withColumn("text", ascii_lower(F.col("text")))
            .withColumn("digest", F.sha2("text", 256))
            .join(ids_to_verify, F.expr("doc_id <=> id AND digest <=> text_sha256"))
        )
        unmatched = (
            fetched.groupBy("digest", "text")
            .agg(F.max("wins").alias("wins"))
            .filter("NOT wins")
        )
        if mismatch := unmatched.select("digest").first():
            raise FalseDuplicateError(
                f"the copy that stays for the digest {mismatch.digest} is missing or has another text"
            )
