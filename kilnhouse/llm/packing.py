"""Pack documents into fixed-capacity training sequences, splitting only those that are too long.

The corpus is tokenized once. A global packing plan is built from the histogram of piece
lengths, which has fewer rows than a sequence has tokens. Each piece is assigned a slot in the plan by
its rank among pieces of the same length. That rank is derived from per-task counts, so
no task has to gather all pieces of a length. Pieces that fill a whole sequence skip the shuffle.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilnhouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    cache_per_worker,
    positions_in_runs,
    small_batches,
    iter_text_chunks,
)
from kilnhouse.llm.corpus import select_id_and_text
from kilnhouse.llm.packing_plan import SIZE_GROUPS, Pattern, plan_sequences
from kilnhouse.llm.tokens import ENCODE_BYTES, DocumentTokenizer
from kilnhouse.session import materialize

CAPACITY = 1024
_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids")
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = CAPACITY,
    size_groups: int = SIZE_GROUPS,
) -> DataFrame:
    """Return a row per piece: `doc_id`, `piece`, `start` in its document, `length`, `ids`, `sequence_id` and `offset`.

    Every document ends with the end token, so null or empty text yields a one-token piece. A document
    longer than `capacity` is split into a first piece holding the remainder, followed by full pieces. `ids` are
    little-endian 32-bit integers. Offsets are contiguous; sequence ids are not. Every row is packed, including
    duplicates and null ids, and pieces of equal length are assigned in input order. Other
    columns are ignored; empty input gives empty output.
    """
    with small_batches(documents.sparkSession):
        pieces = materialize(_split_into_pieces(documents, tokenizer, capacity))
    partial_pieces = pieces.filter(F.col("length") < capacity)
    counts = materialize(partial_pieces.groupBy("length", "task").count())
    histogram = dict(counts.groupBy("length").sum("count").collect())
    patterns = plan_sequences(histogram, capacity, size_groups)

    preceding_tasks = (
        Window.partitionBy("length")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_offsets = counts.select(
        "length",
        "task",
        F.zeroifnull(F.sum("count").over(preceding_tasks)).alias("before"),
    )
    assigned_pieces = (
        partial_pieces.join(rank_offsets.hint("shuffle_hash"), ["length", "task"])
        .join(
            F.broadcast(_build_placements(documents.sparkSession, patterns)), "length"
        )
        .filter(
            "before + rank_in_task >= first_rank AND before + rank_in_task < end_rank"
        )
        .withColumn("nth", F.expr("before + rank_in_task - first_rank"))
        .withColumn("sequence_id", F.expr("first_sequence + nth DIV each"))
        .selectExpr(
            *_PIECE_COLUMNS,
            "sequence_id",
            "first_offset + nth % each * length AS offset",
        )
    )
    full_pieces = pieces.filter(F.col("length") == capacity)
    n_planned = sum(pattern.sequences for pattern in patterns)
    return assigned_pieces.unionByName(
        full_pieces.selectExpr(
            *_PIECE_COLUMNS, f"{n_planned} + row AS sequence_id", "0L AS offset"
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence, with `ids`, `doc_ids` and `lengths` in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _split_into_pieces(
    documents: DataFrame, tokenizer: DocumentTokenizer, capacity: int
) -> DataFrame:
    """Tokenize and split documents. Each piece gets a unique `row`, its `task` and a rank within (task, length)."""
    get_encoder = cache_per_worker(documents.sparkSession, tokenizer.start)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        running_counts = np.zeros(capacity + 1, np.int64)
        for chunk in iter_text_chunks(batches, ENCODE_BYTES):
            ids, offsets = encode(chunk["text"])
            n_splits, remainders = np.divmod(np.diff(offsets) - 1, capacity)
            doc_idx = np.repeat(np.arange(len(chunk)), n_splits + 1)
            piece_idx = positions_in_runs(n_splits + 1)
            lengths = np.where(piece_idx == 0, remainders[doc_idx] + 1, capacity)
            bounds = lengths_to_offsets(lengths)
            counts = np.bincount(lengths, minlength=capacity + 1)
            ranks = running_counts[lengths]
            ranks[np.argsort(lengths, kind="stable")] += positions_in_runs(counts)
            running_counts += counts
            columns = (
                chunk["doc_id"].take(doc_idx),
                piece_idx,
                bounds[:-1] - offsets[doc_idx],
                lengths,
            )
            yield pa.record_batch(
                [*columns, to_binary_array(ids, bounds), ranks],
                [*_PIECE_COLUMNS, "rank_in_task"],
            )

    schema = "doc_id long, piece long, start long, length long, ids binary, rank_in_task long"
    pieces = (
        select_id_and_text(documents)
        .mapInArrow(split_documents, schema)
        .withColumn("piece", F.col("piece").cast("int"))
    )
    return pieces.withColumns(
        {"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
    )


def _build_placements(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Build the lookup table from rank ranges to sequences and offsets, with one row per pattern and piece length.

    A pattern is only split when a length or a group is exhausted, so the pattern count is a small multiple
    of the capacity regardless of corpus size, and the table is safe to broadcast.
    """
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, pieces_per_sequence in sorted(pattern.pieces.items(), reverse=True):
            end_rank = next_rank[length] + pieces_per_sequence * pattern.sequences
            placements.append(
                (
                    length,
                    next_rank[length],
                    end_rank,
                    pieces_per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length], offset = end_rank, offset + pieces_per_sequence * length
        sequence_id += pattern.sequences
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(
        pa.table(dict(zip(_PLACEMENT_COLUMNS, columns, strict=True)))
    )
