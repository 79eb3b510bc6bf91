"""Tests for sequence packing plans, and for packed pieces against reference token IDs."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from kilnhouse.llm.batches import CHUNK_BYTES
from kilnhouse.llm.packing import assemble_sequences, pack_documents
from kilnhouse.llm.packing_plan import plan_sequences
from kilnhouse.llm.queries import PACKING_END_ID, load_byte_bpe_tokenizer, packed_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, read_sample_rows, write_corpus
from tests.llm.test_tokens import reference_token_ids


def count_packed_sequences(histogram, capacity, **options):
    patterns = plan_sequences(histogram, capacity, **options)
    packed_counts = Counter()
    for pattern in patterns:
        assert 0 < pattern.tokens <= capacity and pattern.sequences > 0
        packed_counts.update(
            {
                length: count * pattern.sequences
                for length, count in pattern.pieces.items()
            }
        )
    assert packed_counts == histogram
    return sum(pattern.sequences for pattern in patterns)


def expected_pieces(rows, capacity=1024):
    for doc_id, text in rows:
        token_ids = reference_token_ids(text, PACKING_END_ID)
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                np.array(token_ids[start:end], "<u4")
            )


def assert_well_packed(pieces, rows):
    actual = Counter(
        (piece.doc_id, piece.piece, piece.start, piece.length, piece.ids_crc32)
        for piece in pieces
    )
    assert actual == Counter(expected_pieces(rows))
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 1024
    assert len(sequence_lengths) <= 1.03 * sum(sequence_lengths.values()) / 1024 + 1


def test_plan_assigns_each_piece_once_for_random_histograms():
    rng = random.Random(0)
    for _ in range(150):
        capacity = rng.choice([1, 2, 7, 64, 100])
        lengths = rng.choices(range(1, capacity + 1), k=rng.randint(0, 30))
        histogram = {length: rng.choice([1, 2, 9, 10**12]) for length in lengths}
        count_packed_sequences(histogram, capacity, size_groups=rng.choice([1, 3, 50]))


def test_configuration_packing_finds_optimum_missed_by_best_fit():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert count_packed_sequences(histogram, 100, small_share=1) == 11_000
    assert count_packed_sequences(histogram, 100, size_groups=5) == 9000


def test_plan_for_trillion_pieces_has_low_padding_overhead():
    histogram = {length: 10**9 + length for length in range(1, 1024)}
    assert count_packed_sequences(histogram, 1024) * 1024 < 1.005 * sum(
        length * count for length, count in histogram.items()
    )


def test_packing_preserves_all_tokens_and_fills_sequences(spark, small_dir, tmp_path):
    boundary_rows = [(900 + extra, " a" * (1022 + extra)) for extra in range(3)]
    rows = EDGE_CASE_ROWS + boundary_rows + read_sample_rows(small_dir)
    rows += [(doc_id, "one hot length") for doc_id in range(1000, 1400)]
    assert_well_packed(
        packed_pieces(spark, write_corpus(tmp_path, rows)).collect(), rows
    )


def test_assemble_sequences_concatenates_pieces_in_order(spark):
    texts = {doc_id: f"text {doc_id}" + " word" * (doc_id % 9) for doc_id in range(40)}
    sequences = assemble_sequences(
        pack_documents(
            corpus(spark, texts.items()), load_byte_bpe_tokenizer(5), capacity=32
        )
    ).collect()
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == list(texts)
    for sequence in sequences:
        pieces = [reference_token_ids(texts[doc_id], 5) for doc_id in sequence.doc_ids]
        assert (np.frombuffer(sequence.ids, "<u4").tolist(), sequence.lengths) == (
            sum(pieces, []),
            [*map(len, pieces)],
        )


def test_packing_limits_arrow_batch_size_and_preserves_session_config(spark):
    max_batch_bytes = 2 * CHUNK_BYTES
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def drop_oversized_batches(batches):
        return (batch for batch in batches if batch.nbytes <= max_batch_bytes)

    original_value = spark.conf.get(config_key)
    documents_df = spark.range(1000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(' pottery', 1000) AS text"
    )
    pieces_df = pack_documents(
        documents_df.mapInArrow(drop_oversized_batches, documents_df.schema),
        load_byte_bpe_tokenizer(PACKING_END_ID),
    )
    assert pieces_df.groupBy().sum("length").first()[0] == 1000 * len(
        reference_token_ids(" pottery" * 1000, PACKING_END_ID)
    )
    assert spark.conf.get(config_key) == original_value
