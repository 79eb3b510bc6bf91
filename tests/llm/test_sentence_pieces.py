"""Tests for the encoding and decoding transducers against the SentencePiece library."""

import io
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from kilnhouse.llm.piece_normaliser import BEGIN
from kilnhouse.llm.piece_transducer import (
    DecodingTransducer,
    EncodingTransducer,
    read_piece_model,
)
from kilnhouse.llm.queries import PIECE_MODEL_FILE, sentence_piece_ids
from kilnhouse.llm.sentence_pieces import decode_documents, encode_documents
from kilnhouse.llm.tokens import SegmentEncoder, make_batch_encoder, vocabulary_file
from tests.llm.corpora import EDGE_CASE_ROWS, read_sample_rows, write_corpus
from tests.llm.test_tokens import FRAGMENTS


def as_given(model):
    pass


def without_prefix(model):
    model.normalizer_spec.add_dummy_prefix = False


def as_unigram(model):
    """Convert to a unigram model with the same pieces and random log-probabilities that sum without rounding error."""
    model.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, random.Random(0)
    for piece in model.pieces:
        piece.score = -rng.randint(8000, 48_000) / 4096 * (piece.type == piece.NORMAL)


def character_map(**trainer_options):
    model_buffer = io.BytesIO()
    SentencePieceTrainer.train(
        sentence_iterator=iter(["k l"]),
        model_writer=model_buffer,
        model_type="char",
        vocab_size=6,
        minloglevel=2,
        **trainer_options,
    )
    return ModelProto.FromString(
        model_buffer.getvalue()
    ).normalizer_spec.precompiled_charsmap


def write_model_variant(output_dir, modify_model):
    model = ModelProto.FromString(vocabulary_file(PIECE_MODEL_FILE).read_bytes())
    modify_model(model)
    (output_dir / "variant.model").write_bytes(model.SerializeToString())
    return str(output_dir / "variant.model")


@pytest.mark.parametrize("change", [as_given, without_prefix, as_unigram])
def test_shortest_path_encoding_matches_sentencepiece(tmp_path, change):
    path = write_model_variant(tmp_path, change)
    rng = random.Random(1)
    model = read_piece_model(path)
    reference = SentencePieceProcessor(model_file=path)
    fragment_pools = [FRAGMENTS, list(model.pieces), [*" =-ab.\r"]]
    texts = [
        "".join(rng.choices(fragment_pools[n % 3], k=rng.randint(1, 25)))
        for n in range(3000)
    ]
    texts += [f"a{char * length}b" for char in " -" for length in range(70)]
    transducer = EncodingTransducer(model)
    encoder = SegmentEncoder(
        transducer.cuts, make_batch_encoder(transducer.shortest_path)
    )
    ids, offsets = encoder(pa.array([BEGIN + text.encode() for text in texts]))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == reference.encode(texts)


@pytest.mark.parametrize("change", [as_given, without_prefix])
def test_decoding_random_ids_matches_sentencepiece(tmp_path, change):
    path = write_model_variant(tmp_path, change)
    rng = random.Random(2)
    decoder = DecodingTransducer(read_piece_model(path))
    reference = SentencePieceProcessor(model_file=path)
    for _ in range(3000):
        ids = [
            rng.randrange(rng.choice([4, 270, 32_000]))
            for _ in range(rng.randint(0, 8))
        ]
        assert decoder.decode(np.array(ids, int)) == reference.decode(ids)


@pytest.mark.parametrize(
    ("rules", "collapses", "adds_prefix"),
    [
        ("identity", True, True),
        ("nmt_nfkc", True, True),
        ("nmt_nfkc_cf", False, True),
        ("custom", True, False),
        ("custom", False, False),
    ],
)
def test_normalisation_matches_sentencepiece(
    spark, tmp_path, rules, collapses, adds_prefix
):
    def configure_normaliser(model):
        normaliser = model.normalizer_spec
        denormaliser = model.denormalizer_spec
        normaliser.remove_extra_whitespaces, normaliser.add_dummy_prefix = (
            collapses,
            adds_prefix,
        )
        if rules != "custom":
            normaliser.precompiled_charsmap = character_map(
                normalization_rule_name=rules
            )
            return
        # Synthetic rules covering overlapping matches, deletion, matching a space and emitting multiple spaces.
        (tmp_path / "rules.tsv").write_text(
            "61\t62\n61 62\t20 20 78 20 20 79 20\n62 20 61\t7A\n2D\t\n"
        )
        normaliser.precompiled_charsmap = character_map(
            normalization_rule_tsv=str(tmp_path / "rules.tsv")
        )
        denormaliser.precompiled_charsmap = normaliser.precompiled_charsmap
        denormaliser.add_dummy_prefix = denormaliser.remove_extra_whitespaces = (
            denormaliser.escape_whitespaces
        ) = False

    path = write_model_variant(tmp_path, configure_normaliser)
    rng = random.Random(3)
    model = read_piece_model(path)
    reference = SentencePieceProcessor(model_file=path)
    # Synthetic fuzz input: combining marks, compatibility forms, control characters and unusual whitespace.
    fragment_pools = [
        FRAGMENTS,
        [*" ab-▁"],
        [*" Aeﬁ①¨ｶﾞﷺ𝐀\0\x01\u0301\u0302\u0323\u1100\u1161\u11a8\u200b\u3000"],
    ]
    texts = [
        "".join(rng.choices(fragment_pools[n % 3], k=rng.randint(0, 12)))
        for n in range(3000)
    ]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(1)
    encoded_rows = sorted(encode_documents(documents_df, model, decode=True).collect())
    assert [row.ids for row in encoded_rows] == reference.encode(texts)
    assert [row.decoded for row in encoded_rows] == [
        reference.decode(row.ids) for row in encoded_rows
    ]

    decoder = DecodingTransducer(model)
    prefix_ids = [0, 1, *map(reference.piece_to_id, ["▁", "▁▁", "▁the", "<0x20>"])]
    for ids in (rng.choices(prefix_ids, k=rng.randint(0, 5)) for _ in range(500)):
        assert decoder.decode(np.array(ids, int)) == reference.decode(ids)


def test_rejects_unsupported_model(tmp_path):
    with pytest.raises(ValueError, match="supported"):
        read_piece_model(
            write_model_variant(
                tmp_path, lambda model: model.trainer_spec.ClearField("byte_fallback")
            )
        )


def test_document_encoding_matches_sentencepiece_and_round_trips(
    spark, small_dir, tmp_path
):
    rows = EDGE_CASE_ROWS + read_sample_rows(small_dir)
    reference = SentencePieceProcessor(
        model_file=str(vocabulary_file(PIECE_MODEL_FILE))
    )
    encoded_rows = sentence_piece_ids(spark, write_corpus(tmp_path, rows)).collect()
    assert Counter(
        (row.doc_id, row.decoded, *row.ids) for row in encoded_rows
    ) == Counter(
        (doc_id, text or "", *reference.encode(text or "")) for doc_id, text in rows
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in encoded_rows)


def test_decoding_skips_nulls_and_control_pieces(spark):
    model = read_piece_model(vocabulary_file(PIECE_MODEL_FILE))
    rows = [
        (1, None, "x"),
        (2, [], "x"),
        (None, [1, model.pieces["▁the"], None, 2], "x"),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>, text string"), model
    )
    assert dict(decoded_df.collect()) == {1: "", 2: "", None: "the"}
