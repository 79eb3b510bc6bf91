"""SentencePiece encoding and decoding of a corpus in a single pass without a shuffle.

Each worker compiles the model's transducer and runs the shortest-path search only for uncached words.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnhouse.llm.batches import cache_per_worker, iter_text_chunks
from kilnhouse.llm.corpus import document_id, select_id_and_text
from kilnhouse.llm.piece_normaliser import Normaliser
from kilnhouse.llm.piece_transducer import (
    DecodingTransducer,
    EncodingTransducer,
    PieceModel,
)
from kilnhouse.llm.tokens import SegmentEncoder, make_batch_encoder


def encode_documents(
    documents: DataFrame, model: PieceModel, decode: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and piece `ids`. With `decode`, add the `decoded` text and a `round_trip` match flag.

    Null or empty text produces no ids. Ties in path weight are broken by the longer final piece. A literal
    U+2581 decodes to a space, as in SentencePiece. Rows are encoded independently, including duplicates
    and rows with null ids. Other columns are ignored, and empty input produces empty output. Text
    modified by the model's normaliser decodes to its normalised form, so it does not round-trip exactly.
    """

    def build_codec() -> tuple[Normaliser, SegmentEncoder, DecodingTransducer]:
        transducer = EncodingTransducer(model)
        encoder = SegmentEncoder(
            transducer.cuts, make_batch_encoder(transducer.shortest_path)
        )
        return (
            Normaliser(model.character_map, model.collapses_spaces),
            encoder,
            DecodingTransducer(model),
        )

    get_codec = cache_per_worker(documents.sparkSession, build_codec)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normaliser, encoder, decoder = get_codec()
        for chunk in iter_text_chunks(batches):
            ids, offsets = encoder(normaliser(chunk["text"]))
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": pa.ListArray.from_arrays(offsets, ids.view(np.int32)),
            }
            if decode:
                decoded = _decode_batch(decoder, columns["ids"])
                columns |= {
                    "decoded": decoded,
                    "round_trip": pc.equal(decoded, chunk["text"]),
                }
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (
        ", decoded string, round_trip boolean" if decode else ""
    )
    return select_id_and_text(documents).mapInArrow(encode_partition, schema)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's `doc_id` and the `text` decoded from its `ids`.

    Nulls and control pieces produce no text, and invalid UTF-8 bytes decode to U+FFFD.
    An out-of-vocabulary id fails the job, since it means the ids came from a different model.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = DecodingTransducer(model)
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _decode_batch(decoder, batch["ids"]),
                }
            )

    ids = F.array_compact(F.coalesce("ids", F.array())).cast("array<int>")
    decoder_input = encoded.select(document_id().alias("doc_id"), ids.alias("ids"))
    return decoder_input.mapInArrow(decode_partition, "doc_id long, text string")


def _decode_batch(decoder: DecodingTransducer, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.values.to_numpy()
    return pa.array(
        [
            decoder.decode(flat_ids[start:end])
            for start, end in pairwise(ids.offsets.to_numpy())
        ],
        pa.string(),
    )
