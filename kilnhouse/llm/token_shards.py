"""Storage for a tokenized corpus as wavelet matrix shards, which serve as both training data and an index.

A shard file is a single Zstandard frame with a checksum. All numbers are little-endian:

    header    "KILNWM01", then the document, distinct id and token counts (uint64 each)
    doc_ids   int64 per document
    lengths   int64 per document
    alphabet  uint32 per distinct id
    null_mask one byte per document, 1 if its id is null
    planes    the bit-planes, all the same size

Each task attempt writes to unique file names, and only files listed in the manifest are read.
Spark commits the manifest, so a failed or retried task cannot corrupt or duplicate a shard.
"""

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse.llm.batches import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    cache_per_worker,
    iter_text_chunks,
)
from kilnhouse.llm.bit_vector import BitVector
from kilnhouse.llm.corpus import select_id_and_text
from kilnhouse.llm.tokens import ID_TYPE, DocumentTokenizer, Encoder
from kilnhouse.llm.wavelet_matrix import WaveletMatrix
from kilnhouse.operators.numbering import with_running_totals
from kilnhouse.session import get_shuffle_partitions, written
from kilnhouse.sources.folder import Folder

SHARD_TOKENS = 1 << 21
_MAGIC, _HEADER = b"KILNWM01", "<8s3Q"


@dataclass(frozen=True)
class Shard:
    """A contiguous range of complete documents. Training code can load one with `from_bytes`, without Spark."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER,
            _MAGIC,
            len(self.doc_ids),
            len(self.tokens.alphabet),
            self.tokens.length,
        )
        sections = (
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            np.diff(self.offsets).astype("<i8"),
            self.tokens.alphabet.astype(ID_TYPE),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            *(plane.packed for plane in self.tokens.planes),
        )
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join([header, *sections])
        )

    @classmethod
    def from_bytes(cls, compressed: bytes) -> "Shard":
        reader = pa.BufferReader(zstandard.decompress(compressed))
        magic, num_docs, alphabet_size, num_tokens = struct.unpack(
            _HEADER, reader.read(struct.calcsize(_HEADER))
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        doc_ids, lengths, alphabet, null_mask = (
            np.frombuffer(reader.read(count * np.dtype(dtype).itemsize), dtype)
            for count, dtype in (
                (num_docs, "<i8"),
                (num_docs, "<i8"),
                (alphabet_size, ID_TYPE),
                (num_docs, bool),
            )
        )
        planes = np.frombuffer(reader.read(), np.uint8).reshape(
            WaveletMatrix.plane_count(alphabet_size), -1
        )
        tokens = WaveletMatrix(
            num_tokens, alphabet, [BitVector(plane) for plane in planes]
        )
        return cls(
            pa.array(doc_ids, mask=null_mask), lengths_to_offsets(lengths), tokens
        )


class TokenShards:
    """Reads and writes shards in a folder that must be accessible to Spark and `pyarrow.fs` on every executor."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._uri = (
            self._folder.filesystem.makeQualified(self._folder.hadoop_path())
            .toUri()
            .toASCIIString()
        )
        self._manifest = f"{self._folder.path}/manifest"

    def write(
        self,
        documents: DataFrame,
        tokenizer: DocumentTokenizer,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Tokenize and write all rows in ascending `doc_id` order. Raise `FileExistsError` if a manifest exists.

        Null or empty text encodes to just the end id. A shard ends after the document that brings it to
        `shard_tokens`, so documents are never split. Null ids sort first, and rows with duplicate ids are all
        written, ordered by text hash. Other columns are ignored, and empty input produces an empty manifest.
        """
        if self._folder.holds("manifest"):
            raise FileExistsError(self._manifest)
        self._folder.create()
        uri = self._uri
        get_encoder = cache_per_worker(self.spark, tokenizer.start)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, folder = FileSystem.from_uri(uri)
            for shard in _iter_shards(
                iter_text_chunks(batches), get_encoder(), shard_tokens
            ):
                file_name = f"{uuid.uuid4().hex}.wm"
                with filesystem.open_output_stream(f"{folder}/{file_name}") as file:
                    file.write(shard.to_bytes())
                doc_id_range = {
                    "first_doc_id": shard.doc_ids[:1],
                    "last_doc_id": shard.doc_ids[-1:],
                }
                yield pa.record_batch(
                    {
                        "file": [file_name],
                        **doc_id_range,
                        "n_tokens": [shard.tokens.length],
                    }
                )

        sort_keys = ("doc_id", F.xxhash64("text"))
        sorted_docs = (
            select_id_and_text(documents)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        files = sorted_docs.mapInArrow(
            write_partition,
            "file string, first_doc_id long, last_doc_id long, n_tokens long",
        )
        with written(
            files.withColumn("place", F.monotonically_increasing_id()), "shards"
        ) as entries:
            with_end_offsets = with_running_totals(
                entries, [F.col("place")], {"end": F.col("n_tokens")}
            )
            with_end_offsets.select(
                *files.columns, F.expr("end - n_tokens AS start")
            ).write.parquet(self._manifest)

    def manifest(self) -> DataFrame:
        """Return each shard's `file`, `first_doc_id`, `last_doc_id`, `n_tokens` and `start` offset in the corpus."""
        return self.spark.read.parquet(self._manifest)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the corpus, `n_tokens` and `ids` (little-endian uint32)."""

        def read_documents(shard: Shard, start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": to_binary_array(shard.tokens.decode(), shard.offsets),
            }

        return self._ask(
            self.manifest(),
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens(self, first: int, end: int) -> DataFrame:
        """Return the `token` at each corpus `position` in `[first, end)`, reading only the overlapping shards."""

        def read_tokens(shard: Shard, start: int) -> dict:
            positions = np.arange(
                max(first - start, 0), min(end - start, shard.tokens.length)
            )
            return {
                "position": start + positions,
                "token": shard.tokens.access(positions).astype(np.int64),
            }

        files = self.manifest().filter(
            (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > first)
        )
        return self._ask(files, read_tokens, "position long, token long")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus-wide `count` of each given `token`, using two rank queries per bit-plane and shard."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard, _: int) -> dict:
            return {
                "token": unique_tokens,
                "count": np.array(
                    [shard.tokens.count(token) for token in unique_tokens], np.int64
                ),
            }

        shard_counts = self._ask(
            self.manifest(), count_tokens, "token long, count long"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the corpus `position`, `doc_id` and in-document `offset` of every occurrence of a token id."""

        def find_occurrences(shard: Shard, start: int) -> dict:
            positions = shard.tokens.occurrences(token)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            offsets = positions - shard.offsets[doc_indices]
            return {
                "position": start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return self._ask(
            self.manifest(), find_occurrences, "position long, doc_id long, offset long"
        )

    def _ask(
        self, files: DataFrame, query_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        """Apply `query_fn` to each shard in `files`. Manifest rows are tiny, so the partition count is set explicitly."""
        uri = self._uri

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, folder = FileSystem.from_uri(uri)
            for entry in (row for batch in batches for row in batch.to_pylist()):
                with filesystem.open_input_file(f"{folder}/{entry['file']}") as file:
                    yield pa.record_batch(
                        query_fn(Shard.from_bytes(file.read()), entry["start"])
                    )

        num_partitions = max(1, min(files.count(), get_shuffle_partitions(self.spark)))
        return (
            files.select("file", "start")
            .repartitionByRange(num_partitions, "start")
            .mapInArrow(query_partition, schema)
        )


def _iter_shards(
    chunks: Iterable[pa.RecordBatch], encode: Encoder, shard_tokens: int
) -> Iterator[Shard]:
    pending, remaining_tokens = [], shard_tokens
    for chunk in chunks:
        ids, offsets = encode(chunk["text"])
        encoded = pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": to_binary_array(ids, offsets)}
        )
        while offsets[-1] - offsets[0] >= remaining_tokens:
            split_index = np.searchsorted(offsets, offsets[0] + remaining_tokens)
            yield _build_shard([*pending, encoded[:split_index]])
            encoded = encoded[split_index:]
            offsets = offsets[split_index:]
            pending = []
            remaining_tokens = shard_tokens
        pending.append(encoded)
        remaining_tokens -= offsets[-1] - offsets[0]
    if remaining_tokens < shard_tokens:
        yield _build_shard(pending)


def _build_shard(batches: list[pa.RecordBatch]) -> Shard:
    documents = pa.concat_batches(batches)
    ids, offsets = flatten(documents["ids"], ID_TYPE)
    return Shard(documents["doc_id"], offsets, WaveletMatrix.of(ids))
