"""Tokenization, exact corpus word counts, and the word-to-symbol mapping for the language model.

Texts are ASCII-lowercased, split on whitespace, and terminated by one end token (the empty string).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnhouse.llm.batches import flatten, lengths_to_offsets, iter_text_chunks
from kilnhouse.session import materialize

END = ""
# Chunk size for tokenization and training. Tokenization holds several copies of a chunk in memory.
CHUNK_BYTES = 8 << 20
# Counting and scoring use larger batches: words repeat more within them, and more texts are processed in parallel.
SPAN_BYTES = 4 * CHUNK_BYTES
# Maximum number and byte length of the words whose counts are sent to tasks. All other counts are looked up by a join.
LISTED_WORDS, LISTED_BYTES = 1 << 17, 64


def tokenize_texts(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercased words followed by the end token."""
    # Splitting yields an empty token for trailing whitespace, and also for an empty text.
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, END, " ")
    )
    return pc.ascii_split_whitespace(terminated)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded texts: `places` holds concatenated indices into `words`, and `offsets` delimits the texts."""

    words: pa.Array
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        parts = [
            tokenize_texts(chunk["text"])
            for chunk in iter_text_chunks(
                [pa.record_batch({"text": texts})], CHUNK_BYTES
            )
        ]
        encoded = (
            pa.chunked_array([part.values for part in parts], pa.string())
            .dictionary_encode()
            .chunks
        )
        lengths = np.concatenate([part.value_lengths() for part in parts])
        return cls(
            encoded[-1].dictionary,
            np.concatenate([part.indices for part in encoded]),
            lengths_to_offsets(lengths),
        )


def word_counts(texts: DataFrame) -> DataFrame:
    """Return the exact `count` of each distinct `word` in the `text` column, materialized to scratch storage."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, SPAN_BYTES):
            tokens = Tokens.of(chunk["text"])
            yield pa.record_batch(
                {"word": tokens.words, "count": np.bincount(tokens.places)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class Lexicon:
    """Corpus totals, a vocabulary of the most frequent words, and a mapping from any word to a symbol.

    The end token and the most frequent words get dedicated symbols. All other words, seen or unseen, are hashed
    into the remaining symbols by prefix and suffix, which are good indicators of language and word class.
    """

    tokens: int
    distinct: int
    listed: pa.Array
    listed_counts: np.ndarray
    own_symbols: int
    all_symbols: int

    @classmethod
    def of(
        cls, counts: DataFrame, num_symbols: int, listed_words: int = LISTED_WORDS
    ) -> "Lexicon":
        # A histogram of a few hundred log-scale buckets gives the frequency threshold without sorting the words.
        bucket = F.floor(8 * F.log2("count"))
        histogram = sorted(
            counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect(),
            reverse=True,
        )
        histogram = np.array(histogram, np.int64).reshape(-1, 3)
        top_buckets = histogram[
            lengths_to_offsets(histogram[:, 1])[1:] <= listed_words, 0
        ].tolist()
        in_vocab = bucket.isin(top_buckets) & (F.octet_length("word") <= LISTED_BYTES)
        vocab = (
            counts.filter(in_vocab | (F.col("word") == END))
            .withColumn("is_word", F.col("word") != END)
            .toArrow()
        )
        vocab = vocab.sort_by(
            [("is_word", "ascending"), ("count", "descending"), ("word", "ascending")]
        )
        if not len(vocab):
            vocab = pa.table({"word": [END], "count": [0]})
        words = vocab["word"].combine_chunks().cast(pa.string())
        num_dedicated = min(len(vocab), num_symbols // 2)
        _, num_distinct, num_tokens = histogram.sum(axis=0).tolist()
        return cls(
            num_tokens,
            num_distinct,
            words,
            vocab["count"].to_numpy(),
            num_dedicated,
            num_symbols,
        )

    def ranks(self, words: pa.Array, top_k: int | None = None) -> np.ndarray:
        """Return each word's index in the vocabulary (limited to `top_k` entries if given), or -1 if absent."""
        return pc.index_in(words, self.listed[:top_k]).fill_null(-1).to_numpy()

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Map each word to its symbol. The end token is symbol 0."""
        symbols = self.ranks(words, self.own_symbols).copy()
        oov_indices = np.flatnonzero(symbols < 0)
        data, offsets = flatten(words)
        first = offsets[oov_indices]
        last = offsets[oov_indices + 1] - 1
        affix_hash = np.zeros(len(oov_indices), np.int64)
        for byte_offset in (first, np.minimum(first + 1, last), last):
            affix_hash = affix_hash * 1_000_003 + data[byte_offset]
        symbols[oov_indices] = self.own_symbols + affix_hash % 2_147_483_647 % (
            self.all_symbols - self.own_symbols
        )
        return symbols

    def symbol_masses(self, counts: DataFrame) -> np.ndarray:
        """Sum the add-one smoothed word counts per symbol. Each shared symbol gets an extra 1 for unseen words."""

        def sum_smoothed_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            masses = np.zeros(self.all_symbols, np.int64)
            for batch in batches:
                np.add.at(
                    masses, self.symbols(batch["word"]), batch["count"].to_numpy() + 1
                )
            yield pa.record_batch(
                {"symbol": np.arange(self.all_symbols), "mass": masses}
            )

        masses = (np.arange(self.all_symbols) >= self.own_symbols).astype(np.int64)
        for symbol, mass in (
            counts.mapInArrow(sum_smoothed_counts, "symbol long, mass long")
            .groupBy("symbol")
            .sum("mass")
            .collect()
        ):
            masses[symbol] += mass
        return np.maximum(masses, 1)
