"""Score documents with a gated recurrent language model trained on the corpus itself.

A word's probability is P(symbol | preceding text), predicted by the network, times P(word | symbol),
estimated from counts with add-one smoothing. Every word therefore has its own probability,
however large the vocabulary, while the network stays small enough to send to every task.

Training reads every document and runs in rounds: each task trains a copy of the network on its
partition of the round's documents, and the weights are averaged (McDonald et al., "Distributed Training
Strategies for the Structured Perceptron", 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kilnhouse.llm.batches import lengths_to_offsets, iter_text_chunks
from kilnhouse.llm.corpus import select_id_and_text
from kilnhouse.llm.gated_network import (
    GatedNetwork,
    AdaGradTrainer,
    NetworkShape,
    initial_weights,
)
from kilnhouse.llm.words import (
    CHUNK_BYTES,
    LISTED_WORDS,
    SPAN_BYTES,
    Lexicon,
    Tokens,
    tokenize_texts,
    word_counts,
)
from kilnhouse.session import materialize

# Weights and logarithms are summed in fixed point with these units, so results do not depend on task order.
_WEIGHT_UNIT, _LOG_UNIT = 2.0**-20, 2.0**-32

# One pass over the texts yields two row types: per-document scores, and postings for words not listed in the lexicon.
_PARTIAL_SCORE_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_listed": pa.int64(),
        "listed_logs": pa.float64(),
        "symbol_logs": pa.float64(),
        "unlisted": pa.list_(
            pa.struct({"word": pa.string(), "rows": pa.list_(pa.int64())})
        ),
    }
)
# Most unlisted words occur once or twice, so with one row per word the row overhead would exceed the data.
_WORDS_PER_ROW = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Each epoch splits the documents across `rounds`. Each update uses `lanes` sequences of `window` tokens."""

    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    rounds: int = 3
    window: int = 16
    lanes: int = 256
    learning_rate: float = 0.2
    listed_words: int = LISTED_WORDS
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    lexicon: Lexicon
    masses: np.ndarray
    shape: NetworkShape
    weights: np.ndarray


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on every row, including duplicates. Empty input gives a uniform distribution over symbols."""
    texts = select_id_and_text(documents)
    counts = word_counts(texts)
    lexicon = Lexicon.of(counts, config.shape.symbols, config.listed_words)
    masses = lexicon.symbol_masses(counts)
    weights = initial_weights(config.shape, masses, config.seed)
    for round_idx in range(config.epochs * config.rounds):
        in_round = (
            F.pmod(F.xxhash64("doc_id"), config.rounds) == round_idx % config.rounds
        )
        weights = _train_round(
            texts.where(in_round),
            lexicon,
            weights,
            config,
            config.learning_rate / (1 + round_idx),
        )
    return LanguageModel(counts, lexicon, masses, config.shape, weights)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (seen in training) and two log10 probabilities of its text.

    `score` comes from the model and `base_score` from a unigram baseline with add-one smoothing. Null, empty
    or blank text is scored as just the end token. Rows are scored independently, including duplicates and
    null ids. Other columns are ignored; empty input gives empty output.
    """
    partial_scores = materialize(_compute_partial_scores(documents, model))
    log_count = F.rint(F.log10(F.col("count") + 1) / _LOG_UNIT).cast("long")
    unlisted_scores = (
        partial_scores.select(F.inline("unlisted"))
        .join(model.counts.hint("shuffle_hash"), "word")
        .select(log_count.alias("log"), "rows")
        .select("log", F.explode("rows").alias("row"))
        .groupBy("row")
        .agg(
            F.count("*").alias("n_unlisted"),
            (F.sum("log") * _LOG_UNIT).alias("unlisted_logs"),
        )
    )
    log_count_sum = F.col("listed_logs") + F.zeroifnull("unlisted_logs")
    unigram_total = model.lexicon.tokens + model.lexicon.distinct + 1
    return (
        partial_scores.where(F.isnotnull("row"))
        .join(unlisted_scores, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_listed") + F.zeroifnull("n_unlisted")).alias("n_known"),
            (log_count_sum - F.col("n_tokens") * math.log10(unigram_total)).alias(
                "base_score"
            ),
            (log_count_sum + F.col("symbol_logs")).alias("score"),
        )
    )


def _train_round(
    texts: DataFrame,
    lexicon: Lexicon,
    weights: np.ndarray,
    config: TrainingConfig,
    learning_rate: float,
) -> np.ndarray:
    """Train a network per task and average them, weighted by update count. Only the average reaches the driver."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = AdaGradTrainer(
            GatedNetwork(config.shape, weights),
            config.window,
            config.lanes,
            learning_rate,
        )
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            trainer.learn(lexicon.symbols(tokenize_texts(chunk["text"]).values))
        if trainer.updates:
            deltas = np.rint(
                (trainer.network.weights.flat - weights) / _WEIGHT_UNIT
            ).astype(np.int64)
            updates = np.full(len(deltas), trainer.updates)
            yield pa.record_batch(
                {
                    "place": np.arange(len(deltas)),
                    "move": deltas * updates,
                    "updates": updates,
                }
            )

    task_deltas = texts.select("text").mapInArrow(
        train_partition, "place long, move long, updates long"
    )
    mean_deltas = (
        task_deltas.groupBy("place")
        .agg((F.sum("move") / F.sum("updates") * _WEIGHT_UNIT).alias("move"))
        .toArrow()
    )
    new_weights = weights.copy()
    new_weights[mean_deltas["place"].to_numpy()] += mean_deltas["move"].to_numpy()
    return new_weights


def _compute_partial_scores(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the map-side score terms. Each unlisted word is emitted once per chunk to avoid join key skew."""
    lexicon = model.lexicon
    shape = model.shape
    weights = model.weights
    log_masses = np.log10(model.masses)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = GatedNetwork(shape, weights)
        for chunk in iter_text_chunks(batches, SPAN_BYTES):
            tokens = Tokens.of(chunk["text"])
            ranks = lexicon.ranks(tokens.words)
            symbols = lexicon.symbols(tokens.words)
            counts = np.where(ranks < 0, 0, lexicon.listed_counts[ranks])
            network_log_probs = network.log_likelihoods(
                symbols[tokens.places], tokens.offsets
            ) / math.log(10)
            yield _build_partial_score_batch(
                row=chunk["row"],
                doc_id=chunk["doc_id"],
                n_tokens=np.diff(tokens.offsets),
                n_listed=_sum_per_document(tokens, np.sign(counts)),
                listed_logs=_sum_per_document(tokens, np.log10(counts + 1)),
                symbol_logs=network_log_probs
                - _sum_per_document(tokens, log_masses[symbols]),
            )
            yield _build_partial_score_batch(
                unlisted=_build_postings(tokens, ranks < 0, chunk["row"])
            )

    texts = select_id_and_text(documents, F.monotonically_increasing_id().alias("row"))
    return texts.mapInArrow(score_partition, from_arrow_schema(_PARTIAL_SCORE_SCHEMA))


def _build_partial_score_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    length = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(length, field.type))
            for field in _PARTIAL_SCORE_SCHEMA
        ],
        _PARTIAL_SCORE_SCHEMA,
    )


def _sum_per_document(tokens: Tokens, word_values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(word_values[tokens.places], tokens.offsets[:-1])


def _build_postings(
    tokens: Tokens, word_mask: np.ndarray, row_ids: pa.Array
) -> pa.ListArray:
    """Build a posting list (one row id per occurrence) for each word in `word_mask`, grouped into small batches."""
    positions = np.flatnonzero(word_mask[tokens.places])
    doc_idx = np.searchsorted(tokens.offsets, positions, side="right") - 1
    word_idx = tokens.places[positions]
    lengths = np.bincount(word_idx, minlength=len(word_mask))[word_mask]
    doc_idx_by_word = np.sort(word_idx.astype(np.int64) << 32 | doc_idx) & 0xFFFFFFFF
    occurrences = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), row_ids.take(doc_idx_by_word)
    )
    postings = pa.StructArray.from_arrays(
        [tokens.words.filter(word_mask), occurrences], ["word", "rows"]
    )
    return pa.ListArray.from_arrays(
        np.append(np.arange(0, len(postings), _WORDS_PER_ROW), len(postings)), postings
    )
