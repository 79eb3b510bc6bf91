"""Tests for the GRU against reference formulas, and the language model against unigram counts and held-out text."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kilnhouse.llm import gated_network
from kilnhouse.llm.batches import lengths_to_offsets
from kilnhouse.llm.gated_network import (
    GatedNetwork,
    AdaGradTrainer,
    NetworkShape,
    initial_weights,
)
from kilnhouse.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from kilnhouse.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    corpus,
    generate_text,
    read_sample_rows,
    split_words,
)

TINY_SHAPE = NetworkShape(hidden=3, classes=3, members=4)


def make_random_network():
    return GatedNetwork(
        TINY_SHAPE,
        np.random.default_rng(0).normal(0, 0.7, len(TINY_SHAPE.layers().flat)),
    )


def reference_log_likelihood(network, symbols):
    """Compute a sequence's log-likelihood one symbol at a time using the standard GRU equations."""
    weights = network.weights
    state = np.zeros(network.shape.hidden)
    log_likelihood = 0.0
    for symbol in symbols:
        class_index, member_index = divmod(symbol, network.shape.members)
        for layer, target in (
            (weights.classes, class_index),
            (weights.members[class_index], member_index),
        ):
            exp_logits = np.exp(layer @ [*state, 1])
            log_likelihood += math.log(exp_logits[target] / exp_logits.sum())
        input_proj = np.split(
            weights.from_input @ weights.embedding[symbol] + weights.gate_bias[:, 0], 3
        )
        hidden_proj = np.split(weights.from_state @ state, 3)
        update_gate, reset_gate = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in range(2)
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
    return log_likelihood


def tokenize(text):
    return [*split_words(ascii_lower(text)), ""]


def expected_base_metrics(text, counts):
    tokens = tokenize(text)
    smoothed_total = counts.total() + len(counts) + 1
    base_score = sum(
        math.log10((counts[token] + 1) / smoothed_total) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), base_score


@pytest.mark.parametrize("window_tokens", [1, 7, 10_000])
def test_scores_are_independent_of_window_size(monkeypatch, window_tokens):
    monkeypatch.setattr(gated_network, "SCORING_WINDOW_TOKENS", window_tokens)
    network = make_random_network()
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, TINY_SHAPE.symbols, length), 0]
        for length in (5, 0, 60, 5, 17)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences),
        lengths_to_offsets([len(sequence) for sequence in sequences]),
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, sequence) for sequence in sequences]
    )


def test_backpropagation_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    window = rng.integers(0, TINY_SHAPE.symbols, (6, 5))
    state = rng.normal(0, 0.5, (TINY_SHAPE.hidden, 5))
    loss, gradient, _ = network.backpropagate(window, state)
    perturbed_networks = (
        GatedNetwork(TINY_SHAPE, network.weights.flat + 1e-6 * unit_vector)
        for unit_vector in np.eye(len(gradient))
    )
    numerical_gradient = [
        (perturbed.backpropagate(window, state)[0] - loss) / 1e-6
        for perturbed in perturbed_networks
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_network_learns_long_range_dependency():
    shape = NetworkShape(hidden=8, classes=2, members=3)
    rng = np.random.default_rng(3)
    symbols = np.concatenate(
        [[first, 5, 5, 5, first + 2, 0] for first in rng.integers(1, 3, 12_000)]
    )
    trainer = AdaGradTrainer(
        GatedNetwork(shape, initial_weights(shape, np.bincount(symbols), 0)), 12, 8, 0.3
    )
    trainer.learn(symbols)
    correct_score, incorrect_score = (
        reference_log_likelihood(trainer.network, [1, 5, 5, 5, last, 0])
        for last in (3, 4)
    )
    assert correct_score > math.log(0.35) and incorrect_score < math.log(0.05)


def test_scores_match_reference_when_most_words_require_join(spark):
    training_rows = [*EDGE_CASE_ROWS[:21], (70, generate_text(9, 600))]
    model = train_language_model(
        corpus(spark, training_rows),
        TrainingConfig(TINY_SHAPE, rounds=1, listed_words=10),
    )
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    symbol_totals = Counter(range(model.lexicon.own_symbols, TINY_SHAPE.symbols))
    for word, symbol in zip(
        counts, model.lexicon.symbols(pa.array(list(counts))), strict=True
    ):
        symbol_totals[symbol] += counts[word] + 1

    def compute_expected_metrics(text):
        tokens = tokenize(text)
        symbols = model.lexicon.symbols(pa.array(tokens))
        emission_log_prob = sum(
            math.log10((counts[token] + 1) / symbol_totals[s])
            for token, s in zip(tokens, symbols, strict=True)
        )
        score = (
            reference_log_likelihood(GatedNetwork(TINY_SHAPE, model.weights), symbols)
            / math.log(10)
            + emission_log_prob
        )
        return *expected_base_metrics(text, counts), score

    actual = sorted(
        (str(row[0]), *row[1:])
        for row in score_documents(corpus(spark, EDGE_CASE_ROWS), model).collect()
    )
    expected = sorted(
        (str(doc_id), *compute_expected_metrics(text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], 1e-9), pytest.approx(row[4], 1e-5))
        for row in expected
    ]
    assert len(model.lexicon.listed) <= 11


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    texts = dict(read_sample_rows(medium_dir))
    scores = language_model_scores(spark, medium_dir).collect()
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    assert sorted(row.doc_id for row in scores) == sorted(texts)
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scores} == {counts.total()}
    for row in scores:
        expected = expected_base_metrics(texts[row.doc_id], counts)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, 1e-9
        )
    held_out_rows = [row for row in scores if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out_rows)
        / sum(row.n_tokens for row in held_out_rows)
        > 0.2
    )
