"""Test softmax against the textbook formula."""

from unittest.mock import patch

import numpy as np
import pytest

from kilnhouse.llm.softmax import SCORE_UNIT, Softmax


def make_softmax(logits, targets):
    return Softmax(
        (logits / SCORE_UNIT).astype(np.float32), targets, np.abs(logits).max()
    )


@pytest.mark.parametrize(
    ("centre", "spread"), [(0, 1), (-6, 0.1), (-8, 5), (-40, 1), (60, 10)]
)
def test_log_probabilities_and_gradients_match_formula_across_logit_ranges(
    centre, spread
):
    rng = np.random.default_rng(0)
    logits = rng.normal(centre, spread, (1000, 64))
    targets = rng.integers(0, 64, 1000)
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    softmax = make_softmax(logits, targets)
    assert (
        np.abs(softmax.log_probabilities - log_probs[np.arange(1000), targets]).max()
        < 3e-5
    )
    assert (
        np.abs(
            np.multiply(*softmax.errors()) - np.exp(log_probs) + np.eye(64)[targets]
        ).max()
        < 3e-5
    )


def test_extreme_logits_are_numerically_stable():
    softmax = make_softmax(np.array([[0, -1e5], [1e5, 0]]), np.array([0, 0]))
    assert softmax.log_probabilities.tolist() == [0, 0]


def test_near_normalized_logits_do_not_call_exp():
    with patch.object(np, "exp", side_effect=AssertionError):
        softmax = make_softmax(np.log([[0.9, 0.09, 0.01]]), np.array([1]))
    assert softmax.log_probabilities == pytest.approx(np.log([0.09]), abs=3e-5)
