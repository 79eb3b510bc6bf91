"""Row-wise softmax using a fast approximation of exp.

NumPy's exp is not vectorised on ARM, whereas its arithmetic is on all platforms. exp(x) is therefore computed as
the (2, 2) Padé approximant of exp(x / 32), squared five times. A row's sum indicates whether its scores were close
enough to 0 for this; other rows fall back to NumPy's exp. Log-probabilities are accurate to within 0.00003 either way.
"""

import math

import numpy as np

# The approximant expects logits divided by this factor. Scaling a layer's weights is cheaper than scaling its scores.
SCORE_UNIT = 384
# Beyond this score the approximant tends back towards 1, so the row sum no longer reveals the error.
_MAX_SAFE_SCORE = 300
_LOWEST_TOTAL = math.exp(-2)
_HIGHEST_TOTAL = math.exp(6)
# Small enough for a block to stay in the CPU cache across all passes.
_BLOCK_VALUES = 1 << 15


class Softmax:
    """Computes `log_probabilities` for one target column per row. Requires `abs(scores * SCORE_UNIT) <= logit_bound`."""

    def __init__(self, scores: np.ndarray, targets: np.ndarray, logit_bound: float):
        self._chosen = targets + np.arange(0, scores.size, scores.shape[1])
        self.log_probabilities = scores.take(self._chosen) * SCORE_UNIT
        with np.errstate(over="ignore"):
            self._odds = _exponentials(scores.ravel()).reshape(scores.shape)
            self._totals = self._odds @ np.ones(scores.shape[1], scores.dtype)
        fallback_rows = np.flatnonzero(
            (self._totals < _LOWEST_TOTAL)
            | (self._totals > _HIGHEST_TOTAL)
            | (logit_bound > _MAX_SAFE_SCORE)
        )
        if len(fallback_rows):
            logits = scores.take(fallback_rows, axis=0) * SCORE_UNIT
            row_max = logits.max(axis=1)
            self._odds[fallback_rows] = exp_logits = np.exp(logits - row_max[:, None])
            self._totals[fallback_rows] = exp_logits.sum(axis=1)
            self.log_probabilities[fallback_rows] -= row_max
        self.log_probabilities -= np.log(self._totals)

    def errors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradient with respect to the logits, as unnormalised rows and a column of scale factors.

        This mutates internal state, so call it only once.
        """
        self._odds.reshape(-1)[self._chosen] -= self._totals
        return self._odds, (1 / self._totals)[:, None]


def _exponentials(scores: np.ndarray) -> np.ndarray:
    exp_logits = np.empty_like(scores)
    half, twelfth, one = (
        np.array(constant, scores.dtype) for constant in (1 / 2, 1 / 12, 1)
    )
    for start in range(0, len(scores), _BLOCK_VALUES):
        in_block = scores[start : start + _BLOCK_VALUES]
        out_block = exp_logits[start : start + _BLOCK_VALUES]
        np.subtract(in_block, half, out=out_block)
        out_block *= in_block
        out_block += twelfth
        np.divide(in_block, out_block, out=out_block)
        out_block += one
        for _ in range(5):
            np.square(out_block, out=out_block)
    return exp_logits
