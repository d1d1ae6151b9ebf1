"""A linear-chain conditional random field with two labels, 0 and 1.

A labelling's score is the sum of `features @ weights` over the items labelled 1, plus `coupling`
for each adjacent pair with the same label. With two labels, every forward or backward message is
a single log-odds value, and message passing is vectorised across all chains in a slice.
"""

from typing import NamedTuple

import numpy as np

from calltrail.llm.arrays import sigmoid
from calltrail.llm.training import minimise

_WEIGHT_PENALTY = 0.05
_COUPLING_PENALTY = 5.0


class Crf(NamedTuple):
    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> "Crf":
        """Maximise the L2-regularised likelihood of the labelled chains delimited by `offsets`."""
        non_initial = _non_initial_indices(offsets)
        n_agreements = np.count_nonzero(labels[non_initial] == labels[non_initial - 1])

        def gradient(params: np.ndarray) -> np.ndarray:
            crf = cls(params[:-1], params[-1])
            probs, agreement_probs = crf.marginals(features, offsets)
            return np.append(
                (probs - labels) @ features + _WEIGHT_PENALTY * crf.weights,
                agreement_probs.sum() - n_agreements + _COUPLING_PENALTY * crf.coupling,
            )

        params = minimise(gradient, features.shape[1] + 1)
        return cls(params[:-1], float(params[-1]))

    def marginals(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability of label 1 per item, and of equal labels per adjacent pair."""
        emissions = np.einsum("if,f->i", features, self.weights)
        lengths = np.diff(offsets)
        forward = self._sweep(emissions, offsets[:-1], lengths, 1)
        backward = self._sweep(emissions, offsets[1:] - 1, lengths, -1)
        non_initial = _non_initial_indices(offsets)
        left = forward[non_initial - 1]
        right = backward[non_initial]
        agreement_logits = (
            self.coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        return sigmoid(forward + backward - emissions), sigmoid(agreement_logits)

    def _sweep(
        self,
        emissions: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return each item's forward or backward log odds, starting the chains at `positions`."""
        logits = emissions.copy()
        for step in range(1, lengths.max(initial=0)):
            positions = positions[lengths > step]
            lengths = lengths[lengths > step]
            prev_logits = logits[positions]
            positions = positions + direction
            logits[positions] += np.logaddexp(prev_logits + self.coupling, 0)
            logits[positions] -= np.logaddexp(prev_logits, self.coupling)
        return logits


def _non_initial_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all items except the first in each chain."""
    has_predecessor = np.ones(offsets[-1] + 1, bool)
    has_predecessor[offsets] = False
    return np.flatnonzero(has_predecessor)
