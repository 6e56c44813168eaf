"""A linear-chain conditional random field with two labels: boilerplate (0) and content (1)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 200
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LineCrf:
    """A CRF that scores a label sequence as ``features @ weights + bias`` per content line, plus transition scores."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, sequences: Sequence[tuple[np.ndarray, np.ndarray]], penalty: float = 1.0
    ) -> LineCrf:
        """Fit to ``(features, labels)`` sequences by maximum likelihood with an L2 ``penalty``."""
        lengths = np.array([len(labels) for _, labels in sequences])
        features, labels = (np.concatenate(arrays) for arrays in zip(*sequences))
        mask = np.arange(lengths.max()) < lengths[:, None]
        mean = features.mean(axis=0)
        std = features.std(axis=0) + 0.01
        scaled = np.column_stack([(features - mean) / std, np.ones(len(labels))])

        padded_labels = np.zeros(mask.shape, np.int64)
        padded_labels[mask] = labels
        observed_transitions = np.bincount(
            (2 * padded_labels[:, :-1] + padded_labels[:, 1:])[mask[:, 1:]], minlength=4
        )

        # AdaGrad over the emission weights, the bias and the four transition scores.
        parameters = np.zeros(scaled.shape[1] + 4)
        sum_squared_gradients = 1e-12
        for _ in range(_TRAINING_STEPS):
            emissions = np.zeros((*mask.shape, 2))
            emissions[mask, 1] = scaled @ parameters[:-4]
            content_probs, expected_transitions = compute_marginals(
                emissions, parameters[-4:].reshape(2, 2), mask
            )
            gradient = np.r_[
                (labels - content_probs[mask]) @ scaled,
                observed_transitions - expected_transitions.ravel(),
            ]
            gradient -= penalty * parameters
            sum_squared_gradients += gradient**2
            parameters += _LEARNING_RATE * gradient / np.sqrt(sum_squared_gradients)
        weights = parameters[:-5] / std
        return cls(
            weights, parameters[-5] - weights @ mean, parameters[-4:].reshape(2, 2)
        )

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the most likely labels for a document's lines using Viterbi decoding. Ties resolve to content."""
        if not len(features):
            return []
        first_emission, *remaining_emissions = (
            features @ self.weights + self.bias
        ).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        score_0 = 0.0
        score_1 = first_emission
        backpointers = []
        for emission in remaining_emissions:
            backpointers.append(
                (
                    score_1 + trans_10 >= score_0 + trans_00,
                    score_1 + trans_11 >= score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_1 + trans_10, score_0 + trans_00),
                max(score_1 + trans_11, score_0 + trans_01) + emission,
            )
        labels = [score_1 >= score_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on padded sequences to get per-line content probabilities and expected transition counts."""
    # edge_scores[s, t, a, b] scores the transition from label a at line t to label b at line t + 1.
    edge_scores = transitions + emissions[:, 1:, None, :]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for line in range(1, mask.shape[1]):
        path_scores = forward[:, line - 1, :, None] + edge_scores[:, line - 1]
        forward[:, line] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for line in reversed(range(1, mask.shape[1])):
        path_scores = edge_scores[:, line - 1] + backward[:, line, None, :]
        backward[:, line - 1] = (
            np.logaddexp(path_scores[..., 0], path_scores[..., 1]) * mask[:, line, None]
        )
    forward -= np.logaddexp.reduce(forward[:, 0] + backward[:, 0], axis=1)[
        :, None, None
    ]
    forward[~mask] = -np.inf
    log_edge_marginals = (
        forward[:, :-1, :, None] + edge_scores + backward[:, 1:, None, :]
    )[mask[:, 1:]]
    return np.exp(forward + backward)[..., 1], np.exp(log_edge_marginals).sum(axis=0)
