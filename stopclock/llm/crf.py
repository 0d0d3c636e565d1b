"""A binary linear-chain conditional random field (CRF), vectorised over batches of chains.

A labelling's unnormalised log-probability is the sum of the unary scores of its positive (good)
lines, plus a coupling term for each adjacent pair with the same label. A line's score is linear in
its own features and those of the previous and next lines. With a bias feature, this can express any
2 x 2 transition matrix.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from stopclock.llm.batches import lengths_to_offsets, positions_within_segments


class ChainBatch:
    """A batch of chains, built from concatenated per-line ``features`` and each chain's length."""

    def __init__(self, features: np.ndarray, lengths: np.ndarray) -> None:
        positions = positions_within_segments(lengths)
        self.features = features
        self.followers = np.flatnonzero(positions > 0)
        self.ends = lengths_to_offsets(lengths)[1:][lengths > 0] - 1
        position_order = np.argsort(positions, kind="stable")
        # Line indices grouped by time step: the second line of every chain, then the third, etc.
        self.steps = np.split(position_order, np.cumsum(np.bincount(positions))[:-1])[
            1:
        ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    ``weights`` has one row per feature and columns for the current, previous and next line.
    """

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls, chains: ChainBatch, labels: np.ndarray, penalty: float, steps: int
    ) -> LinearChainCRF:
        """Fit to ``labels`` by maximum likelihood, with L2 regularisation strength ``penalty``."""

        def build_model(params: np.ndarray) -> LinearChainCRF:
            return cls(params[:-1].reshape(-1, 3), float(params[-1]))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(params).loss(chains, labels)
            return loss + penalty * (params @ params) / 2, gradient + penalty * params

        return build_model(
            _minimise_lbfgs(
                objective, np.zeros(3 * chains.features.shape[1] + 1), steps
            )
        )

    def scores(self, chains: ChainBatch) -> np.ndarray:
        contributions = chains.features @ self.weights
        next_idx = chains.followers
        scores = contributions[:, 0].copy()
        scores[next_idx] += contributions[next_idx - 1, 1]
        scores[next_idx - 1] += contributions[next_idx, 2]
        return scores

    def marginals(self, chains: ChainBatch) -> np.ndarray:
        """Return each line's marginal probability of a positive label, given its whole chain."""
        scores = self.scores(chains)
        forward, backward = self._forward_backward(chains, scores)
        return _sigmoid(forward + backward - scores)

    def loss(self, chains: ChainBatch, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights first, then coupling)."""
        scores = self.scores(chains)
        next_idx = chains.followers
        forward, backward = self._forward_backward(chains, scores)
        alpha = forward[next_idx - 1]
        beta = backward[next_idx]
        num_agreements = np.count_nonzero(labels[next_idx] == labels[next_idx - 1])
        log_partition = np.logaddexp(self.coupling, alpha).sum()
        log_partition += np.logaddexp(0, forward[chains.ends]).sum()

        errors = np.zeros((len(scores), 3))
        errors[:, 0] = _sigmoid(forward + backward - scores) - labels
        errors[next_idx - 1, 1], errors[next_idx, 2] = (
            errors[next_idx, 0],
            errors[next_idx - 1, 0],
        )
        agree_logits = (
            self.coupling + np.logaddexp(0, alpha + beta) - np.logaddexp(alpha, beta)
        )
        gradient = np.append(
            chains.features.T @ errors, _sigmoid(agree_logits).sum() - num_agreements
        )
        return (
            float(log_partition - scores @ labels - self.coupling * num_agreements),
            gradient,
        )

    def _forward_backward(
        self, chains: ChainBatch, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each line's forward and backward log-odds. Both include the line's own score."""

        def message(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(log_odds + self.coupling, 0) - np.logaddexp(
                log_odds, self.coupling
            )

        forward, backward = scores.copy(), scores.copy()
        for line_idx in chains.steps:
            forward[line_idx] += message(forward[line_idx - 1])
        for line_idx in reversed(chains.steps):
            backward[line_idx - 1] += message(backward[line_idx])
        return forward, backward


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search.

    In the standard notation, ``s`` is a parameter update and ``y`` the resulting gradient change.
    """
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(steps):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        s, y = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (s @ y) / (y @ y)
        for s, y in history:
            direction = direction + (alphas.pop() - y @ direction / (s @ y)) * s

        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if direction @ (trial[1] - gradient) <= 0:
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
