"""Inference and training for a binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

With tags 0 and 1, a tag sequence's score is the sum of the ``potentials`` of tokens tagged 1, plus ``coupling``
for each adjacent pair of them. Any 2 x 2 transition matrix reduces to this form, given a bias and features
for a sequence's first and last token. Sequences are concatenated in one array; ``is_first`` marks their starts.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Probabilities saturate beyond this potential; clipping to it keeps products of odds finite.
_MAX_LOG_ODDS = 50
_LBFGS_HISTORY_SIZE = 8


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` for all ``t``, from an initial state of 0.

    Two steps compose into one of the same form, so merging adjacent steps halves the problem. This prefix
    scan does linear work in a logarithmic number of array operations, for sequences of any length.
    """
    if len(a) < 2:
        return b.copy()
    (a0, a1), (b0, b1), (c0, c1) = (
        (values[:-1:2], values[1::2]) for values in (a, b, c)
    )
    scale = c1 * b0 + 1
    x = np.empty_like(b)
    x[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) / scale, (a1 * b0 + b1) / scale, (c1 * a0 + c0) / scale
    )
    x_prev = np.append(0, x[1:-1:2])
    x[::2] = (a[::2] * x_prev + b[::2]) / (c[::2] * x_prev + 1)
    return x


@dataclass(frozen=True)
class ForwardBackward:
    """Per-token odds of tag 1: unary (``alone``), given the prefix (``forward``) and the suffix (``backward``)."""

    alone: np.ndarray
    link: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    @classmethod
    def run(
        cls, potentials: np.ndarray, coupling: float, is_first: np.ndarray
    ) -> "ForwardBackward":
        """Run the forward and backward passes over all sequences."""
        unary_odds = np.exp(np.clip(potentials, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        transition = np.where(is_first, 1.0, np.exp(coupling))
        ones = np.ones_like(unary_odds)
        backward = _solve_recurrence(
            (unary_odds * np.roll(transition, -1))[::-1], unary_odds[::-1], ones
        )[::-1]
        return cls(
            unary_odds,
            transition,
            _solve_recurrence(unary_odds * transition, unary_odds, ones),
            backward,
        )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token."""
        odds = self.forward * self.backward / self.alone
        return odds / (1 + odds)

    def pair_marginals(self) -> np.ndarray:
        """Return the probability that both tokens have tag 1, for each adjacent pair in the array."""
        forward = self.forward[:-1]
        backward = self.backward[1:]
        joint_weight = forward * self.link[1:] * backward
        return joint_weight / (1 + forward + backward + joint_weight)

    def log_partition(self) -> float:
        """Return the log partition function: the log of the total weight of all tag sequences."""
        return np.log1p(self.forward).sum()


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    max_steps: int,
) -> np.ndarray:
    """Minimize a convex function with L-BFGS and return the weights. ``loss`` returns its value and gradient."""
    weights = np.zeros(n_weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = loss(weights)
    for _ in range(max_steps):
        step, alphas = -gradient, []
        for weight_delta, grad_delta in reversed(history):
            alphas.append(weight_delta @ step / (weight_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            weight_delta, grad_delta = history[-1]
            step *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
        else:
            step /= max(np.linalg.norm(gradient), 1)
        for (weight_delta, grad_delta), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            step += (
                alpha - grad_delta @ step / (weight_delta @ grad_delta)
            ) * weight_delta

        while (trial := loss(weights + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        weights = weights + step
        if value - trial[0] <= 1e-7 * abs(value):
            break
        history.append((step, trial[1] - gradient))
        value, gradient = trial
    return weights


def fit_linear_chain_crf(
    features: np.ndarray,
    tags: np.ndarray,
    is_first: np.ndarray,
    n_features: int,
    l2: float,
    max_steps: int = 60,
) -> tuple[np.ndarray, float]:
    """Return the feature weights and coupling that maximize the L2-regularized log-likelihood.

    ``features`` has one column of feature indices per token. A token's potential is the sum of their weights.
    """
    active_features, feature_indices = np.unique(features, return_inverse=True)
    has_previous = ~is_first[1:]
    n_positive_pairs = (tags[:-1] & tags[1:] & has_previous).sum()
    # Precondition by feature count so that rare and common features converge at a similar rate.
    scales = np.append(np.bincount(feature_indices.ravel()), tags.sum() + 1) ** -0.25

    def loss(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scaled_weights * scales
        potentials = weights[feature_indices].sum(axis=0)
        coupling = weights[-1]
        posterior = ForwardBackward.run(potentials, coupling, is_first)
        errors = np.tile(posterior.marginals() - tags, len(feature_indices))
        pair_error = posterior.pair_marginals()[has_previous].sum() - n_positive_pairs
        gradient = (
            np.append(np.bincount(feature_indices.ravel(), errors), pair_error)
            + l2 * weights
        )
        log_likelihood = (
            potentials[tags].sum()
            + coupling * n_positive_pairs
            - posterior.log_partition()
        )
        return l2 / 2 * (weights @ weights) - log_likelihood, gradient * scales

    fitted = minimize(loss, len(scales), max_steps) * scales
    weights = np.zeros(n_features)
    weights[active_features] = fitted[:-1]
    return weights, fitted[-1]
