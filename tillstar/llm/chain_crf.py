"""A linear-chain conditional random field (CRF) with binary labels, batched over sequences.

A label sequence scores the ``logit`` of each item labelled 1, plus ``transitions[a, b]`` for each
transition from a to b. Sequences are concatenated, and ``seq_lengths`` gives their lengths.
"""

from dataclasses import dataclass

import numpy as np

from tillstar.llm.arrays import concat_ranges
from tillstar.llm.lbfgs import minimize


@dataclass(frozen=True)
class Posterior:
    """Per-item marginals of label 1, expected transition counts and the log partition function."""

    marginals: np.ndarray
    transition_counts: np.ndarray
    log_partition: float


def forward_backward(
    logits: np.ndarray, transitions: np.ndarray, seq_lengths: np.ndarray
) -> Posterior:
    """Compute the posterior by marginalizing over all labellings of every sequence."""
    log_norms = np.logaddexp(0, logits)
    emissions = np.exp(np.column_stack([-log_norms, logits - log_norms]))
    potentials = np.exp(transitions)
    forward = _forward_filter(emissions, potentials, seq_lengths)
    backward = _forward_filter(emissions[::-1], potentials.T, seq_lengths[::-1])[::-1]

    dst = np.flatnonzero(concat_ranges(0, seq_lengths))
    pairwise = _normalize_matrices(
        forward[dst - 1, :, None] * potentials * backward[dst, None, :]
    )
    marginals = backward[:, 1].copy()
    marginals[dst] = pairwise[:, :, 1].sum(axis=1)
    scales = (forward[dst - 1] @ potentials * emissions[dst]).sum(axis=1)
    return Posterior(
        marginals, pairwise.sum(axis=0), log_norms.sum() + np.log(scales).sum()
    )


def fit_chain(
    features: np.ndarray, labels: np.ndarray, seq_lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature and transition weights by maximizing L2-regularized conditional likelihood."""
    dst = np.flatnonzero(concat_ranges(0, seq_lengths))
    observed_transitions = np.bincount(2 * labels[dst - 1] + labels[dst], minlength=4)
    observed = np.append(labels @ features, observed_transitions)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = forward_backward(
            features @ weights[:-4], weights[-4:].reshape(2, 2), seq_lengths
        )
        expected = np.append(
            posterior.marginals @ features, posterior.transition_counts
        )
        return posterior.log_partition - weights @ observed, expected - observed

    weights = minimize(objective, len(observed), penalty, tolerance=1e-3)
    return weights[:-4], weights[-4:].reshape(2, 2)


def _forward_filter(
    emissions: np.ndarray, potentials: np.ndarray, seq_lengths: np.ndarray
) -> np.ndarray:
    """Return each item's label distribution given its sequence up to and including that item.

    Computes prefix products of 2x2 matrices with a doubling scan, so the number of passes is
    logarithmic in the length of the longest sequence.
    """
    positions = concat_ranges(0, seq_lengths)
    products = (
        np.where(positions[:, None, None] > 0, potentials, 1.0) * emissions[:, None, :]
    )
    active, stride = np.flatnonzero(positions), 1
    while len(active):
        products[active] = _normalize_matrices(
            products[active - stride] @ products[active]
        )
        stride *= 2
        active = active[positions[active] >= stride]
    return products[:, 0] / products[:, 0].sum(axis=1, keepdims=True)


def _normalize_matrices(matrices: np.ndarray) -> np.ndarray:
    return matrices / (matrices.reshape(-1, 4) @ np.ones(4))[:, None, None]
