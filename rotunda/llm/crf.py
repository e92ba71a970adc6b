"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

The score of a tag sequence is the sum of the feature weights of every tagged token, plus a
``coupling`` weight for every pair of adjacent tagged tokens. With only two tags, each forward or
backward message reduces to a single ratio.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from rotunda.llm.arrays import lengths_to_offsets, nonempty_row_starts

_MAX_LOG_ODDS = 50.0


@dataclass(frozen=True)
class Posterior:
    """Marginal probabilities that each token is tagged, and that it and its predecessor both are.

    Summing ``log_partition`` over a sequence gives that sequence's log partition function.
    """

    tagged: np.ndarray
    both_tagged: np.ndarray
    log_partition: np.ndarray


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, coupling: float
) -> Posterior:
    """Compute exact marginals from token scores for concatenated sequences of the given ``lengths``."""
    odds = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    pair_potential = np.exp(coupling)
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[lengths_to_offsets(lengths)] = True
    forward_messages = _propagate_messages(odds, is_boundary, pair_potential)
    backward_messages = _propagate_messages(
        odds[::-1], is_boundary[::-1], pair_potential
    )[::-1]
    forward_odds = odds * forward_messages
    marginals = forward_odds * backward_messages
    marginals /= 1 + marginals
    # Given a tagged token, its predecessor's odds are its forward odds times the pairwise potential.
    prev_odds = np.where(is_boundary[:-1], 0, np.roll(forward_odds, 1) * pair_potential)
    return Posterior(
        marginals, marginals * prev_odds / (1 + prev_odds), np.log1p(forward_odds)
    )


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
    l2: float,
) -> tuple[np.ndarray, float, float]:
    """Return the weights, bias and coupling that maximize the L2-regularized conditional likelihood.

    ``features`` has one column of feature indices per token.
    """
    used_features, features = np.unique(features, return_inverse=True)
    has_prev = np.ones(len(tags), bool)
    has_prev[nonempty_row_starts(lengths)] = False
    n_tagged_pairs = np.count_nonzero(tags & np.roll(tags, 1) & has_prev)
    # Precondition the problem by rescaling each parameter to offset its feature's frequency.
    feature_counts = np.append(np.bincount(features.ravel()), [len(tags), tags.sum()])
    scale = 1 / np.sqrt(l2 + feature_counts * (tags.sum() + 1) / (len(tags) + 2))

    def loss_and_gradient(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = scaled_params * scale
        scores = sum(params[row] for row in features) + params[-2]
        posterior = forward_backward(scores, lengths, params[-1])
        residuals = posterior.tagged - tags
        gradient = sum(np.bincount(row, residuals, len(params)) for row in features)
        gradient[-2:] = residuals.sum(), posterior.both_tagged.sum() - n_tagged_pairs
        nll = (
            posterior.log_partition.sum()
            - scores[tags].sum()
            - params[-1] * n_tagged_pairs
        )
        return nll + l2 / 2 * (params**2).sum(), (gradient + l2 * params) * scale

    params = minimize_lbfgs(loss_and_gradient, np.zeros(len(scale))) * scale
    weights = np.zeros(n_features, np.float32)
    weights[used_features] = params[:-2]
    return weights, float(params[-2]), float(params[-1])


def minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimize a convex loss with L-BFGS until the relative improvement is at most ``tolerance``.

    ``loss_fn`` returns the loss and its gradient.
    """
    (loss, gradient), history = loss_fn(params), []
    while gradient.any():
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(_dot(step, direction) / _dot(step, grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient, gradient * np.abs(gradient).max())
        )
        direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += step * (
                alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)
            )
        while not (trial := loss_fn(params - direction))[0] <= loss - 1e-4 * _dot(
            gradient, direction
        ):
            direction /= 2
        history = [*history[-7:], (-direction, trial[1] - gradient)]
        params, improvement, (loss, gradient) = (
            params - direction,
            loss - trial[0],
            trial,
        )
        if improvement <= tolerance * loss:
            break
    return params


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return np.einsum("i,i", left, right)


def _propagate_messages(
    odds: np.ndarray, is_boundary: np.ndarray, pair_potential: float
) -> np.ndarray:
    """Return each token's incoming message: the factor by which earlier tokens scale its odds.

    All tokens are updated at once, then only the successors of those that changed, until
    convergence. Influence decays quickly along the chain, so this takes a few iterations regardless
    of sequence length.
    """
    messages = np.where(
        is_boundary[:-1],
        1,
        pair_potential + (1 - pair_potential) / (1 + np.roll(odds, 1)),
    )
    stale_idx = np.flatnonzero(~is_boundary[:-1])
    while len(stale_idx):
        updated = pair_potential + (1 - pair_potential) / (
            1 + odds[stale_idx - 1] * messages[stale_idx - 1]
        )
        changed = np.abs(updated - messages[stale_idx]) > 1e-9 * updated
        messages[stale_idx] = updated
        stale_idx = stale_idx[changed] + 1
        stale_idx = stale_idx[~is_boundary[stale_idx]]
    return messages
