"""A linear-chain conditional random field (CRF) with two tags: outside (0) and inside (1) a span.

Sequences are concatenated along the token axis. ``features`` holds hashed feature indices with shape
``(num_templates, num_tokens)``, and ``start_mask`` marks the first token of each sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from driftline.llm.arrays import concat_ranges

# Beyond this score difference, the probability of the less likely tag is negligible at double precision.
_MAX_SCORE = 60.0
_RUN_TOKENS = 32


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission ``weights`` for the inside tag and ``transitions[a, b]`` scores from tag a to tag b.

    The first token of a sequence is treated as following an outside token.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def pair_marginals(
        self, features: np.ndarray, start_mask: np.ndarray
    ) -> np.ndarray:
        """Compute pairwise marginals with forward-backward: ``[a, b, i]`` is ``P(tag[i - 1] = a, tag[i] = b)``."""
        emissions = np.exp(
            self.weights[features]
            .sum(axis=0, dtype=float)
            .clip(-_MAX_SCORE, _MAX_SCORE)
        )
        potentials = np.exp(self.transitions)[:, :, None] * np.stack(
            [np.ones_like(emissions), emissions]
        )
        # Ignore the previous tag at sequence starts so that adjacent sequences are independent.
        potentials[1, :, start_mask] = potentials[0, :, start_mask]
        forward, backward = np.ones((2, 2, len(emissions)))
        forward[:, 1:] = _prefix_products(potentials[:, :, :-1])
        backward[:, :-1] = _prefix_products(potentials.transpose(1, 0, 2)[:, :, :0:-1])[
            :, ::-1
        ]
        potentials *= forward[:, None] * backward
        return potentials / potentials.sum(axis=(0, 1))

    def marginals(self, features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return the probability that each token is inside a span."""
        return self.pair_marginals(features, start_mask)[:, 1].sum(axis=0).clip(0, 1)


def fit_crf(
    features: np.ndarray,
    start_mask: np.ndarray,
    tags: np.ndarray,
    num_features: int,
    num_steps: int = 600,
    batch_size: int = 256,
    learning_rate: float = 0.5,
) -> LinearChainCRF:
    """Maximize the conditional likelihood of ``tags`` with AdaGrad on mini-batches of random token windows."""
    model = LinearChainCRF(np.zeros(num_features, np.float32), np.zeros((2, 2)))
    model.transitions[:, 1] = np.log((tags.sum() + 0.01) / (len(tags) - tags.sum() + 1))
    # Features seen on just one outside token would overfit. An infinite AdaGrad accumulator keeps their weights at zero.
    weight_sq_grads = np.where(
        sum(np.bincount(row, minlength=num_features) for row in features) > 1,
        1.0,
        np.inf,
    )
    weight_sq_grads[features[:, tags]] = 1
    transition_sq_grads = np.ones(2)
    grad_buffer = np.zeros(num_features)
    rng = np.random.default_rng(0)
    for _ in range(num_steps if len(tags) else 0):
        num_windows = min(batch_size, len(tags))
        starts = rng.integers(1 - _RUN_TOKENS, len(tags), num_windows)
        indices = concat_ranges(starts, np.full(num_windows, _RUN_TOKENS))
        indices = indices[(indices >= 0) & (indices < len(tags))]
        batch_features = features[:, indices].astype(np.int64)
        batch_tags = tags[indices].astype(np.int64)
        batch_start_mask = start_mask[indices] | (np.diff(indices, prepend=-2) != 1)
        expected = model.pair_marginals(batch_features, batch_start_mask)

        # Keep transitions to the outside tag at zero, since a span at the end of a sequence would not incur their score.
        observed = np.bincount(
            np.where(batch_start_mask, 0, np.roll(batch_tags, 1)), batch_tags, 2
        )
        grad = observed - expected[:, 1].sum(axis=1)
        transition_sq_grads += grad**2
        model.transitions[:, 1] += learning_rate * grad / np.sqrt(transition_sq_grads)

        batch_features = batch_features.ravel()
        np.add.at(
            grad_buffer,
            batch_features,
            np.tile(batch_tags - expected[:, 1].sum(axis=0), len(features)),
        )
        grad, grad_buffer[batch_features] = grad_buffer[batch_features], 0
        weight_sq_grads[batch_features] += grad**2
        model.weights[batch_features] += (
            learning_rate * grad / np.sqrt(weight_sq_grads[batch_features])
        )
    return model


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute normalized prefix products: ``[:, i]`` is a row of ones times matrices 0 to ``i``, scaled to sum to one.

    Uses a parallel scan over the last axis that multiplies adjacent pairs, giving linear work and logarithmic depth.
    """
    products = matrices.sum(axis=0)
    if matrices.shape[2] > 1:
        left = matrices[:, :, :-1:2]
        right = matrices[:, :, 1::2]
        even = matrices[:, :, 2::2]
        pairs = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, 1::2] = odd_products = _prefix_products(
            pairs / pairs.sum(axis=(0, 1))
        )
        odd_products = odd_products[:, : even.shape[2]]
        products[:, 2::2] = odd_products[0] * even[0] + odd_products[1] * even[1]
    return products / products.sum(axis=0)
