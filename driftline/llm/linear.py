"""Linear models over hashed features, with sparse matrices for scoring on executors and training on a bounded sample."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from driftline.llm.arrays import (
    hash_to_buckets,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def indicators(
        cls, num_rows: int, features: Iterable[tuple[np.ndarray, np.ndarray]], bits: int
    ) -> SparseRows:
        """Build a binary feature matrix of shape ``(num_rows, 2**bits)`` from pairs of (row index, hash) arrays."""
        flat_indices = distinct(
            np.concatenate(
                [
                    rows << bits | hash_to_buckets(hashes, bits)
                    for rows, hashes in features
                ]
            )
        )
        offsets = np.searchsorted(flat_indices, np.arange(num_rows + 1) << bits)
        return cls(
            offsets,
            (flat_indices & (1 << bits) - 1).astype(np.int32),
            np.ones(len(flat_indices), np.float32),
        )

    @classmethod
    def stack(cls, parts: Iterable[SparseRows]) -> SparseRows:
        sizes, columns, values = map(
            np.concatenate,
            zip(*((part.sizes, part.columns, part.values) for part in parts)),
        )
        return cls(lengths_to_offsets(sizes), columns, values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: np.ndarray) -> SparseRows:
        sizes = self.sizes[rows]
        indices = concat_ranges(self.offsets[:-1][rows], sizes)
        return SparseRows(
            lengths_to_offsets(sizes), self.columns[indices], self.values[indices]
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def scaled(self, factors: np.ndarray) -> SparseRows:
        """Return a matrix with each column multiplied by its factor."""
        return SparseRows(
            self.offsets, self.columns, self.values * factors[self.columns]
        )

    def normalized(self) -> SparseRows:
        """Return a matrix with L2-normalized rows. All-zero rows are unchanged."""
        norms = np.sqrt(reduce_segments(np.add, self.values**2, self.offsets))
        return SparseRows(
            self.offsets,
            self.columns,
            self.values / np.where(norms, norms, 1).repeat(self.sizes),
        )

    def column_totals(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights.repeat(self.sizes), num_features
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model over sparse rows, with one column of ``weights`` and one entry of ``biases`` per output."""

    weights: np.ndarray
    biases: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        terms = self.weights.take(rows.columns, axis=0) * rows.values[:, None]
        return reduce_segments(np.add, terms, rows.offsets) + self.biases


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_linear_svm(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    cost: float = 1.0,
    tolerance: float = 0.05,
    max_sweeps: int = 12,
) -> LinearModel:
    """Fit one linear SVM per column of ``labels`` (1 or -1) using dual coordinate descent (Hsieh et al., 2008).

    Each SVM minimizes half the squared L2 norm of its weights, including the bias, plus ``cost`` times the total hinge
    loss. Each step optimizes one row's dual variable within ``[0, cost]``. Training stops early once no step in a
    sweep changes a margin by more than ``tolerance``.
    """
    weights = np.zeros((num_features, labels.shape[1]), np.float32)
    biases = np.zeros(labels.shape[1])
    duals = np.zeros(labels.shape)
    rng = np.random.default_rng(0)
    hessian_diag = reduce_segments(np.add, rows.values**2, rows.offsets) + 1
    for _ in range(max_sweeps):
        prev_duals = duals.copy()
        for row in rng.permutation(len(rows)).tolist():
            row_slice = slice(rows.offsets[row], rows.offsets[row + 1])
            columns = rows.columns[row_slice]
            values = rows.values[row_slice]
            active_weights = weights.take(columns, axis=0)
            gradient = labels[row] * (values @ active_weights + biases) - 1
            new_duals = np.minimum(
                np.maximum(duals[row] - gradient / hessian_diag[row], 0), cost
            )
            step = (new_duals - duals[row]) * labels[row]
            if step.any():
                weights[columns] = active_weights + values[:, None] * step.astype(
                    np.float32
                )
                biases += step
                duals[row] = new_duals
        if (np.abs(duals - prev_duals) * hessian_diag[:, None] <= tolerance).all():
            break
    return LinearModel(weights, biases)


def fit_logistic(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    ridge: float = 1e-4,
    steps: int = 200,
) -> LinearModel:
    """Fit logistic regression using Nesterov accelerated gradient descent. Rows must have an L2 norm of at most 1.

    Minimizes the mean log loss plus ``ridge`` times half the squared L2 norm of the weights, including the bias.
    """
    active_features, columns = np.unique(rows.columns, return_inverse=True)
    rows = SparseRows(rows.offsets, columns, rows.values)
    # With unit-norm rows and a bias term, the gradient of the mean log loss has a Lipschitz constant of at most 0.5.
    learning_rate = 1 / (0.5 + ridge)
    params = lookahead = np.zeros(len(active_features) + 1)
    for step in range(steps if len(rows) else 0):
        errors = (
            sigmoid(
                LinearModel(lookahead[:-1, None], lookahead[-1:]).margins(rows)[:, 0]
            )
            - labels
        ) / len(rows)
        gradient = (
            np.append(rows.column_totals(errors, len(active_features)), errors.sum())
            + ridge * lookahead
        )
        prev_params = params
        params = lookahead - learning_rate * gradient
        lookahead = params + step / (step + 3) * (params - prev_params)
    weights = np.zeros((num_features, 1), np.float32)
    weights[active_features, 0] = params[:-1]
    return LinearModel(weights, params[-1:])


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 50
) -> tuple[float, float]:
    """Fit the slope and intercept of a sigmoid that maps margins to the probability of label 1 (Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    ridge = 1e-2
    for _ in range(steps):
        probs = sigmoid(params @ design)
        gradient = design @ (weights * (probs - targets)) + ridge * params
        step = np.linalg.solve(
            design * (weights * probs * (1 - probs)) @ design.T + ridge * np.eye(2),
            gradient,
        )
        params -= step / max(1, np.abs(step).max())
    return float(params[0]), float(params[1])
