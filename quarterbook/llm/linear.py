"""Sparse logistic regression on a sample that fits in one task.

Fitted by coordinate descent over an active set, following Friedman, Hastie and Tibshirani,
"Regularization Paths for Generalized Linear Models via Coordinate Descent" (2010).
"""

from typing import NamedTuple

import numpy as np

from quarterbook.llm.words import counts_to_offsets, concat_ranges, find_runs

_ROUNDS = 12
_SWEEPS_PER_ROUND = 8
_LEAST_ADMITTED = 64
_MAX_STEP_SIZE = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Postings(NamedTuple):
    """Inverted index of binary features: ``terms[i]`` occurs in ``rows[bounds[i]:bounds[i + 1]]``."""

    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray


def build_postings(terms: np.ndarray, counts: np.ndarray) -> Postings:
    """Build postings from 32-bit terms ordered by example, with ``counts[i]`` terms in example i."""
    entries = np.empty((len(terms), 2), "<u4")
    entries[:, 0] = np.repeat(np.arange(len(counts), dtype=np.uint32), counts)
    entries[:, 1] = terms
    entries.view("<u8").sort(axis=0)
    starts, lengths = find_runs(entries[:, 1])
    return Postings(
        entries[starts, 1], counts_to_offsets(lengths), entries[:, 0].astype(np.int32)
    )


class LinearModel(NamedTuple):
    """A fitted model: sorted terms, their weights, and the dense feature weights."""

    terms: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray

    def probabilities(self, postings: Postings, dense: np.ndarray) -> np.ndarray:
        """Predict each example's probability from its terms and dense features."""
        starts, ends = (
            postings.bounds[np.searchsorted(postings.terms, self.terms, side)]
            for side in ("left", "right")
        )
        rows = postings.rows[concat_ranges(starts, ends - starts)]
        term_margins = np.bincount(
            rows, np.repeat(self.weights, ends - starts), len(dense)
        )
        return sigmoid(dense @ self.dense_weights + term_margins)


def fit_logistic(
    postings: Postings,
    dense: np.ndarray,
    targets: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Fit on the ``train_mask`` examples, with an L1 ``penalty`` on terms and L2 on dense features.

    Term weights are non-negative, so no amount of benign text can cancel out a predictive term.
    """
    weights = np.zeros(len(postings.terms))
    dense_weights = np.zeros(dense.shape[1])
    margins = np.zeros(len(dense))
    sample_weights = train_mask.astype(float)

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        predicted = sigmoid(margins[rows])
        return sample_weights[rows] * (targets[rows] - predicted), sample_weights[
            rows
        ] * predicted * (1 - predicted)

    def update_dense_weights() -> None:
        residuals, curvature = compute_derivatives(slice(None))
        hessian = dense.T @ (dense * curvature[:, None]) + np.eye(dense.shape[1])
        step = np.linalg.solve(hessian, dense.T @ residuals - dense_weights)
        step /= max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)
        dense_weights[:] += step
        margins[:] += dense @ step

    def update_term_weight(term: int) -> None:
        rows = postings.rows[postings.bounds[term] : postings.bounds[term + 1]]
        residuals, curvature = compute_derivatives(rows)
        step = (residuals.sum() - penalty) / (curvature.sum() + 1e-9)
        step = max(min(step, _MAX_STEP_SIZE), -_MAX_STEP_SIZE, -weights[term])
        weights[term] += step
        margins[rows] += step

    def rank_candidate_terms() -> np.ndarray:
        residuals = compute_derivatives(slice(None))[0].astype(np.float32)
        gains = (
            np.add.reduceat(residuals[postings.rows], postings.bounds[:-1]) - penalty
        )
        candidates = np.flatnonzero((gains > 0) & (weights == 0))
        return candidates[
            np.argsort(
                -gains[candidates] / np.sqrt(np.diff(postings.bounds)[candidates])
            )
        ]

    active = np.empty(0, np.int64)
    for _ in range(_ROUNDS):
        for _ in range(_SWEEPS_PER_ROUND):
            for term in active.tolist():
                update_term_weight(term)
            update_dense_weights()
        active = active[weights[active] > 0]
        active = np.concatenate(
            (active, rank_candidate_terms()[: max(_LEAST_ADMITTED, len(active))])
        )
    return LinearModel(postings.terms[weights > 0], weights[weights > 0], dense_weights)
