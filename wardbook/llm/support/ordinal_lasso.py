"""Lasso regression with a cumulative logit link, for a sample that fits in memory.

P(grade > k) = sigmoid(features @ weights - thresholds[k]), with the weights shared across the
ascending thresholds. With two grades, this reduces to lasso logistic regression.
"""

import logging
from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 200
_NEW_FEATURES_PER_STEP = 24
_SWEEPS_PER_STEP = 30
_TOLERANCE = 1e-5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def dense_columns(self, column_indices: np.ndarray) -> np.ndarray:
        positions = np.full(self.shape[1], -1, np.int32)
        positions[column_indices] = np.arange(len(column_indices))
        entries = np.flatnonzero(positions[self.columns] >= 0)
        dense = np.zeros((self.shape[0], len(column_indices)))
        dense[self.rows[entries], positions[self.columns[entries]]] = self.values[
            entries
        ]
        return dense


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_ordinal_lasso(
    features: SparseMatrix,
    grades: np.ndarray,
    penalty: float,
    lowest_weight: float = -np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the thresholds and weights that minimise total log loss + `penalty` * sum(|weight|).

    Grades must start at 0, have no gaps and include at least two distinct values. Each Newton step
    optimises the active features plus the few inactive ones whose gradient most exceeds the penalty.
    """
    cum_counts = np.cumsum(np.bincount(grades))[:-1]
    thresholds = np.log(cum_counts / (len(grades) - cum_counts))
    weights = np.zeros(features.shape[1])
    scores = np.zeros(len(grades))
    for _ in range(_MAX_STEPS):
        p_above, p_below = map(
            sigmoid, _threshold_violations(thresholds, scores, grades)
        )
        gain = features.transposed_times(p_below - p_above)
        gain = np.where(weights == 0, np.abs(gain) if lowest_weight < 0 else gain, 0)
        candidates = np.argsort(-gain, kind="stable")[:_NEW_FEATURES_PER_STEP]
        active = np.union1d(
            np.flatnonzero(weights), candidates[gain[candidates] > penalty]
        )

        problem = _ActiveSetProblem(
            features.dense_columns(active), grades, penalty, lowest_weight
        )
        old_params = np.concatenate([thresholds, weights[active]])
        new_params = problem.improve(old_params)
        thresholds, weights[active] = np.split(new_params, [len(thresholds)])
        scores = problem.design @ weights[active]
        if problem.loss(new_params) > (1 - _TOLERANCE) * problem.loss(old_params):
            break
    else:
        log.warning("the lasso fit was still improving after %d steps", _MAX_STEPS)
    return thresholds, weights


def _threshold_violations(
    thresholds: np.ndarray, scores: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far each score is above its grade's upper threshold and below its lower one."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return scores - edges[grades + 1], edges[grades] - scores


class _ActiveSetProblem:
    """The subproblem over the active features. Its parameters are the thresholds, then the weights.

    A row's log loss is a logistic loss for each of its grade's thresholds, plus a barrier term on
    the gap between the two that keeps them ordered.
    """

    def __init__(
        self,
        design: np.ndarray,
        grades: np.ndarray,
        penalty: float,
        lowest_weight: float,
    ):
        self.design, self._grades = design, grades
        self._cuts = int(grades.max())
        self._inner_counts = np.bincount(grades)[1:-1]
        self._penalties = np.repeat([0, penalty], [self._cuts, design.shape[1]])
        self._lowest = np.repeat(
            [-np.inf, lowest_weight], [self._cuts, design.shape[1]]
        )

    def loss(self, params: np.ndarray) -> float:
        thresholds, weights = np.split(params, [self._cuts])
        gaps = np.diff(thresholds)
        if (gaps <= 0).any():
            return np.inf
        violations = _threshold_violations(
            thresholds, self.design @ weights, self._grades
        )
        barrier = -self._inner_counts @ np.log(-np.expm1(-gaps))
        return (
            np.logaddexp(0, violations).sum() + barrier + self._penalties @ abs(params)
        )

    def improve(self, params: np.ndarray) -> np.ndarray:
        """Take a proximal Newton step using coordinate descent and a backtracking line search."""
        gradient, hessian = self._quadratic(params)
        candidate = params.copy()
        for _ in range(_SWEEPS_PER_STEP):
            for k, row in enumerate(hessian):
                unpenalised = candidate[k] - gradient[k] / row[k]
                shrinkage = self._penalties[k] / row[k]
                updated = max(
                    unpenalised - min(max(unpenalised, -shrinkage), shrinkage),
                    self._lowest[k],
                )
                gradient += row * (updated - candidate[k])
                candidate[k] = updated
        loss = self.loss(params)
        for _ in range(30):
            if self.loss(candidate) < loss:
                return candidate
            candidate = (candidate + params) / 2
        return params

    def _quadratic(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        thresholds, weights = np.split(params, [self._cuts])
        p_above, p_below = map(
            sigmoid,
            _threshold_violations(thresholds, self.design @ weights, self._grades),
        )
        threshold_indices = np.arange(self._cuts)[:, None]
        is_upper = self._grades == threshold_indices
        is_lower = self._grades == threshold_indices + 1
        curvature = is_upper * (p_above * (1 - p_above)) + is_lower * (
            p_below * (1 - p_below)
        )

        gap_jacobian = np.diff(np.eye(self._cuts), axis=0)
        gap_slope = 1 / np.expm1(np.diff(thresholds))
        gap_hessian = (
            gap_jacobian.T * (self._inner_counts * gap_slope * (1 + gap_slope))
        ) @ gap_jacobian
        threshold_gradient = (
            is_lower @ p_below
            - is_upper @ p_above
            - (self._inner_counts * gap_slope) @ gap_jacobian
        )

        cross_block = -curvature @ self.design
        weight_block = (self.design.T * curvature.sum(axis=0)) @ self.design
        hessian = np.block(
            [
                [np.diag(curvature.sum(axis=1)) + gap_hessian, cross_block],
                [cross_block.T, weight_block],
            ]
        )
        gradient = np.concatenate(
            [threshold_gradient, (p_above - p_below) @ self.design]
        )
        return gradient, hessian + 1e-6 * np.eye(len(params))
