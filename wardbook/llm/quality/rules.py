"""RuleFit (Friedman and Popescu, 2008): generate rules from trees and select them with a lasso."""

import math
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.llm.support.ordinal_lasso import SparseMatrix, fit_ordinal_lasso, sigmoid

Sample = Mapping[str, np.ndarray]

_SUBSAMPLE_FRACTION = 0.7
_LEARNING_RATE = 0.3
_MIN_GAIN = 0.05


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Sample | Column) -> np.ndarray | Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of the conditions on the path from a tree's root to one of its nodes."""

    conditions: tuple[Condition, ...] = ()

    def holds(self, statistics: Sample | Column) -> np.ndarray | Column:
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def narrowed(self, condition: Condition) -> "Rule":
        """Return a copy with `condition` added, replacing any on that statistic and direction."""
        key = (condition.statistic, condition.above)
        other_conditions = [
            old for old in self.conditions if (old.statistic, old.above) != key
        ]
        return Rule(tuple(sorted([*other_conditions, condition])))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """Model the log odds of label 1 as the intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1 as a single expression over a struct of statistics."""
        terms = [F.lit(self.intercept)] + [
            F.when(rule.holds(statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [("always", self.intercept), *ranked]
        return "\n".join(f"{weight:+7.2f}  {rule}" for rule, weight in lines)


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum terms as a balanced tree to limit depth, since Spark traverses expressions recursively."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def fit_rule_ensemble(
    features: Sample, labels: np.ndarray, trees: int, depth: int, penalty: float
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels, falling back to the smoothed base rate if a class is absent."""
    n_positive = int(labels.sum())
    base_log_odds = math.log((n_positive + 1) / (len(labels) - n_positive + 1))
    rules = (
        _generate_candidate_rules(features, labels, base_log_odds, trees, depth)
        if 0 < n_positive < len(labels)
        else []
    )
    if not rules:
        return RuleEnsemble(base_log_odds, {})

    covered_rows = [
        np.flatnonzero(rule.holds(features)).astype(np.int32) for rule in rules
    ]
    rows = np.concatenate(covered_rows)
    columns = np.repeat(
        np.arange(len(rules), dtype=np.int32), list(map(len, covered_rows))
    )
    matrix = SparseMatrix(
        (len(labels), len(rules)), rows, columns, np.ones(len(rows), np.int8)
    )
    (threshold,), weights = fit_ordinal_lasso(
        matrix, labels, penalty * math.sqrt(len(labels))
    )
    nonzero_weights = {
        rule: weight for rule, weight in zip(rules, weights.tolist()) if weight
    }
    return RuleEnsemble(-float(threshold), nonzero_weights)


def _generate_candidate_rules(
    features: Sample, labels: np.ndarray, base_log_odds: float, trees: int, depth: int
) -> list[Rule]:
    """Extract rules from boosted trees, keeping the shortest of those that cover the same rows."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), base_log_odds)
    rules = set()
    for _ in range(trees):
        residuals = labels - sigmoid(log_odds)
        rows = np.flatnonzero(rng.random(len(labels)) < _SUBSAMPLE_FRACTION)
        for rule, step in _grow_tree(Rule(), rows, features, residuals, depth, rng):
            rules.add(rule)
            log_odds += _LEARNING_RATE * step * rule.holds(features)
    rules_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(rules, key=lambda rule: (len(rule.conditions), rule)):
        rules_by_coverage.setdefault(np.packbits(rule.holds(features)).tobytes(), rule)
    return list(rules_by_coverage.values())


def _grow_tree(
    parent_rule: Rule,
    rows: np.ndarray,
    features: Sample,
    residuals: np.ndarray,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[tuple[Rule, float]]:
    """Yield each descendant node's rule and its mean residual minus that of its parent."""
    if not depth or len(rows) < 2:
        return
    feature_subset = rng.permutation(list(features))[
        : math.ceil(len(features) / 2)
    ].tolist()
    splits = {
        name: _best_split(features[name][rows], residuals[rows])
        for name in feature_subset
    }
    best_feature = max(feature_subset, key=lambda name: splits[name][0])
    gain, threshold = splits[best_feature]
    if gain < _MIN_GAIN:
        return
    for above in (False, True):
        condition = Condition(best_feature, above, threshold)
        rule = parent_rule.narrowed(condition)
        child_rows = rows[condition.holds(features)[rows]]
        yield rule, residuals[child_rows].mean() - residuals[rows].mean()
        yield from _grow_tree(rule, child_rows, features, residuals, depth - 1, rng)


def _best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the largest reduction in squared error and the midpoint threshold that achieves it."""
    order = np.argsort(values)
    values = values[order]
    n_left = np.arange(1, len(order))
    left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    gains = (
        left_sums**2 / (n_left * (1 - n_left / len(order))) * (values[1:] > values[:-1])
    )
    best = gains.argmax()
    return float(gains[best]), float(values[best] + values[best + 1]) / 2
