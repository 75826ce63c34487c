"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees generate candidate rules, one per root-to-node path. Lasso selects a sparse
subset, which compiles to a single column expression, so scoring needs no Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from tillhouse.llm.logistic import fit_logistic

LEARNING_RATE = 0.3
ROW_SAMPLE_FRACTION = 0.7
FEATURE_SAMPLE_FRACTION = 0.5


class Condition(NamedTuple):
    """A threshold test on one feature: ``value > cut`` if ``above`` is true, otherwise ``value <= cut``."""

    statistic: str
    above: bool
    cut: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of NumPy arrays."""
        value = features[self.statistic]
        return value > self.cut if self.above else value <= self.cut


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as an expression over a struct of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.rules
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.2f} always"]
        for rule, weight in self.rules:
            conditions = (
                f"{name} {'>' if above else '<='} {threshold:.4g}"
                for name, above, threshold in rule
            )
            lines.append(f"{weight:+.2f} if {' and '.join(conditions)}")
        return "\n".join(lines)


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    lasso: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble to boolean labels. Empty input gives a model with no rules that always predicts 0.5."""
    if not len(labels):
        return RuleEnsemble(0.0, ())
    # Deduplicate rules that match the same rows, keeping the shortest.
    unique_rules: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_candidate_rules(features, labels, num_trees, max_depth), key=len
    ):
        unique_rules.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(unique_rules.values())
    rule_matrix = np.array(
        [_evaluate_rule(rule, features) for rule in rules], bool
    ).reshape(len(rules), len(labels))
    intercept, *weights = fit_logistic(rule_matrix.T, labels, lasso=lasso).tolist()
    selected = sorted(
        ((rule, weight) for rule, weight in zip(rules, weights) if weight),
        key=lambda pair: -abs(pair[1]),
    )
    return RuleEnsemble(intercept, tuple(selected))


def _generate_candidate_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, num_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Yield the decision paths of gradient-boosted trees, each fitted on a subsample of rows and features."""
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    for _ in range(num_trees):
        probabilities = 1 / (1 + np.exp(-log_odds))
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        in_sample = rng.random(len(labels)) < ROW_SAMPLE_FRACTION
        feature_names = rng.permutation(list(features))[
            : max(1, round(FEATURE_SAMPLE_FRACTION * len(features)))
        ].tolist()
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, in_node = nodes.pop()
            rows = np.flatnonzero(in_node & in_sample)
            split_features = {
                name: features[name][rows]
                for name in feature_names
                if len(path) < max_depth
            }
            if split := _find_best_split(
                split_features, residuals[rows], hessians[rows]
            ):
                for condition in (split, split._replace(above=False)):
                    yield (*path, condition)
                    nodes.append(
                        ((*path, condition), in_node & condition.holds(features))
                    )
            else:
                log_odds[in_node] += (
                    LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )


def _find_best_split(
    features: dict[str, np.ndarray], residuals: np.ndarray, hessians: np.ndarray
) -> Condition | None:
    """Return the highest-gain split, at the midpoint of two adjacent values, or None if no split reduces the loss."""
    best_split = None
    best_gain = residuals.sum() ** 2 / (hessians.sum() + 1) + 1e-9
    for name, values in features.items():
        unique_values, bin_indices = np.unique(values, return_inverse=True)
        left_residuals, left_hessians = (
            np.cumsum(np.bincount(bin_indices, weights))[:-1]
            for weights in (residuals, hessians)
        )
        gains = left_residuals**2 / (left_hessians + 1) + (
            residuals.sum() - left_residuals
        ) ** 2 / (hessians.sum() - left_hessians + 1)
        if gains.max(initial=0) > best_gain:
            index = gains.argmax()
            best_split = Condition(
                name, True, float(unique_values[index : index + 2].mean())
            )
            best_gain = gains[index]
    return best_split


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced binary tree to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
