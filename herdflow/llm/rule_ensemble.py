"""Sparse rule ensembles (Friedman and Popescu, 2008) that compile to Spark column expressions.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of
thresholds. Lasso logistic regression then fits the rule weights, shrinking most of them to zero.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from herdflow.llm.logistic import fit_lasso_logistic, sigmoid

NUM_TREES = 40
MAX_DEPTH = 3
LEARNING_RATE = 0.5
MIN_LEAF_SIZE = 2
# Fractions of the examples and features sampled for each tree.
ROW_SAMPLE_FRACTION = 0.7
FEATURE_SAMPLE_FRACTION = 0.5

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Features | Column) -> np.ndarray | Column:
        """Return whether all conditions are met, given feature arrays or a struct column."""
        predicates = (
            features[name] > threshold if above else features[name] <= threshold
            for name, above, threshold in self.conditions
        )
        return reduce(and_, predicates)

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of label 1 as ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        penalty: float,
    ) -> "RuleEnsemble":
        """Train on weighted examples. A higher ``penalty`` selects fewer rules."""
        rules_by_mask = {}
        for rule in sorted(
            _generate_candidate_rules(features, labels),
            key=lambda rule: len(rule.conditions),
        ):
            mask = rule.holds(features)
            # Deduplicate rules with identical or complementary masks, keeping the shortest.
            rules_by_mask.setdefault((mask ^ mask[0]).tobytes(), rule)
        rules = list(rules_by_mask.values())
        masks = np.array([rule.holds(features) for rule in rules], bool).reshape(
            -1, len(labels)
        )
        intercept, coefficients = fit_lasso_logistic(
            masks.T, labels == 1, sample_weights, penalty
        )
        rule_weights = {
            rule: weight for rule, weight in zip(rules, coefficients.tolist()) if weight
        }
        return cls(intercept, rule_weights)

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a native Spark expression over a feature struct."""
        terms = (
            F.when(rule.holds(features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (f"{weight:+.2f} if {rule}" for rule, weight in ranked)
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _generate_candidate_rules(features: Features, labels: np.ndarray) -> Iterator[Rule]:
    """Fit gradient-boosted trees on the log loss and yield the path to each node as a rule."""
    rng = np.random.default_rng(0)
    logits = np.zeros(len(labels))
    for _ in range(NUM_TREES):
        row_mask = rng.random(len(labels)) < ROW_SAMPLE_FRACTION
        names = rng.permutation(list(features))[
            : 1 + int(len(features) * FEATURE_SAMPLE_FRACTION)
        ]
        sampled_features = {name: features[name][row_mask] for name in names.tolist()}
        for path, leaf_value in _grow_tree(
            sampled_features, (labels - sigmoid(logits))[row_mask], ()
        ):
            yield from (Rule(path[: depth + 1]) for depth in range(len(path)))
            # The log loss Hessian is at most 1/4, so four times the residual is a safe step.
            logits[Rule(path).holds(features)] += 4 * LEARNING_RATE * leaf_value


def _grow_tree(
    features: Features, residuals: np.ndarray, path: tuple[Condition, ...]
) -> Iterator[tuple[tuple[Condition, ...], float]]:
    """Grow a regression tree and yield each leaf's path and mean residual."""
    splits = [
        (*_find_best_split(values, residuals), name)
        for name, values in features.items()
    ]
    gain, threshold, split_feature = max(splits)
    if gain <= 1e-9:
        yield from [(path, residuals.mean())] if path else []
        return
    for above in (False, True):
        child_mask = (features[split_feature] > threshold) == above
        child_path = (*path, Condition(split_feature, above, threshold))
        if len(child_path) == MAX_DEPTH:
            yield child_path, residuals[child_mask].mean()
        else:
            child_features = {
                name: values[child_mask] for name, values in features.items()
            }
            yield from _grow_tree(child_features, residuals[child_mask], child_path)


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the gain and threshold of the split that most reduces squared error."""
    order = np.argsort(values)
    values, count = values[order], len(values)
    left_sizes = np.flatnonzero(np.diff(values)) + 1
    left_sizes = left_sizes[
        (left_sizes >= MIN_LEAF_SIZE) & (left_sizes <= count - MIN_LEAF_SIZE)
    ]
    if not len(left_sizes):
        return 0.0, 0.0
    left_sums = np.cumsum(residuals[order] - residuals.mean())[left_sizes - 1]
    gains = left_sums**2 * count / (left_sizes * (count - left_sizes))
    split_index = left_sizes[gains.argmax()]
    return float(gains.max()), float(values[split_index - 1] + values[split_index]) / 2
