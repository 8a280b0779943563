"""Decision lists: ordered, human-readable threshold rules that Spark can evaluate.

Rules are learned by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995). Each rule is grown on
two thirds of the uncovered examples and pruned on the remaining third. The examples it covers are then
removed from the training set.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, when


@dataclass(frozen=True)
class Threshold:
    """The predicate ``feature > value`` if ``above``, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Mapping[str, Column | np.ndarray]) -> Column | np.ndarray:
        """Evaluate the predicate on Spark columns or NumPy arrays."""
        return (
            features[self.feature] > self.value
            if self.above
            else features[self.feature] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that keeps or rejects rows satisfying all of its thresholds."""

    thresholds: tuple[Threshold, ...]
    keep: bool

    def covers(
        self, features: Mapping[str, Column | np.ndarray]
    ) -> Column | np.ndarray:
        """Return whether each row satisfies all thresholds."""
        return reduce(
            operator.and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return f"{'keep' if self.keep else 'reject'} if {' and '.join(map(str, self.thresholds))}"


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules in which the first match applies. Unmatched rows are kept."""

    rules: tuple[Rule, ...] = ()

    def decide(self, features: Mapping[str, Column]) -> Column:
        """Build a single CASE expression returning a struct of ``keep`` and the matching ``rule`` as text."""

        def make_decision(keep: bool, rule: str | None) -> Column:
            return struct(
                lit(keep).alias("keep"), lit(rule).cast("string").alias("rule")
            )

        case_expr = when(lit(False), make_decision(True, None))
        for rule in self.rules:
            case_expr = case_expr.when(
                rule.covers(features), make_decision(rule.keep, str(rule))
            )
        return case_expr.otherwise(make_decision(True, None))

    def __str__(self) -> str:
        return "\n".join([*map(str, self.rules), "keep otherwise"])


def _find_best_threshold(
    features: Mapping[str, np.ndarray], target: np.ndarray, mask: np.ndarray
) -> Threshold | None:
    """Return the threshold with the highest FOIL gain for the target class, midway between two observed values."""
    labels = target[mask]
    if labels.all() or not labels.any():
        return None
    best_gain, best_threshold = 1e-9, None
    for name, column in features.items():
        values, value_indices = np.unique(column[mask], return_inverse=True)
        if len(values) < 2:
            continue
        n_below = np.bincount(value_indices).cumsum()[:-1]
        n_positive_below = np.bincount(value_indices, labels).cumsum()[:-1]
        for above, n_covered, n_positive in (
            (False, n_below, n_positive_below),
            (True, len(labels) - n_below, labels.sum() - n_positive_below),
        ):
            gain = n_positive * np.log2(
                np.maximum(n_positive, 1) / n_covered / labels.mean()
            )
            split = gain.argmax()
            if gain[split] > best_gain:
                best_gain = gain[split]
                best_threshold = Threshold(
                    name, above, float(values[split] + values[split + 1]) / 2
                )
    return best_threshold


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, keep: bool, mask: np.ndarray
) -> Iterator[Rule]:
    """Greedily add thresholds until none has a positive gain, yielding the rule after each addition."""
    thresholds = ()
    while threshold := _find_best_threshold(features, labels == keep, mask):
        thresholds += (threshold,)
        mask = mask & threshold.holds(features)
        yield Rule(thresholds, keep)


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that reject examples labelled False. Examples must be shuffled; ties go to earlier features.

    A rule must cover at least ``min_support`` examples of its class with a precision of at least ``min_precision``.
    If no reject rule qualifies, a keep rule may be added to exclude positive examples from later rules.
    """
    rules, remaining = [], np.ones(len(labels), bool)
    holdout = np.arange(len(labels)) % 3 == 2

    def check_predictions(rule: Rule, mask: np.ndarray) -> np.ndarray:
        return labels[mask & rule.covers(features)] == rule.keep

    def score_on_holdout(rule: Rule) -> float:
        return (check_predictions(rule, remaining & holdout) - min_precision).sum()

    def learn_next_rule(keep: bool) -> Rule | None:
        pruned = max(
            _grow_rule(features, labels, keep, remaining & ~holdout),
            key=score_on_holdout,
            default=None,
        )
        if pruned is None:
            return None
        is_correct = check_predictions(pruned, remaining)
        return (
            pruned
            if is_correct.sum() >= min_support and is_correct.mean() >= min_precision
            else None
        )

    while rule := learn_next_rule(keep=False) or learn_next_rule(keep=True):
        rules.append(rule)
        remaining &= ~rule.covers(features)
    while rules and rules[-1].keep:
        rules.pop()
    return DecisionList(tuple(rules))
