"""Decision lists learned by sequential covering, with rules grown and pruned as in IREP*.

See Cohen, "Fast Effective Rule Induction" (1995).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Features = Mapping[str, np.ndarray]

_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `feature > threshold` or `feature <= threshold`."""

    feature: str
    is_above: bool
    threshold: float

    def holds[Values: (np.ndarray, Column)](self, values: Values) -> Values:
        """Evaluate the condition on a NumPy array or Spark column of feature values."""
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row is classified by the first rule whose conditions all hold."""

    rules: tuple[Rule, ...] = ()

    @property
    def features(self) -> list[str]:
        """The sorted names of the features used by any rule."""
        return sorted({condition.feature for rule in self.rules for condition in rule})

    def first_match(self, get_column: Callable[[str], Column] = col) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            predicate = reduce(
                and_,
                [condition.holds(get_column(condition.feature)) for condition in rule],
            )
            case_expr = case_expr.when(predicate, " and ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    features: Features,
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that cover the target rows, fitting each on the rows not yet covered.

    The remaining rows are split into three folds. For each fold, a candidate rule is grown on the
    other two and pruned on that one. Candidates must cover at least `min_support` targets and reach
    `min_precision` both overall and on their pruning fold, and the highest-scoring one is added.
    The list is empty if there are no target rows.
    """
    rules: list[Rule] = []
    remaining = np.arange(len(is_target))
    while is_target[remaining].any():
        rows_by_class = remaining[np.argsort(is_target[remaining], kind="stable")]
        candidates = []
        for fold in range(_FOLDS):
            pruning_rows = rows_by_class[fold::_FOLDS]
            grown_rule = _grow_rule(
                features, is_target, np.setdiff1d(remaining, pruning_rows)
            )
            if not grown_rule:
                continue
            rule = _prune_rule(grown_rule, features, is_target, pruning_rows)
            holdout_labels = is_target[
                _filter_covered_rows(rule, features, pruning_rows)
            ]
            covered_labels = is_target[_filter_covered_rows(rule, features, remaining)]
            is_precise = (
                holdout_labels.any()
                and min(holdout_labels.mean(), covered_labels.mean()) >= min_precision
            )
            if is_precise and covered_labels.sum() >= min_support:
                candidates.append(
                    (2 * covered_labels.sum() - len(covered_labels), -len(rule), rule)
                )
        if not candidates:
            break
        rules.append(max(candidates, key=lambda candidate: candidate[:2])[2])
        remaining = np.setdiff1d(
            remaining, _filter_covered_rows(rules[-1], features, remaining)
        )
    return DecisionList(tuple(rules))


def _filter_covered_rows(
    rule: Sequence[Condition], features: Features, rows: np.ndarray
) -> np.ndarray:
    for condition in rule:
        rows = rows[condition.holds(features[condition.feature][rows])]
    return rows


def _grow_rule(features: Features, is_target: np.ndarray, rows: np.ndarray) -> Rule:
    """Greedily add conditions until the rule covers only targets or no condition improves it."""
    rule: list[Condition] = []
    while 0 < is_target[rows].sum() < len(rows):
        condition = _find_best_condition(features, is_target, rows)
        if condition is None:
            break
        rule.append(condition)
        rows = _filter_covered_rows([condition], features, rows)
    return tuple(rule)


def _find_best_condition(
    features: Features, is_target: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest margin."""
    n_targets = is_target[rows].sum()
    best_condition, best_score = None, (1e-9, 0.0)
    for name, column in features.items():
        values, codes = np.unique(column[rows], return_inverse=True)
        if len(values) < 2:
            continue
        rows_below = np.bincount(codes).cumsum()[:-1]
        targets_below = np.bincount(codes, is_target[rows]).cumsum()[:-1]
        margins = np.diff(values) / column[rows].std()
        for is_above, n_covered, true_positives in (
            (False, rows_below, targets_below),
            (True, len(rows) - rows_below, n_targets - targets_below),
        ):
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / n_covered * len(rows) / n_targets
            )
            split = np.lexsort((margins, gains))[-1]
            if (gains[split], margins[split]) > best_score:
                best_score = (gains[split], margins[split])
                best_condition = Condition(
                    name, is_above, float(values[split : split + 2].mean())
                )
    return best_condition


def _prune_rule(
    rule: Rule, features: Features, is_target: np.ndarray, rows: np.ndarray
) -> Rule:
    """Return the shortest prefix of a rule with the best smoothed precision on held-out rows."""

    def laplace_precision(prefix: Rule) -> float:
        covered_labels = is_target[_filter_covered_rows(prefix, features, rows)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=laplace_precision
    )
