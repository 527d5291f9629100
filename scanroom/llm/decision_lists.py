"""Ordered threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the rows that no earlier rule covers and pruned on the other
third, as in Fürnkranz and Widmer's incremental reduced error pruning (1994).
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """A predicate of the form `feature > value` or `feature <= value`."""

    feature: str
    is_above: bool
    value: float

    def holds(self, features: Mapping):
        """Evaluate the predicate on NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.value if self.is_above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features: Mapping):
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def first_matching_rule(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build one `CASE WHEN` expression that returns the first matching rule's text, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Features,
    is_target: np.ndarray,
    min_precision: float = 0.7,
    min_support: int = 3,
    max_thresholds: int = 4,
) -> list[Rule]:
    """Learn an ordered list of rules for the target class. Rows should be in random order.

    Learning stops at the first rule that covers fewer than `min_support` targets or falls below
    `min_precision`, overall or on its pruning set. Single-class input produces no rules.
    """
    rules = []
    uncovered = np.ones(len(is_target), bool)
    while (uncovered & is_target).any():
        rank_in_class = np.where(
            is_target,
            np.cumsum(uncovered & is_target),
            np.cumsum(uncovered & ~is_target),
        )
        prune_mask = uncovered & (rank_in_class % 3 == 0)
        unpruned = _grow_rule(
            features, is_target, uncovered & ~prune_mask, max_thresholds
        )
        if not unpruned:
            break
        # Choose the shortest prefix with the best score on the pruning set.
        scores = np.where(is_target, 1 - min_precision, -min_precision) * prune_mask
        prefixes = (Rule(unpruned[:size]) for size in range(1, len(unpruned) + 1))
        rule = max(
            prefixes, key=lambda rule: round(scores[rule.holds(features)].sum(), 6)
        )
        covered = uncovered & rule.holds(features)
        is_precise = all(
            is_target[mask].sum() >= min_precision * max(1, mask.sum())
            for mask in (covered, covered & prune_mask)
        )
        if is_target[covered].sum() < min_support or not is_precise:
            break
        # With the rule length chosen, refit its thresholds on all uncovered rows.
        rules.append(
            Rule(
                _grow_rule(features, is_target, uncovered, len(rule.thresholds))
                or unpruned
            )
        )
        uncovered &= ~rules[-1].holds(features)
    return rules


def _grow_rule(
    features: Features, is_target: np.ndarray, mask: np.ndarray, max_thresholds: int
) -> tuple[Threshold, ...]:
    """Greedily add the highest-gain threshold until the rule covers only targets."""
    thresholds: list[Threshold] = []
    while len(thresholds) < max_thresholds and not is_target[mask].all():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _find_best_thresholds(name, values[mask], is_target[mask])
        ]
        if not candidates:
            break
        thresholds.append(max(candidates, key=lambda candidate: candidate[:2])[2])
        mask = mask & thresholds[-1].holds(features)
    return tuple(thresholds)


def _find_best_thresholds(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> Iterator[tuple[float, float, Threshold]]:
    """Yield the FOIL gain, gap width and threshold of the best split in each direction.

    Rows within a margin of a split count against it, so a few outliers can't shift the split into
    a dense region.
    """
    distinct = np.unique(values)
    if len(distinct) < 2:
        return
    splits = (distinct[:-1] + distinct[1:]) / 2
    margin = values.std() * min(0.3, 30 / len(values))
    for is_above, sign in ((False, 1), (True, -1)):
        n_positive = np.searchsorted(
            np.sort(sign * values[is_target]), sign * splits - margin
        )
        n_negative = np.searchsorted(
            np.sort(sign * values[~is_target]), sign * splits + margin
        )
        precision = np.maximum(n_positive, 1) / np.maximum(n_positive + n_negative, 1)
        gains = n_positive * np.log(precision / is_target.mean())
        best = gains.argmax()
        if gains[best] > 0:
            gap = (distinct[best + 1] - distinct[best]) / values.std()
            yield round(gains[best], 6), gap, Threshold(
                name, is_above, float(splits[best])
            )
