"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the examples that no earlier rule covers and pruned on the other third, as
in Cohen, "Fast Effective Rule Induction" (1995). The result is a single human-readable CASE expression.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, when

from ordermill.llm.model_files import read_model, write_model

_COMPARISONS = {"<=": operator.le, ">": operator.gt}

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate that compares a named statistic to a threshold using "<=" or ">"."""

    statistic: str
    comparison: str
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return _COMPARISONS[self.comparison](value, self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Column) -> Column:
        """Return the text of the first rule matching the `statistics` struct, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            is_match = reduce(
                operator.and_,
                (
                    condition.holds(statistics[condition.statistic])
                    for condition in rule
                ),
            )
            case_expr = case_expr.when(is_match, " and ".join(map(str, rule)))
        return case_expr

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules to a new JSON file that can be reviewed and edited by hand."""
        write_model(
            spark,
            path,
            "decision list",
            [list(map(asdict, rule)) for rule in self.rules],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a decision list written by `save`."""
        stored_rules = read_model(spark, path, "decision list")
        return cls(
            tuple(
                tuple(Condition(**condition) for condition in rule)
                for rule in stored_rules
            )
        )


def _coverage_mask(
    rule: Sequence[Condition], statistics: Statistics, mask: np.ndarray
) -> np.ndarray:
    return reduce(
        operator.and_,
        (condition.holds(statistics[condition.statistic]) for condition in rule),
        mask,
    )


def _pick_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = float(low + high) / 2
    tolerance = (high - low) / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= tolerance and value < high
        ),
        float(low),
    )


def _find_best_condition(
    statistics: Statistics, is_target: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Return the condition with the highest information gain, breaking ties by the widest gap between values."""
    targets = is_target[mask]
    candidates = []
    for name, column in statistics.items():
        values, value_indices = np.unique(column[mask], return_inverse=True)
        if len(values) < 2:
            continue
        n_below = np.cumsum(np.bincount(value_indices))[:-1]
        positives_below = np.cumsum(np.bincount(value_indices, targets))[:-1]
        split_counts = {
            "<=": (positives_below, n_below),
            ">": (targets.sum() - positives_below, len(targets) - n_below),
        }
        for comparison, (positives, n_covered) in split_counts.items():
            gains = positives * np.log2(
                np.maximum(positives, 1) / n_covered / targets.mean()
            )
            split_index = gains.argmax()
            low, high = values[split_index : split_index + 2]
            score = gains[split_index], (high - low) / values.std()
            candidates.append(
                (score, Condition(name, comparison, _pick_round_threshold(low, high)))
            )
    (gain, _), best = max(
        candidates, key=operator.itemgetter(0), default=((0, 0), None)
    )
    return best if gain > 0 else None


def _grow_rule(
    statistics: Statistics, is_target: np.ndarray, mask: np.ndarray, max_conditions: int
) -> Rule:
    rule = ()
    while len(rule) < max_conditions and 0 < is_target[mask].sum() < mask.sum():
        condition = _find_best_condition(statistics, is_target, mask)
        if condition is None:
            break
        rule += (condition,)
        mask = _coverage_mask([condition], statistics, mask)
    return rule


def _prune_rule(
    rule: Rule, statistics: Statistics, is_target: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that minimizes errors on held-out examples."""

    def score_prefix(prefix: Rule) -> int:
        targets = is_target[_coverage_mask(prefix, statistics, mask)]
        return 2 * int(targets.sum()) - len(targets)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )


def learn_decision_list(
    statistics: Statistics,
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that cover the target examples, most general first.

    Training stops at the first rule that covers fewer than `min_support` remaining targets or has a precision
    below `min_precision`. The list is empty unless both classes are present.
    """
    is_holdout = np.arange(len(is_target)) % 3 == 2
    remaining = np.ones(len(is_target), bool)
    rules = []
    while unpruned_rule := _grow_rule(
        statistics, is_target, remaining & ~is_holdout, max_conditions
    ):
        rule = _prune_rule(unpruned_rule, statistics, is_target, remaining & is_holdout)
        covered = _coverage_mask(rule, statistics, remaining)
        if is_target[covered].sum() < max(
            min_support, min_precision * covered.sum(), 1
        ):
            break
        rules.append(rule)
        remaining = remaining & ~covered
    return DecisionList(tuple(rules))
