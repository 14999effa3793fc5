"""A RuleFit quality classifier: a sparse ensemble of weighted rules (Friedman and Popescu, 2008).

Shallow boosted trees are trained on text statistics, and the path to each node becomes a
conjunctive rule. Lasso logistic regression fits the rule weights and sets most to zero. The rest
compile into one column expression, so the corpus is scored in the JVM, without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, lit, when

from garoa.llm.labelled import smoothed_base_rate, training_sample
from garoa.llm.text_stats import measure

# Features available to the rules, as SQL expressions over the ``text_stats`` columns.
STATISTICS = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "sentence_ends_per_word": "n_sentence_ends / greatest(n_words, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "bullet_line_share": "n_bullet_lines / greatest(n_lines, 1)",
    "ellipsis_line_share": "n_ellipsis_lines / greatest(n_lines, 1)",
}

_LEAF_ROWS, _SHRINKAGE = 5, 0.3


class Condition(NamedTuple):
    """A threshold predicate: ``statistic > cut`` if ``above``, otherwise ``statistic <= cut``."""

    statistic: str
    above: bool
    cut: float

    def holds(self, features):
        """Evaluate the predicate on a mapping of feature names to NumPy arrays or Spark columns."""
        value = features[self.statistic]
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _statistic_columns() -> dict[str, Column]:
    return {name: expr(sql).cast("double") for name, sql in STATISTICS.items()}


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the probability expression over ``measure`` columns, as in a quality ledger."""
        features = _statistic_columns()
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row's full text, treating null text as empty."""
        return measure(docs, "doc_id").select(
            "doc_id", self.probability().alias("score")
        )

    def describe(self) -> list[str]:
        """Return human-readable rules, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    num_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Train on the ``quality`` labels of at most ``max_rows`` documents; see ``training_sample``.

    Only the text statistics are collected to the driver. A higher ``penalty`` leaves fewer rules.
    With one class or no labels, the model has no rules and predicts the smoothed base rate.
    """
    sample = measure(
        training_sample(docs, labels, "quality", max_rows), "doc_id", "label"
    )
    table = sample.withColumns(_statistic_columns()).toArrow().sort_by("doc_id")
    features = {name: table[name].to_numpy() for name in STATISTICS}
    y = table["label"].to_numpy()
    base_rate = smoothed_base_rate(int(y.sum()), len(y))
    base_margin = math.log(base_rate / (1 - base_rate))

    # Deduplicate rules that match the same rows, keeping the shortest.
    unique_rules: dict[bytes, Rule] = {}
    for rule in sorted(
        _boosted_paths(features, y, base_margin, num_trees, max_depth), key=len
    ):
        unique_rules.setdefault(_evaluate_rule(rule, features).tobytes(), rule)
    if not unique_rules:
        return RuleEnsemble(base_margin, {})
    rules = list(unique_rules.values())
    rule_matrix = np.column_stack([_evaluate_rule(rule, features) for rule in rules])
    intercept, weights = _fit_lasso_logistic(rule_matrix, y, penalty)
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _boosted_paths(
    features: dict[str, np.ndarray],
    y: np.ndarray,
    base_margin: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Fit Newton-boosted trees, each on a random half of the features, and yield all node paths."""
    rng = np.random.default_rng(0)
    margins = np.full(len(y), base_margin)
    for _ in range(num_trees):
        sampled_features = rng.permutation(list(features))[
            : len(features) // 2
        ].tolist()
        probs = _sigmoid(margins)
        residuals, hessians = y - probs, probs * (1 - probs)
        nodes = [((), np.arange(len(y)))]
        while nodes:
            path, rows = nodes.pop()
            splits = [
                (
                    *_find_best_split(
                        features[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in (sampled_features if len(path) < max_depth else ())
            ]
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain <= 0:
                margins[rows] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for above in (False, True):
                condition = Condition(name, above, threshold)
                # A tighter threshold on the same feature and direction replaces the earlier one.
                rule = (
                    *(prev for prev in path if prev[:2] != condition[:2]),
                    condition,
                )
                nodes.append(
                    ((*path, condition), rows[condition.holds(features)[rows]])
                )
                yield rule


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the best split's gain and threshold, the midpoint between two adjacent values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_resid = np.cumsum(residuals[order])
    cum_hess = np.cumsum(hessians[order])
    idx = np.flatnonzero(values[1:] > values[:-1])
    idx = idx[(idx + 1 >= _LEAF_ROWS) & (len(values) - idx > _LEAF_ROWS)]
    if not len(idx):
        return 0.0, 0.0
    gains = cum_resid[idx] ** 2 / (cum_hess[idx] + 1) + (
        cum_resid[-1] - cum_resid[idx]
    ) ** 2 / (cum_hess[-1] - cum_hess[idx] + 1)
    best = idx[gains.argmax()]
    return gains.max() - cum_resid[-1] ** 2 / (cum_hess[-1] + 1), float(
        values[best : best + 2].mean()
    )


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, y: np.ndarray, penalty: float, max_iter: int = 200
) -> tuple[float, list[float]]:
    """Minimise the mean log-loss plus ``penalty`` times the L1 norm of the weights.

    Uses coordinate descent with proximal Newton steps (Friedman, Hastie and Tibshirani, 2010).
    Rows that match the same rules are aggregated, and each step also updates the intercept.
    """
    packed, group_ids = np.unique(
        np.packbits(rule_matrix, axis=1), axis=0, return_inverse=True
    )
    columns = np.unpackbits(packed, axis=1, count=rule_matrix.shape[1]).T.astype(float)
    freqs = np.bincount(group_ids) / len(y)
    positive_freqs = np.bincount(group_ids, y) / len(y)
    intercept = 0.0
    weights = np.zeros(len(columns))
    margins = np.zeros(len(freqs))
    for _ in range(max_iter):
        prev_params = np.append(weights, intercept)
        for j, column in enumerate(columns):
            probs = _sigmoid(margins)
            grad = freqs * probs - positive_freqs
            hess = freqs * np.maximum(probs * (1 - probs), 1e-5)
            weighted_mean = hess @ column / hess.sum()
            coord_hess = hess @ (column - weighted_mean) ** 2
            rho = coord_hess * weights[j] - grad @ (column - weighted_mean)
            target_weight = np.sign(rho) * max(abs(rho) - penalty, 0) / coord_hess
            step = np.clip(target_weight - weights[j], -1, 1)
            intercept_step = (
                np.clip(-grad.sum() / hess.sum(), -1, 1) - step * weighted_mean
            )
            weights[j] += step
            intercept += intercept_step
            margins += step * column + intercept_step
        if np.abs(np.append(weights, intercept) - prev_params).max() < 1e-5:
            break
    return float(intercept), weights.tolist()
