"""A generalized additive model with pairwise interactions, trained by cyclic boosting.

The log odds are an intercept plus one lookup per term, where a term is a feature or a pair of
features. Boosting cycles through the terms, fitting a shallow tree over each term's bins and adding
it to the lookup table. Pairs are then selected by the gain of such a tree on the residuals.
See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions".
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    Training stops early once a cycle lowers the mean log loss by less than ``tolerance``.
    ``ridge`` is the L2 penalty, which shrinks leaves with few samples.
    """

    tolerance: float = 1e-4
    max_cycles: int = 500
    learning_rate: float = 0.05
    tree_depth: int = 2
    bins: int = 64
    pairs: int = 6
    pair_bins: int = 16
    ridge: float = 2.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two features, with one axis of bins per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(bin_edges, rows[:, i])
            for i, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and lookup tables. Model size is independent of training set size."""

    intercept: float
    terms: Sequence[Term]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _logistic(log_odds)

    def to_json(self) -> str:
        """Serialize the model to JSON for inspection or for scoring later batches."""
        terms = [[term.features, term.edges, term.table] for term in self.terms]
        return json.dumps(
            {"intercept": self.intercept, "terms": terms}, default=np.ndarray.tolist
        )

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        """Deserialize a model written by ``to_json``."""
        model_dict = json.loads(text)
        terms = [
            Term(tuple(features), tuple(map(np.array, edges)), np.array(table))
            for features, edges, table in model_dict["terms"]
        ]
        return cls(model_dict["intercept"], terms)


def fit(
    rows: np.ndarray, labels: np.ndarray, settings: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model by minimizing log loss on labels in [0, 1]. With no rows, it predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(labels) == 0:
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)

    def init_term(features: tuple[int, ...], num_bins: int) -> Term:
        quantiles = np.linspace(0, 1, num_bins + 1)[1:-1]
        edges = tuple(np.unique(np.quantile(rows[:, i], quantiles)) for i in features)
        return Term(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def fit_next_tree(term: Term, cells: np.ndarray) -> tuple[np.ndarray, float]:
        predicted = _logistic(log_odds)
        neg_gradient, hessian = (
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in (labels - predicted, predicted * (1 - predicted))
        )
        steps = _fit_tree(neg_gradient, hessian, settings.tree_depth, settings.ridge)
        return steps, float((steps * neg_gradient).sum())

    def boost(terms: list[Term]) -> list[Term]:
        term_cells = [(term, term.cells(rows)) for term in terms]
        for _ in range(settings.max_cycles):
            cycle_gain = 0.0
            for term, cells in term_cells:
                steps, gain = (
                    settings.learning_rate * value
                    for value in fit_next_tree(term, cells)
                )
                term.table[...] += steps
                log_odds[...] += steps.ravel()[cells]
                cycle_gain += gain
            if cycle_gain < settings.tolerance * len(labels):
                break
        return terms

    features = range(rows.shape[1])
    main_effects = boost([init_term((i,), settings.bins) for i in features])
    interactions = [
        init_term(pair, settings.pair_bins) for pair in combinations(features, 2)
    ]
    interactions.sort(key=lambda term: -fit_next_tree(term, term.cells(rows))[1])
    return AdditiveModel(
        intercept, main_effects + boost(interactions[: settings.pairs])
    )


def _fit_tree(
    neg_gradient: np.ndarray, hessian: np.ndarray, depth: int, ridge: float
) -> np.ndarray:
    """Fit a greedy tree to gradient and Hessian histograms and return each bin's Newton step."""
    splits = []
    for axis in range(neg_gradient.ndim if depth else 0):
        if neg_gradient.shape[axis] > 1:
            gains = _split_gains(
                neg_gradient.swapaxes(0, axis), hessian.swapaxes(0, axis), depth, ridge
            )
            splits.append((gains.max(), axis, int(gains.argmax()) + 1))
    if not splits:
        return np.full(neg_gradient.shape, neg_gradient.sum() / (hessian.sum() + ridge))
    _, axis, split_index = max(splits)
    children = zip(
        np.split(neg_gradient, [split_index], axis),
        np.split(hessian, [split_index], axis),
    )
    return np.concatenate(
        [_fit_tree(*child, depth - 1, ridge) for child in children], axis
    )


def _split_gains(
    neg_gradient: np.ndarray, hessian: np.ndarray, depth: int, ridge: float
) -> np.ndarray:
    """Compute the gain of each candidate split along the first axis.

    A pure interaction gains nothing from a single split, so if depth allows, each child is scored
    by its best split along the second axis.
    """
    sums = (
        np.stack([neg_gradient, hessian])
        .reshape(2, len(neg_gradient), -1)
        .cumsum(axis=1)
        .cumsum(axis=2)
    )
    sums = sums if depth > 1 else sums[:, :, -1:]

    def compute_gain(child_sums: np.ndarray) -> np.ndarray:
        leaves = (child_sums, child_sums[:, :, -1:] - child_sums)
        return sum(leaf[0] ** 2 / (leaf[1] + ridge) for leaf in leaves).max(axis=1)

    return compute_gain(sums[:, :-1]) + compute_gain(sums[:, -1:] - sums[:, :-1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
