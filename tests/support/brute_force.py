"""Brute-force, single-machine reference implementations for validating the distributed models."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from ringlift.plans.inputs import read_split_contacts


def split_table(spark, data_dir: str) -> pd.DataFrame:
    """Load the complete contacts with their `label` and `split` columns, indexed by id."""
    return to_pandas_by_id(read_split_contacts(spark, data_dir))


def to_pandas_by_id(df, key: str | list[str] = "contact_id") -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(key).sort_index()


def split_train_test(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df[df.split == "train"], df[df.split == "test"]


def design_matrix(
    train: pd.DataFrame,
    df: pd.DataFrame,
    features: Sequence[str],
    standardize: bool = True,
) -> pd.DataFrame:
    """Encode `df` as numeric then one-hot columns, fitted on `train`. Columns are (feature, category)."""
    columns = {}
    for name in (name for name in features if train[name].dtype != object):
        std = train[name].std(ddof=0) if train[name].nunique() > 1 else 1.0
        columns[name, ""] = (
            (df[name] - train[name].mean()) / std if standardize else df[name]
        )
    for name in (name for name in features if train[name].dtype == object):
        columns |= {
            (name, value): df[name] == value for value in sorted(train[name].unique())
        }
    return pd.DataFrame(columns).astype(float)


def sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def balanced_class_weights(labels) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels))[np.asarray(labels)]


def logit_coefficients(inputs, labels, weights=1.0) -> np.ndarray:
    """Return the intercept and coefficients that minimize weighted log loss plus half the squared coefficients (L2)."""
    inputs = np.asarray(inputs, float)
    labels = np.asarray(labels)
    means = inputs.mean(axis=0)
    x = np.column_stack([np.ones(len(inputs)), inputs - means])
    penalty = np.diag([0.0] + [1.0] * inputs.shape[1])
    coefs = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ coefs)
        gradient = x.T @ (weights * (p - labels)) + penalty @ coefs
        coefs -= np.linalg.solve(
            (x.T * (weights * p * (1 - p))) @ x + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-5
    coefs[1:][np.ptp(inputs, axis=0) == 0] = 0
    return np.append(coefs[0] - means @ coefs[1:], coefs[1:])


def logit_scores(
    train, df, features, standardize=True, positive_weight=1.0
) -> np.ndarray:
    weights = (
        balanced_class_weights(train.label)
        if positive_weight == "balanced"
        else np.where(train.label, positive_weight, 1.0)
    )
    coefs = logit_coefficients(
        design_matrix(train, train, features, standardize), train.label, weights
    )
    return sigmoid(
        coefs[0]
        + design_matrix(train, df, features, standardize).to_numpy() @ coefs[1:]
    )


def bayes_scores(train, df, features) -> np.ndarray:
    x_train, x_query = (
        design_matrix(train, table, features, standardize=False).to_numpy()
        for table in (train, df)
    )
    log_likelihoods = []
    for label in (0, 1):
        x_class = x_train[train.label == label]
        variance = x_class.var(axis=0) + 1e-9 * x_train.var(axis=0).max()
        deviance = np.log(variance) + (x_query - x_class.mean(axis=0)) ** 2 / variance
        log_likelihoods.append(np.log(len(x_class)) - deviance.sum(axis=1) / 2)
    return sigmoid(log_likelihoods[1] - log_likelihoods[0])


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def confusion_counts(labels, scores) -> tuple[int, int, int, int]:
    """Return (tp, fp, fn, tn), treating scores of at least 0.5 as positive."""
    tn, fp, fn, tp = np.bincount(
        2 * np.asarray(labels) + (np.asarray(scores) >= 0.5), minlength=4
    )
    return tp, fp, fn, tn


def pairwise_distances(train, queries, features) -> np.ndarray:
    """Return the Euclidean distance matrix of shape (queries, training rows)."""
    x_train, x_query = (
        design_matrix(train, table, features).to_numpy() for table in (train, queries)
    )
    return np.array([np.linalg.norm(x_train - query, axis=1) for query in x_query])


def vote(distances: np.ndarray, labels: np.ndarray) -> float:
    is_exact = distances == 0
    return (
        labels[is_exact].mean()
        if is_exact.any()
        else np.average(labels, weights=1 / distances)
    )


def _best_split(x, target, weights, columns, min_leaf):
    """Return the (gain, column, threshold) that most reduces weighted squared error, or None if no split is valid."""
    best = None
    for column in columns:
        order = np.argsort(x[:, column], kind="stable")
        values = x[order, column]
        cum_weight = np.cumsum(weights[order])
        cum_target = np.cumsum((weights * target)[order])
        splits = np.flatnonzero(values[:-1] < values[1:])
        splits = splits[(splits + 1 >= min_leaf) & (len(x) - splits - 1 >= min_leaf)]
        if len(splits):
            scores = cum_target[splits] ** 2 / cum_weight[splits] + (
                cum_target[-1] - cum_target[splits]
            ) ** 2 / (cum_weight[-1] - cum_weight[splits])
            gain = scores.max() - cum_target[-1] ** 2 / cum_weight[-1]
            split_idx = splits[scores.argmax()]
            if best is None or gain > best[0] + 1e-12:
                best = (gain, column, (values[split_idx] + values[split_idx + 1]) / 2)
    return best


def greedy_tree(x, target, depth, min_leaf=1, weights=None, tried=None, random=None):
    """Fit a decision tree and return each row's leaf id and each column's total gain.

    On a 0/1 target, squared error ranks splits the same way as Gini impurity.
    Rows of `x` beyond `len(target)` are assigned to leaves but do not affect the fit.
    """
    x = np.asarray(x)
    target = np.asarray(target, float)
    weights = np.ones(len(x)) if weights is None else weights
    leaves = np.zeros(len(x), int)
    gains = np.zeros(x.shape[1])
    stack = [(1, np.arange(len(x)))]
    while stack:
        node, node_idx = stack.pop()
        leaves[node_idx], train_idx = node, node_idx[node_idx < len(target)]
        if node >= 2 ** depth or np.ptp(target[train_idx]) == 0:
            continue
        columns = random.permutation(x.shape[1]) if tried else np.arange(x.shape[1])
        is_candidate = np.ptp(x[train_idx][:, columns], axis=0) > 0
        if tried:
            is_candidate[max(tried, is_candidate.argmax() + 1) :] = False
        if split := _best_split(
            x[train_idx],
            target[train_idx],
            weights[train_idx],
            columns[is_candidate],
            min_leaf,
        ):
            gain, column, threshold = split
            gains[column] += gain
            right_mask = x[node_idx, column] > threshold
            stack += [
                (2 * node, node_idx[~right_mask]),
                (2 * node + 1, node_idx[right_mask]),
            ]
    return leaves, gains


def _leaf_ratio(leaves, numerators, denominators) -> np.ndarray:
    train_leaves = leaves[: len(numerators)]
    return (
        pd.Series(np.asarray(numerators)).groupby(train_leaves).sum()
        / pd.Series(denominators).groupby(train_leaves).sum()
    )[leaves].values


def balanced_tree_scores(x, labels, min_leaf=20) -> np.ndarray:
    weights = balanced_class_weights(labels)
    return _leaf_ratio(
        greedy_tree(x, labels, 30, min_leaf, weights)[0], weights * labels, weights
    )


def boosting(x, labels, trees, depth=3, learning_rate=0.1):
    """Fit gradient-boosted trees. Return probabilities for all rows, including trailing unlabelled ones, and feature importances."""
    labels = np.asarray(labels)
    log_odds = np.full(len(x), np.log(labels.mean() / (1 - labels.mean())))
    gains = 0
    for _ in range(trees):
        p = sigmoid(log_odds[: len(labels)])
        leaves, tree_gains = greedy_tree(x, labels - p, depth)
        log_odds += learning_rate * _leaf_ratio(leaves, labels - p, p * (1 - p))
        gains += tree_gains
    return sigmoid(log_odds), gains / gains.sum()


def forest_shares(x, labels, trees) -> np.ndarray:
    x = np.asarray(x)
    labels = np.asarray(labels)
    rng = np.random.default_rng(0)
    importances = []
    for _ in range(trees):
        bootstrap_idx = rng.integers(len(x), size=len(x))
        _, gains = greedy_tree(
            x[bootstrap_idx],
            labels[bootstrap_idx],
            30,
            tried=int(x.shape[1] ** 0.5),
            random=rng,
        )
        importances.append(gains / gains.sum())
    return np.mean(importances, axis=0)


def information(indicator, labels) -> float:
    joint = np.bincount(
        2 * np.asarray(indicator, int) + np.asarray(labels), minlength=4
    ).reshape(2, 2) / len(labels)
    marginal_product = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return float(
        (
            joint[joint > 0] * np.log(joint[joint > 0] / marginal_product[joint > 0])
        ).sum()
    )


def number(cell: str) -> float | None:
    """Parse a cell as a finite decimal in ASCII digits, or return None."""
    try:
        value = float(cell) if set(cell.strip()) <= set("0123456789+-.eE") else None
    except ValueError:
        return None
    return value if value is not None and np.isfinite(value) else None
