import operator

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from ringlift.layout import FEATURES, TOP7_FEATURES
from ringlift.plans import features, modelling
from ringlift.plans.inputs import read_split_contacts
from tests.support import brute_force
from tests.support.brute_force import (
    auc,
    to_pandas_by_id,
    design_matrix,
    greedy_tree,
    split_train_test,
)
from tests.support.compare import rows

COMPARISON_OPERATORS = {
    "<=": operator.le,
    ">": operator.gt,
    "=": operator.eq,
    "!=": operator.ne,
}


@pytest.fixture(scope="module")
def contacts(spark, awkward_data):
    return read_split_contacts(spark, awkward_data)


def squared_error(labels, leaves, weights=1.0):
    sums = (
        pd.DataFrame({"mass": weights, "positive": np.asarray(labels) * weights})
        .groupby(np.asarray(leaves))
        .sum()
    )
    return (sums.positive - sums.positive**2 / sums.mass).sum()


def sum_by_feature(feature_matrix, importances):
    return pd.Series(importances, feature_matrix.columns).groupby(level=0).sum()


def test_decision_tree_matches_greedy_reference(spark, awkward_data, awkward_split):
    actual = to_pandas_by_id(modelling.decision_tree_scores(spark, awkward_data))
    train, _ = split_train_test(awkward_split.join(actual[["score", "leaf"]]))
    expected_leaves, _ = greedy_tree(
        train[list(TOP7_FEATURES)], train.label, depth=6, min_leaf=50
    )
    assert squared_error(train.label, train.leaf) == pytest.approx(
        squared_error(train.label, expected_leaves)
    )
    assert train.leaf.value_counts().min() >= 50
    assert_allclose(actual.score, train.groupby("leaf").label.mean()[actual.leaf])


def test_tree_rules_match_leaf_membership(spark, awkward_data, awkward_split):
    pdf = awkward_split
    leaves = pd.Series(-1, awkward_split.index)
    for rule in modelling.shallow_tree_rules(spark, awkward_data).collect():
        matched = pdf
        for feature, op, value in (
            condition.split(" ", 2) for condition in rule.conditions
        ):
            matched = matched[
                COMPARISON_OPERATORS[op](
                    matched[feature], value if op in ("=", "!=") else float(value)
                )
            ]
        assert (leaves[matched.index] == -1).all() and len(rule.conditions) <= 3
        leaves[matched.index] = rule.leaf
        rate = matched.label.mean()
        assert rule[2:] == pytest.approx(
            (len(matched), matched.label.sum(), rate, rate / pdf.label.mean())
        )
    expected_leaves, _ = greedy_tree(
        design_matrix(pdf, pdf, FEATURES), pdf.label, depth=3
    )
    assert (leaves >= 0).all()
    assert squared_error(pdf.label, leaves) == pytest.approx(
        squared_error(pdf.label, expected_leaves)
    )


def test_boosting_scores_and_importance_match_reference(
    spark, medium_data, medium_split
):
    train, test = split_train_test(medium_split)
    feature_matrix = design_matrix(
        train, pd.concat([train, test]), FEATURES, standardize=False
    )
    expected, importances = brute_force.boosting(feature_matrix, train.label, trees=100)
    expected = pd.Series(expected, feature_matrix.index)

    scores = to_pandas_by_id(
        modelling.gradient_boosting_scores(spark, medium_data)
    ).score
    assert scores.between(0, 1, inclusive="neither").all() and len(scores) == len(
        medium_split
    )
    assert scores[train.index].mean() == pytest.approx(train.label.mean(), abs=0.002)
    assert_allclose(scores[train.index], expected[train.index], atol=1e-4)
    # Splits that are equivalent on the training set may still route a few test rows differently.
    assert auc(test.label, scores[test.index]) == pytest.approx(
        auc(test.label, expected[test.index]), abs=0.002
    )

    actual = (
        features.boosting_importance(spark, medium_data)
        .toPandas()
        .sort_values("position")
    )
    assert actual.importance.is_monotonic_decreasing
    assert list(actual.position) == list(range(1, len(importances) + 1))
    assert_allclose(
        actual.groupby("feature").importance.sum(),
        sum_by_feature(feature_matrix, importances),
        atol=0.005,
    )


def test_forest_importance_matches_reference(spark, awkward_data, awkward_split):
    train, _ = split_train_test(awkward_split)
    feature_matrix = design_matrix(train, train, FEATURES, standardize=False)
    actual = features.forest_importance(spark, awkward_data).toPandas()
    assert sorted(zip(actual.feature, actual.category)) == sorted(
        feature_matrix.columns
    )
    assert actual.importance.sum() == pytest.approx(1)
    expected = sum_by_feature(
        feature_matrix,
        brute_force.forest_shares(feature_matrix, train.label, trees=200),
    )
    assert_allclose(actual.groupby("feature").importance.sum(), expected, atol=0.015)
