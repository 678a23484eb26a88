import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from ringlift.layout import FEATURES
from ringlift.models import selection
from ringlift.operators.splits import holdout_rows
from ringlift.plans import features
from ringlift.plans.inputs import (
    read_complete_contacts,
    read_split_contacts,
    stored_scorecards,
)
from tests.support import brute_force
from tests.support.brute_force import auc, to_pandas_by_id
from tests.support.compare import assert_rows, rows


def indicators(pdf: pd.DataFrame) -> pd.DataFrame:
    string_cols = {
        name: pdf[name] if pdf[name].dtype == object else (pdf[name] + 0).astype(str)
        for name in FEATURES
    }
    return pd.DataFrame(
        {
            (name, value): col == value
            for name, col in string_cols.items()
            for value in col.unique()
        }
    )


@pytest.fixture(scope="module")
def shuffled_log_odds(spark, awkward_data, awkward_split):
    """Return the stored scorecard's baseline log odds and those for 300 independent permutations of each feature."""
    scorecard = stored_scorecards(spark, awkward_data)["all19"]
    rng = np.random.default_rng(0)
    terms = {
        name: awkward_split[name] * slope.coefficient
        for name, slope in scorecard.slopes.items()
    }
    terms |= {
        name: awkward_split[name].map(weights)
        for name, weights in scorecard.weights.items()
    }
    baseline = (scorecard.intercept + sum(terms.values())).to_numpy()
    permuted = {
        name: [
            (baseline - term.to_numpy() + rng.permutation(term)).round(10)
            for _ in range(300)
        ]
        for name, term in terms.items()
    }
    return baseline.round(10), permuted


def test_mutual_information_matches_reference(
    spark, many_slices, awkward_data, awkward_split
):
    actual = to_pandas_by_id(
        features.mutual_information(spark, awkward_data), ["feature", "value"]
    ).sort_values("position")
    expected = indicators(awkward_split)
    assert sorted(actual.index) == sorted(expected.columns)
    assert list(actual.total) == [expected[key].sum() for key in actual.index]
    expected_information = [
        brute_force.information(expected[key], awkward_split.label)
        for key in actual.index
    ]
    assert_allclose(actual.information, expected_information, atol=1e-13)
    assert actual.information.is_monotonic_decreasing and list(actual.position) == list(
        range(1, len(actual) + 1)
    )


def test_rfe_drops_smallest_coefficients_each_round(spark, awkward_data, awkward_split):
    actual = to_pandas_by_id(
        features.recursive_elimination(spark, awkward_data), ["feature", "value"]
    )
    one_hot = indicators(awkward_split)
    drop_round = actual.dropped_in_round.fillna(np.inf)
    assert (
        sorted(actual.index) == sorted(one_hot.columns)
        and np.isinf(drop_round).sum() == 5
    )
    for round_number in sorted(drop_round.unique()):
        remaining = drop_round[drop_round >= round_number]
        weights = brute_force.logit_coefficients(
            one_hot[remaining.index], awkward_split.label
        )[1:]
        if np.isinf(round_number):
            assert_allclose(actual.coefficient.dropna(), weights, atol=1e-6)
        else:
            dropped = (remaining == round_number).to_numpy()
            assert dropped.sum() == min(len(actual) // 10, len(remaining) - 5)
            assert (
                np.abs(weights[dropped]).max() <= np.abs(weights[~dropped]).min() + 1e-4
            )


def test_rfe_handles_thousands_of_indicators(spark):
    df = spark.range(3_000).selectExpr(
        "id AS serial", "id % 3 AS kind", "int(id % 3 = 0 OR id % 50 = 1) AS label"
    )
    actual = selection.recursive_feature_elimination(
        df, ["serial", "kind"], keep=3, step=0.25
    )
    assert actual.count() == 3_003
    assert (
        rows(actual.where("dropped_in_round IS NULL").select("feature"))
        == [("kind",)] * 3
    )


def test_rfe_handles_high_cardinality_from_misspellings(spark, misspelt_data):
    pdf = brute_force.split_table(spark, misspelt_data)
    actual = to_pandas_by_id(
        features.recursive_elimination(spark, misspelt_data), ["feature", "value"]
    )
    one_hot = indicators(pdf)
    drop_round = actual.dropped_in_round.fillna(np.inf)
    assert (
        sorted(actual.index) == sorted(one_hot.columns)
        and len(actual.loc["job"]) > 5_000
    )
    assert (
        drop_round.value_counts()[[*range(1, 10), np.inf]]
        == [len(actual) // 10] * 9 + [5]
    ).all()
    remaining = drop_round[drop_round >= 10]
    weights = np.abs(
        brute_force.logit_coefficients(one_hot[remaining.index], pdf.label)[1:]
    )
    assert weights[remaining == 10].max() <= weights[remaining > 10].min() + 1e-4
    selected = actual.coefficient.dropna()
    assert_allclose(
        selected,
        brute_force.logit_coefficients(one_hot[selected.index], pdf.label)[1:],
        atol=1e-6,
    )


def test_permutation_accuracy_drops_approximate_expected_mean(
    spark, awkward_data, awkward_split, shuffled_log_odds
):
    actual = to_pandas_by_id(
        features.permutation_accuracy(spark, awkward_data), "feature"
    )
    labels = awkward_split.label.to_numpy()
    baseline, permuted = shuffled_log_odds
    accuracy = ((baseline > 0) == labels).mean()
    assert_allclose(actual.base_accuracy, accuracy)
    for name, row in actual.iterrows():
        drops = accuracy - ((np.array(permuted[name]) > 0) == labels).mean(axis=1)
        assert row.mean_drop == pytest.approx(
            drops.mean(), abs=4 * drops.std() / 5**0.5 + 1e-12
        )
        assert (len(row.drops), row.mean_drop, row.std_drop) == pytest.approx(
            (5, row.drops.mean(), row.drops.std())
        )
    assert not actual.drops["previous"].any() and len(set(actual.drops["age"])) > 1


def test_permutation_auc_drops_approximate_expected_mean(
    spark, awkward_data, awkward_split, shuffled_log_odds
):
    actual = to_pandas_by_id(
        features.permutation_auc(spark, awkward_data), "feature"
    ).sort_values("position")
    baseline, permuted = shuffled_log_odds
    assert_allclose(actual.base_auc, auc(awkward_split.label, baseline))
    assert (
        actual.mean_drop.is_monotonic_decreasing and actual.mean_drop["previous"] == 0
    )
    for name, row in actual.iterrows():
        drops = row.base_auc - np.array(
            [auc(awkward_split.label, scores) for scores in permuted[name]]
        )
        assert row.mean_drop == pytest.approx(
            drops.mean(), abs=4 * drops.std() / 5**0.5 + 1e-12
        )


def test_features_are_ranked_by_best_slot(spark):
    slots_df = spark.createDataFrame(
        list(enumerate("babcad", start=1)), "position int, feature string"
    )
    assert selection.features_by_best_slot(slots_df, 5, 10, ["d"]) == {
        "b": 1,
        "a": 2,
        "c": 4,
        "d": None,
    }
    assert list(selection.features_by_best_slot(slots_df, 5, 3, ["d"])) == [
        "b",
        "a",
        "c",
    ]


def test_consensus_ranking_averages_non_null_ranks(spark):
    importances = [("a", 9, 1), ("b", 5, 3), ("c", 5, None), ("d", 0, 2)]
    importance_df = spark.createDataFrame(importances, "feature string, x int, z int")
    expected = [
        ("b", 2, 1, 0.25, 1, True),
        ("a", 1, 3, 0.50, 2, True),
        ("c", 2, None, 0.50, 3, False),
        ("d", 4, 2, 0.75, 4, False),
    ]
    assert_rows(
        selection.consensus_ranking(
            importance_df, {"first": "x", "second": "z"}, shortlist=2
        ),
        expected,
    )
