"""Integration tests for the study pipelines and the tables they publish."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from ringlift.layout import CATEGORICAL_FEATURES, FEATURES, TOP7_FEATURES
from ringlift.plans import features, modelling, scoring, studies
from ringlift.sources.releases import latest_release
from tests.support import brute_force, tables
from tests.support.brute_force import (
    auc,
    to_pandas_by_id,
    confusion_counts,
    logit_scores,
    split_train_test,
)
from tests.support.compare import assert_rows, rows


def count_table_rows(release) -> dict[str, int]:
    return {
        path.stem: release.read(path.stem).count()
        for path in Path(release.path).glob("*.parquet")
    }


def test_targeting_study_with_custom_capacity_and_threshold(spark, awkward_data):
    actual = to_pandas_by_id(
        studies.response_targeting_study(
            spark, awkward_data, capacity=0.05, threshold=0.7
        )
    ).dropna()
    assert (actual.high_response == (actual.logistic_score > 0.7)).all()
    assert (
        actual.called == (actual.logistic_score >= actual.logistic_score.quantile(0.95))
    ).all()


def test_feature_selection_study(spark, awkward_data, awkward_split, tmp_path):
    actual = to_pandas_by_id(
        studies.feature_selection_study(spark, awkward_data, tmp_path), "feature"
    )
    pdf = awkward_split
    assert sorted(actual.index) == sorted(FEATURES)
    assert list(
        actual[["forest_share", "boosting_share", "kept_indicators"]].sum()
    ) == pytest.approx([1, 1, 5])
    for name, row in actual.iterrows():
        has_correlation = name not in CATEGORICAL_FEATURES and pdf[name].nunique() > 1
        assert row.correlation == pytest.approx(
            pdf[name].corr(pdf.label) if has_correlation else np.nan, nan_ok=True
        )
        max_mutual_info = max(
            brute_force.information(pdf[name] == value, pdf.label)
            for value in pdf[name].unique()
        )
        assert row.best_information == pytest.approx(max_mutual_info, abs=1e-12)
    assert set(actual.boosting_share.nlargest(2).index) == {"campaign", "euribor3m"}

    row_counts = count_table_rows(latest_release(spark, tmp_path))
    assert (
        min(
            row_counts.pop(name)
            for name in ("principal_components", "model_roc", "selected_roc")
        )
        > 50
    )
    assert row_counts == {
        "features": 19,
        "best_by_information": 10,
        "best_by_forest": 10,
        "best_by_boosting": 10,
        "kept_indicators": 5,
        "feature_sets": 3,
        "model_auc": 4,
        "model_reports": 16,
        "model_confusion": 16,
        "model_thresholds": 12,
        "selected_features": 10,
        "selected_report": 4,
    }


def test_compact_study_saves_best_model_for_scoring(
    spark, awkward_data, awkward_split, tmp_path
):
    actual = to_pandas_by_id(
        studies.compact_model_study(spark, awkward_data, tmp_path), "k"
    )
    train, test = split_train_test(awkward_split)
    assert list(actual.index) == [5, 8, 12, 15, 19] and sorted(
        actual.features[19]
    ) == sorted(FEATURES)
    assert list(actual.index[actual.is_best]) == [actual.test_auc.idxmax()]
    for k, row in actual.iterrows():
        assert list(row.features) == list(actual.features[19][:k])
        scores = logit_scores(train, test, row.features, True, "balanced").round(12)
        assert (row.tp, row.fp, row.fn, row.tn) == confusion_counts(test.label, scores)
        assert row.test_auc == pytest.approx(auc(test.label, scores))

    row_counts = count_table_rows(latest_release(spark, tmp_path))
    assert min(row_counts.pop(name) for name in ("terms", "segment_lift")) > 0
    assert row_counts == {
        "sweep": 5,
        "logistic_auc": 2,
        "boosting_auc": 2,
        "permutation_auc": 19,
        "permutation_accuracy": 19,
        "boosting_importance": 20,
        "features": 19,
        "test_report": 4,
        "weight_sweep": 5,
    }
    saved_model_scores = scoring.score_with_selected_model(
        spark, awkward_data, models_dir=tmp_path
    )
    assert_rows(
        saved_model_scores, rows(scoring.score_with_selected_model(spark, awkward_data))
    )
    high_threshold_scores = scoring.score_with_selected_model(
        spark, awkward_data, tmp_path, threshold=0.6
    ).toPandas()
    assert (
        (high_threshold_scores.decision == "yes")
        == (high_threshold_scores.probability >= 0.6)
    ).all()


def test_model_comparison(spark, awkward_data, awkward_split):
    actual = to_pandas_by_id(modelling.model_comparison(spark, awkward_data), "model")
    train, test = split_train_test(awkward_split)
    scores = {
        "logistic": logit_scores(train, test, TOP7_FEATURES).round(12),
        "bayes": brute_force.bayes_scores(train, test, TOP7_FEATURES),
        "knn": to_pandas_by_id(modelling.knn_scores(spark, awkward_data)).score[
            test.index
        ],
        "tree": to_pandas_by_id(
            modelling.decision_tree_scores(spark, awkward_data)
        ).score[test.index],
    }
    for model, expected in scores.items():
        assert tuple(actual.loc[model, ["tp", "fp", "fn", "tn"]]) == confusion_counts(
            test.label, expected
        )
        assert actual.test_auc[model] == pytest.approx(
            auc(test.label, expected), abs=1e-3
        )


def test_model_uses_features_selected_by_boosting_importance(
    spark, awkward_data, awkward_split
):
    actual = to_pandas_by_id(
        features.importance_selected_model(spark, awkward_data), "position"
    )
    train, test = split_train_test(awkward_split)
    assert actual.feature.nunique() == 10
    assert (
        actual.best_slot_rank[1] == 1 and actual.best_slot_rank.is_monotonic_increasing
    )
    assert_allclose(
        actual.test_auc,
        auc(test.label, logit_scores(train, test, list(actual.feature)).round(12)),
    )


def test_consensus_ranking_shortlists_predictive_features(spark, tmp_path):
    rng = random.Random(0)
    data_dir = tables.write_tables(
        tmp_path, contacts=[tables.make_contact(i, rng) for i in range(4_000)]
    )
    actual = to_pandas_by_id(
        features.consensus_feature_ranking(spark, data_dir), "position"
    )
    assert (
        list(actual.index) == list(range(1, 20))
        and list(actual.shortlisted) == [True] * 7 + [False] * 12
    )
    assert {"campaign", "euribor3m", "contact"} <= set(
        actual.feature[actual.shortlisted]
    )
    assert set(actual.feature.tail(2)) == {"previous", "cons_price_idx"}
