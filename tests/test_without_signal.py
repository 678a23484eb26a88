"""Model jobs complete and keep their output schema when the input is empty or has no signal."""

import pytest

from ringlift.plans import call_counts, features, modelling, scoring, studies
from tests.support.running import running_ahead

NULL_COLUMNS_WITHOUT_POSITIVES = {
    modelling.logit_all_features: "score",
    modelling.legacy_logit_scores: "score",
    modelling.gradient_boosting_scores: "score",
    modelling.gaussian_bayes_scores: "score",
    modelling.cross_validated_scores: "score",
    modelling.duration_leak_benchmark: "leaky_score",
    modelling.time_split_validation: "score",
    modelling.quarterly_retrain_backtest: "test_auc",
    modelling.class_weight_sweep: "test_auc",
    call_counts.call_probability_curve: "probability",
    call_counts.contact_frequency_study: "test_auc",
    features.permutation_auc: "mean_drop",
    features.important_segment_lift: "importance",
    scoring.score_upload_files: "combined_score",
    scoring.what_if_top12: "combined_score",
    scoring.score_with_selected_model: "probability",
    studies.response_targeting_study: "logistic_score",
    studies.feature_selection_study: "correlation",
    studies.compact_model_study: "test_auc",
    modelling.shallow_tree_rules: "lift",
}


@pytest.fixture(scope="module", params=["uniform_data", "empty_data"])
def results(spark, request):
    with running_ahead(
        request, spark, request.getfixturevalue(request.param)
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    "query", NULL_COLUMNS_WITHOUT_POSITIVES, ids=lambda query: query.__name__
)
def test_results_are_null_without_signal(results, query):
    column = results[query].result()[NULL_COLUMNS_WITHOUT_POSITIVES[query]]
    assert column.type == "double" and column.null_count == len(column)
