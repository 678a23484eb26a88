"""On realistic data, models trained on the 80% split are close to those trained on all contacts or another split."""

import numpy as np
import pandas as pd
import pytest
from ringlift.plans import call_counts, features, inputs
from tests.support.brute_force import auc, to_pandas_by_id, logit_scores


def test_call_probabilities_are_close_to_full_data_fit(spark, medium_data):
    actual = to_pandas_by_id(
        call_counts.call_probability_curve(spark, medium_data), ["weighting", "calls"]
    ).probability
    contacts = to_pandas_by_id(
        inputs.read_complete_contacts(spark, medium_data, ["campaign"])
    )
    for weighting, weight in {"balanced": "balanced", "none": 1.0}.items():
        expected = logit_scores(
            contacts,
            pd.DataFrame({"campaign": range(1, 21)}),
            ["campaign"],
            False,
            weight,
        )
        assert np.abs(actual[weighting] - expected).max() < 0.07


def test_auc_is_stable_across_splits(spark, medium_data, medium_split):
    test = medium_split.groupby("label").sample(frac=0.2, random_state=0)
    for row in features.feature_set_comparison(spark, medium_data).collect():
        scores = logit_scores(
            medium_split.drop(test.index), test, features.FEATURE_SETS[row.feature_set]
        )
        assert row.test_auc == pytest.approx(
            auc(test.label, scores), abs=1.5 / row.test_positives**0.5
        )
