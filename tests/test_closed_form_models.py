import numpy as np
import pytest
from numpy.testing import assert_allclose

from ringlift.layout import NUMERIC_FEATURES, TOP7_FEATURES
from ringlift.plans import modelling
from ringlift.sources.tables import read_table
from tests.support.brute_force import (
    bayes_scores,
    to_pandas_by_id,
    design_matrix,
    split_train_test,
)


def test_naive_bayes_scores_match_reference_posterior(
    spark, awkward_data, awkward_split
):
    actual = to_pandas_by_id(modelling.gaussian_bayes_scores(spark, awkward_data))
    assert_allclose(
        actual.score,
        bayes_scores(split_train_test(awkward_split)[0], awkward_split, TOP7_FEATURES),
        atol=1e-10,
    )


def test_pca_projection_matches_svd(spark, awkward_data):
    actual = to_pandas_by_id(modelling.pca_projection(spark, awkward_data))
    features = to_pandas_by_id(read_table(spark, awkward_data, "contacts"))[
        list(NUMERIC_FEATURES)
    ]
    features = features[np.isfinite(features).all(axis=1)]
    scaled = design_matrix(features, features, NUMERIC_FEATURES).to_numpy()
    _, singular_values, components = np.linalg.svd(scaled, full_matrices=False)
    for i, name in enumerate(["pc1", "pc2"]):
        component = components[i] * np.sign(
            components[i][np.abs(components[i]).argmax()]
        )
        assert_allclose(actual[name], scaled @ component, atol=1e-9)
        assert actual[f"{name}_share"].unique() == pytest.approx(
            [singular_values[i] ** 2 / (singular_values**2).sum()]
        )
