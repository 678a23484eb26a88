"""Test that sketch-based and bootstrap estimates stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from ringlift.operators import ranking
from ringlift.plans import profiling
from ringlift.sources.tables import read_table
from tests.support.brute_force import auc, to_pandas_by_id

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["medium_data", "awkward_data", "uniform_data", "empty_data"]
)


@parametrize_datasets
def test_approx_percentiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    contacts = to_pandas_by_id(read_table(spark, data_dir, "contacts"))
    percentiles = profiling.approx_typical_ranges(spark, data_dir).collect()
    assert len(percentiles) == 50
    for column, percent, count, estimate in percentiles:
        values = contacts[column][np.isfinite(contacts[column])]
        assert count == len(values)
        if count == 0:
            assert estimate is None
        else:
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (percent / 100 + 0.001) * count + 1
            assert (values <= estimate).sum() >= (percent / 100 - 0.001) * count - 1


def test_approx_auc_with_near_tied_scores_and_class_imbalance(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "int(id % 997 = 0) AS label",
        "IF(id % 3 = 0, 0.5, 0.5 + (pmod(hash(id), 1000) + 300 * label - 500) * 1e-15) + int(id = 5) AS score",
    )
    pdf = df.toPandas()
    assert ranking.approx_auc(df).first().auc == pytest.approx(
        auc(pdf.label, pdf.score), abs=0.0014
    )


def binomial_quantile(num_trials: int, rate: float, quantile: float) -> float:
    log_factorial = np.array(
        [math.lgamma(count + 1) for count in range(num_trials + 1)]
    )
    successes = np.arange(num_trials + 1)
    log_binom_coef = log_factorial[-1] - log_factorial - log_factorial[::-1]
    log_pmf = (
        log_binom_coef
        + successes * math.log(rate)
        + successes[::-1] * math.log1p(-rate)
    )
    return np.searchsorted(np.exp(log_pmf).cumsum(), quantile) / num_trials


@parametrize_datasets
def test_bootstrap_intervals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    intervals = sorted(profiling.rate_bootstrap_intervals(spark, data_dir).collect())
    assert intervals == sorted(
        profiling.rate_bootstrap_intervals(spark, data_dir).collect()
    )
    for _, total, rate, *bounds in intervals:
        expected = (
            [binomial_quantile(total, rate, quantile) for quantile in (0.025, 0.975)]
            if 0 < rate < 1
            else [rate] * 2
        )
        assert bounds == pytest.approx(
            expected,
            abs=0.5 * math.sqrt(rate * (1 - rate) / total) + bool(rate) / total,
        )
