import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PythonException

from ringlift.layout import FEATURES, TOP7_FEATURES, TOP12_FEATURES
from ringlift.models import newton, packed
from ringlift.models.logistic import BALANCED, LogitSpec, fit_logit
from ringlift.models.scorecard import (
    Scorecard,
    NumericTerm,
    load_scorecards,
    build_term_table,
)
from ringlift.operators.frames import project
from ringlift.operators.splits import training_rows
from ringlift.plans import features, modelling
from ringlift.plans.inputs import read_split_contacts
from ringlift.sources.releases import latest_release
from ringlift.sources.tables import read_table
from tests.support import brute_force
from tests.support.batches import NOISE, make_noisy_df, packs_per_batch
from tests.support.brute_force import (
    auc,
    to_pandas_by_id,
    confusion_counts,
    logit_scores,
    split_train_test,
)


def test_main_model_converges_to_optimum(spark, awkward_data, awkward_split, tmp_path):
    actual = to_pandas_by_id(
        modelling.logit_all_features(spark, awkward_data, tmp_path)
    )
    train, test = split_train_test(awkward_split)
    assert_allclose(
        actual.score,
        logit_scores(train, awkward_split, FEATURES, False, BALANCED),
        atol=1e-8,
    )
    reported_auc = to_pandas_by_id(
        latest_release(spark, tmp_path).read("auc"), "split"
    ).auc
    assert reported_auc["test"] == pytest.approx(
        auc(test.label, actual.score[test.index])
    )
    assert reported_auc["train"] == pytest.approx(
        auc(train.label, actual.score[train.index])
    )


@pytest.mark.parametrize(
    "chosen",
    [TOP12_FEATURES, ["job"], ["previous"]],
    ids=["twelve", "category", "constant"],
)
def test_subset_model_converges_to_optimum(spark, awkward_data, awkward_split, chosen):
    actual = to_pandas_by_id(
        modelling.logit_feature_subset(spark, awkward_data, chosen)
    )
    train, _ = split_train_test(awkward_split)
    assert_allclose(
        actual.score,
        logit_scores(train, awkward_split, chosen, True, BALANCED),
        atol=1e-8,
    )


def test_multi_partition_fit_converges_to_optimum(spark, medium_data, medium_split):
    contacts_df = read_split_contacts(spark, medium_data)
    scorecard = fit_logit(
        training_rows(contacts_df).repartition(7), modelling.RESPONSE_MODEL
    )
    actual = to_pandas_by_id(
        project(contacts_df, "contact_id", score=scorecard.probability())
    )
    train, _ = split_train_test(medium_split)
    assert_allclose(
        actual.score,
        logit_scores(train, medium_split, FEATURES, False, BALANCED),
        atol=1e-7,
    )


@pytest.mark.parametrize("standardize", [True, False])
def test_wide_models_minimize_the_same_objective(
    spark, awkward_data, awkward_split, monkeypatch, standardize
):
    monkeypatch.setattr(newton, "DIRECT_INPUTS", 3)
    feature_cols = ["age", "job", "euribor3m", "contact"]
    contacts_df = read_split_contacts(spark, awkward_data)
    scorecard = fit_logit(
        training_rows(contacts_df), LogitSpec(feature_cols, standardize, BALANCED)
    )
    actual = to_pandas_by_id(
        project(contacts_df, "contact_id", score=scorecard.probability())
    )
    expected = logit_scores(
        split_train_test(awkward_split)[0],
        awkward_split,
        feature_cols,
        standardize,
        BALANCED,
    )
    assert_allclose(actual.score, expected, atol=1e-8)


def test_fit_raises_on_non_convergence(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_logit(
            training_rows(read_split_contacts(spark, awkward_data)),
            LogitSpec(TOP12_FEATURES),
        )


def test_scorecard_looks_up_weights_for_high_cardinality_feature(spark):
    scorecard = Scorecard(
        0.0, {}, {"job": {f"métier {i}": float(i) for i in range(5_000)}}
    )
    jobs_df = spark.range(5_001).selectExpr("id", "concat('métier ', id) AS job")
    assert list(
        to_pandas_by_id(
            project(jobs_df, "id", log_odds=scorecard.log_odds()), "id"
        ).log_odds
    ) == [*range(5_000), 0]


def test_fit_is_unaffected_by_cache_eviction(spark, awkward_data, monkeypatch):
    train_df = training_rows(read_split_contacts(spark, awkward_data))
    one_pass = newton.one_pass
    expected = fit_logit(train_df, LogitSpec(TOP12_FEATURES))

    def run_pass_and_clear_cache(*args):
        sums = one_pass(*args)
        spark.catalog.clearCache()
        return sums

    monkeypatch.setattr(newton, "one_pass", run_pass_and_clear_cache)
    assert fit_logit(train_df, LogitSpec(TOP12_FEATURES)) == expected


def test_fit_converges_on_separable_classes_with_outlier(spark):
    pdf = pd.DataFrame({"x": [*range(-40, 3), 10_000.0], "label": [0] * 41 + [1] * 3})
    scorecard = fit_logit(
        spark.createDataFrame(pdf),
        LogitSpec(["x"], standardize=False, positive_weight=500),
    )
    slope = scorecard.slopes["x"].coefficient
    residuals = np.where(pdf.label, 500, 1) * (
        brute_force.sigmoid(scorecard.intercept + slope * pdf.x) - pdf.label
    )
    assert_allclose([residuals.sum(), residuals @ pdf.x + slope], 0, atol=1e-5)


def test_null_in_training_data_raises_with_column_name(spark):
    df = spark.createDataFrame(
        [(1.0, 0), (None, 1), (3.0, 1)], "price double, label int"
    )
    with pytest.raises(PythonException, match="price has missing values"):
        fit_logit(df, LogitSpec(["price"]))


def test_legacy_model_infers_features_from_schema(spark, awkward_data):
    actual = to_pandas_by_id(
        modelling.legacy_logit_scores(spark, awkward_data), "legacy_id"
    )
    inputs = to_pandas_by_id(
        read_table(spark, awkward_data, "legacy_contacts"), "legacy_id"
    ).drop(columns=["duration", "y"])
    pdf = inputs.join(actual)
    assert len(inputs.columns) == 15
    assert_allclose(
        actual.score,
        logit_scores(split_train_test(pdf)[0], pdf, inputs.columns, True, BALANCED),
        atol=1e-8,
    )


def test_cross_validation_returns_out_of_fold_scores(
    spark, awkward_data, awkward_split, tmp_path
):
    actual = to_pandas_by_id(
        modelling.cross_validated_scores(spark, awkward_data, tmp_path)
    )
    train, test = split_train_test(awkward_split.join(actual[["fold", "score"]]))
    assert test.fold.isna().all() and test.score.isna().all()
    assert set(train.fold) == set(range(5))
    for fold, held_out in train.groupby("fold"):
        assert_allclose(
            held_out.score,
            logit_scores(
                train[train.fold != fold], held_out, FEATURES, False, BALANCED
            ),
            atol=1e-8,
        )
    assert latest_release(spark, tmp_path).read("auc").first().auc == pytest.approx(
        auc(train.label, train.score)
    )


def test_duration_leakage_inflates_auc(spark, small_data, tmp_path):
    actual = to_pandas_by_id(
        modelling.duration_leak_benchmark(spark, small_data, tmp_path)
    )
    pdf = actual.join(to_pandas_by_id(read_table(spark, small_data, "contacts")))
    train, _ = split_train_test(pdf)
    assert_allclose(actual.honest_score, logit_scores(train, pdf, FEATURES), atol=1e-7)
    assert_allclose(
        actual.leaky_score, logit_scores(train, pdf, [*FEATURES, "duration"]), atol=1e-7
    )
    assert latest_release(spark, tmp_path).read("auc").first().gap > 0.05


def test_time_split_validation_trains_on_earlier_months_only(
    spark, awkward_data, awkward_split, tmp_path
):
    actual = to_pandas_by_id(
        modelling.time_split_validation(spark, awkward_data, tmp_path)
    )
    months = awkward_split.called_at.dt.strftime("%Y-%m")
    first_test_month = max(
        month for month in months.unique() if 5 * (months >= month).sum() >= len(months)
    )
    train = awkward_split[months < first_test_month]
    test = awkward_split[months >= first_test_month]
    assert actual.call_month.equals(months[test.index])
    assert_allclose(
        actual.score, logit_scores(train, test, FEATURES, True, BALANCED), atol=1e-9
    )
    assert (
        latest_release(spark, tmp_path).read("summary").first().first_test_month
        == first_test_month
    )


def test_backtest_refits_before_every_quarter(spark, awkward_data, awkward_split):
    actual = to_pandas_by_id(
        modelling.quarterly_retrain_backtest(spark, awkward_data), "quarter"
    )
    quarters = awkward_split.called_at.dt.to_period("Q").dt.strftime("%Y-Q%q")
    assert list(actual.index) == sorted(quarters.unique())[1:]
    for quarter, row in actual.iterrows():
        train = awkward_split[quarters < quarter]
        test = awkward_split[quarters == quarter]
        expected = auc(
            test.label,
            logit_scores(train, test, TOP7_FEATURES, True, BALANCED).round(12),
        )
        assert tuple(row) == pytest.approx(
            (len(train), len(test), test.label.sum(), expected)
        )


def test_class_weight_sweep_selects_highest_recall(spark, awkward_data, awkward_split):
    actual = to_pandas_by_id(
        modelling.class_weight_sweep(spark, awkward_data), "positive_weight"
    )
    train, test = split_train_test(awkward_split)
    for weight in range(1, 6):
        scores = logit_scores(train, test, TOP12_FEATURES, True, weight).round(12)
        assert tuple(actual.loc[weight, ["tp", "fp", "fn", "tn"]]) == confusion_counts(
            test.label, scores
        )
        assert actual.test_auc[weight] == pytest.approx(auc(test.label, scores))
    best_weight = actual.sort_values(["recall", "precision"], ascending=False).index[0]
    assert list(actual.index[actual.selected]) == [best_weight]


def test_feature_sets_share_one_holdout(spark, awkward_data, awkward_split):
    actual = to_pandas_by_id(
        features.feature_set_comparison(spark, awkward_data), "feature_set"
    )
    train, test = split_train_test(awkward_split)
    for name, feature_cols in features.FEATURE_SETS.items():
        expected = auc(test.label, logit_scores(train, test, feature_cols).round(12))
        assert tuple(actual.loc[name]) == pytest.approx(
            (len(feature_cols), len(test), test.label.sum(), expected)
        )


def test_scorecards_round_trip_through_term_table(spark):
    scorecards = {
        "mixed": Scorecard(
            -0.1,
            {"age": NumericTerm(0.3, 40.5, 9.25)},
            {"job": {"": 0.2, "it's": -1e-300}},
        ),
        "untrained": Scorecard(None, {}, {}),
    }
    assert (
        load_scorecards(build_term_table(spark, scorecards), ["job"], ["age"])
        == scorecards
    )


def test_probability_handles_overflowing_terms_of_opposite_sign(spark):
    scorecard = Scorecard(0.0, {"a": NumericTerm(50.0), "b": NumericTerm(-60.0)}, {})
    df = spark.createDataFrame(
        [(1e308, 1e308), (1e308, 1e307), (None, None)], "a double, b double"
    )
    assert [row[0] for row in df.selectExpr(scorecard.probability()).collect()] == [
        0.0,
        1.0,
        0.5,
    ]


def test_large_input_partition_is_split_evenly_across_tasks(spark, monkeypatch):
    one_pass, partition_sizes = newton.one_pass, []

    def one_pass_spy(packed_df, *args):
        partition_sizes.append(
            packed_df.selectExpr("spark_partition_id() AS task", "rows")
            .toPandas()
            .groupby("task")
            .rows.sum()
        )
        return one_pass(packed_df, *args)

    monkeypatch.setattr(newton, "one_pass", one_pass_spy)
    monkeypatch.setattr(packed, "TASK_ROWS", 40_000)
    df = spark.range(480_000, numPartitions=1).selectExpr(
        "id % 5 AS x", "id % 7 AS z", "int(id % 3 = 0) AS label"
    )
    assert fit_logit(df, LogitSpec(["x", "z"])).intercept == pytest.approx(
        np.log(1 / 2), abs=1e-4
    )
    assert partition_sizes[0].tolist() == [40_000] * 12


def test_newton_pass_computes_full_hessian_from_column_groups(monkeypatch):
    rng = np.random.default_rng(0)
    sums_by = newton._sums_by
    key_lengths = []
    num_rows = 3_001
    cardinalities = np.array([300, *[4] * 12])
    offsets = cardinalities.cumsum() - cardinalities
    label = rng.integers(2, size=num_rows)
    active_slots = (
        offsets + rng.integers(cardinalities, size=(num_rows, len(cardinalities)))
    ).T
    slots_by_column = {
        column: list(range(offset + 1, offset + size))
        for column, (offset, size) in enumerate(zip(offsets, cardinalities))
    }
    objective = newton.Objective(
        {}, slots_by_column, np.zeros(0), (1.0, 1.0), [0], np.zeros(0)
    )
    inputs = np.array(
        [
            np.ones(num_rows),
            *((active_slots == slot).any(axis=0) for slot in objective.slots),
        ]
    )
    coefficients = rng.normal(0, 0.3, len(inputs))

    def sums_by_spy(keys, *args):
        key_lengths.append(len(keys))
        return sums_by(keys, *args)

    monkeypatch.setattr(newton, "_sums_by", sums_by_spy)
    pack = {
        "numbers": np.zeros((0, num_rows)),
        "active": active_slots,
        "label": label,
        "part": 0 * label,
        "copies": 1,
    }
    row, column, value = map(
        np.concatenate, zip(*objective.measure(pack, coefficients))
    )
    np.add.at(actual := np.zeros((len(inputs) + 1,) * 2), (row, column), value)
    p = 1 / (1 + np.exp(-coefficients @ inputs))
    assert (
        np.abs(actual[:-1, :-1] - np.triu(inputs * (p * (1 - p)) @ inputs.T)).max()
        < 1e-9
    )
    assert np.abs(actual[-1, :-1] - inputs @ (p - label)).max() < 1e-9
    assert key_lengths.count(num_rows) == 6


def test_newton_pass_sends_one_pack_per_arrow_batch(spark, monkeypatch):
    one_pass, batch_sizes = newton.one_pass, []

    def one_pass_spy(packed_df, *args):
        batch_sizes[:] = batch_sizes or packs_per_batch(packed_df)
        return one_pass(packed_df, *args)

    monkeypatch.setattr(newton, "one_pass", one_pass_spy)
    fit_logit(make_noisy_df(spark, 120_000), LogitSpec(list(NOISE)[1:]))
    assert batch_sizes == [1, 1, 1]
