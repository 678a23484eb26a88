import math

import pytest

from ringlift.operators import splits
from tests.support.brute_force import to_pandas_by_id
from tests.support.compare import get_physical_plan, rows


def make_labelled_df(spark, size, positives):
    return spark.range(size, numPartitions=3).selectExpr(
        "id AS contact_id", f"int(id < {positives}) AS label"
    )


@pytest.mark.parametrize(
    ("size", "positives"),
    [(0, 0), (1, 1), (2, 1), (7, 0), (13, 4), (100, 10), (5_003, 561)],
)
def test_split_and_fold_sizes_are_exact(spark, size, positives):
    df = make_labelled_df(spark, size, positives)
    expected_test_size = math.ceil(size / 5)
    assert (
        to_pandas_by_id(splits.random_split(df, "contact_id")).split == "test"
    ).sum() == expected_test_size

    test = to_pandas_by_id(
        splits.holdout_rows(splits.stratified_split(df, "contact_id"))
    )
    assert len(test) == expected_test_size
    assert abs(test.label.sum() * size - expected_test_size * positives) <= size / 2

    folds = to_pandas_by_id(splits.stratified_folds(df, "contact_id"))
    for group in (folds, folds[folds.label == 0], folds[folds.label == 1]):
        fold_sizes = group.fold.value_counts().reindex(range(5), fill_value=0)
        assert (
            fold_sizes.sum() == len(group) and fold_sizes.max() - fold_sizes.min() <= 1
        )


def test_fold_boundaries_are_independent_of_bits_per_pass(spark, monkeypatch):
    df = make_labelled_df(spark, 3_000, 400)
    two_pass_rows = rows(splits.stratified_folds(df, "contact_id"))
    monkeypatch.setattr(splits, "_BITS_PER_PASS", 3)
    assert rows(splits.stratified_folds(df, "contact_id")) == two_pass_rows


@pytest.mark.parametrize(
    "deal", [splits.random_split, splits.stratified_split, splits.stratified_folds]
)
def test_assignment_depends_on_seed_but_not_partitioning(spark, deal):
    df = make_labelled_df(spark, 500, 60)
    baseline_rows = rows(deal(df, "contact_id"))
    assert (
        rows(deal(df.repartition(7).sortWithinPartitions("label"), "contact_id"))
        == baseline_rows
    )
    assert rows(deal(df, "contact_id", seed=1)) != baseline_rows


def test_stratified_split_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        splits.stratified_split(make_labelled_df(spark, 100, 10), "contact_id")
    )


@pytest.mark.parametrize(
    ("latest_rows", "test_months"), [(20, {"2024-01"}), (19, {"2023-12", "2024-01"})]
)
def test_time_split_holds_out_fewest_months_covering_20_percent(
    spark, latest_rows, test_months
):
    month_expr = f"CASE WHEN id < {latest_rows} THEN '2024-01' WHEN id < 60 THEN '2023-12' ELSE '2023-02' END"
    df = spark.range(100).selectExpr(
        f"{month_expr} AS month", "to_timestamp_ntz(month) AS called_at"
    )
    assert {
        row.month
        for row in splits.holdout_rows(splits.time_split(df, "called_at")).collect()
    } == test_months
