"""Test the generic operators with arbitrary schemas, skewed keys, and code paths used only for large inputs."""

import numpy as np
import pytest

from ringlift.errors import SizeLimitExceededError
from ringlift.operators import encoding, joins, ordering, profile, ranking, segments
from ringlift.operators.columns import infer_column_roles, select_features
from ringlift.operators.frames import aggregate, collect_bounded, project
from ringlift.operators.quantiles import quantile
from ringlift.plans import intake, intake_sql
from tests.support.brute_force import auc, to_pandas_by_id
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    rows,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows skewed on `shop`: 50% share a hot key, 10% have a null key, and the rest form small groups."""
    return spark.range(3_000, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE id % 311 END AS shop",
        "IF(id % 3 = 0, 0.5D, pmod(hash(id), 400) / 400) AS score",
        "int(pmod(hash(id, 1), 5) = 0) AS label",
    )


def test_running_totals_span_slice_boundaries(skewed, many_slices):
    actual = to_pandas_by_id(
        ordering.running_totals(skewed, ["-score", "id"], ["shop"], sold="label"), "id"
    )
    groups = (
        actual.sort_values("score", ascending=False, kind="stable")
        .groupby("shop", dropna=False)
        .label
    )
    assert list(actual.sold_through) == list(groups.cumsum().sort_index())
    assert list(actual.sold_all) == list(groups.transform("sum").sort_index())


def test_hot_key_is_distributed_across_slices(skewed, many_slices):
    slice_sizes_df = (
        ordering.assign_range_slices(skewed, ["score", "id"], ["shop"])
        .groupBy("_slice")
        .count()
    )
    assert max(size for _, size in slice_sizes_df.collect()) < 3_000 / 4


def test_auc_and_quantiles_handle_skewed_and_null_keys(skewed, many_slices):
    groups = skewed.toPandas().fillna({"shop": -1}).groupby("shop")
    for metrics_df in (
        ranking.roc_auc(skewed, ["shop"]),
        ranking.capacity_cutoff(skewed, ["shop"]),
    ):
        expected = [
            auc(group.label, group.score) if group.label.nunique() == 2 else np.nan
            for _, group in groups
        ]
        assert list(
            to_pandas_by_id(metrics_df.fillna({"shop": -1}), "shop").auc
        ) == pytest.approx(expected, nan_ok=True)
    counts_df = aggregate(skewed, ["shop", "score"], total="count(*)")
    totals_df = ordering.running_totals(counts_df, ["score"], ["shop"], rows="total")
    actual = aggregate(
        totals_df, ["shop"], third=quantile(0.33, "score", "rows")
    ).fillna({"shop": -1})
    assert list(to_pandas_by_id(actual, "shop").third) == pytest.approx(
        list(groups.score.quantile(0.33))
    )


def test_top_k_is_limited_before_the_shuffle(skewed):
    assert rows(ordering.top_k(skewed, ["-id"], 2).select("id")) == [(2_998,), (2_999,)]
    top_k_df = ordering.top_k_per_group(skewed, ["shop"], ["id"], 2)
    assert "Partial" in get_physical_plan(top_k_df)
    assert rows(top_k_df.where("shop = 0").select("id", "position")) == [(0, 1), (2, 2)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_above_broadcast_threshold_uses_salted_join(
    skewed, many_slices, monkeypatch, how
):
    lookup_df = aggregate(skewed.where("shop < 200"), ["shop"], size="count(*)")
    expected = rows(skewed.join(lookup_df, "shop", how))
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.join_lookup(skewed, lookup_df, "shop", how)
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    salted_df = joins.join_lookup(skewed, lookup_df, "shop", how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert_rows(salted_df, expected)
    partition_sizes_df = (
        project(salted_df, task="spark_partition_id()").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 1_000


def test_upload_lines_join_to_headers_without_broadcast(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_sql(
        intake.read_upload_files(spark, awkward_data),
        intake_sql.UPLOADED_CELLS,
        awkward_data,
    )


def test_stored_scales_standardize_new_data(spark):
    scales = encoding.fit_scales(
        spark.createDataFrame([(1, 0.1), (2, 0.1), (3, 0.1)], "a int, b double"),
        ["a", "b"],
    )
    loaded_scales = encoding.load_scales(encoding.build_scale_table(spark, scales))
    scaled_df = spark.range(1).selectExpr(
        loaded_scales["a"].standardize("5"), loaded_scales["b"].standardize("5")
    )
    assert_rows(scaled_df, [(3 * 1.5**0.5, 4.9)])


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(SizeLimitExceededError, match="more than 4 things"):
        collect_bounded(spark.range(5), 4, "things")


def test_operators_support_arbitrary_schemas(spark):
    df = spark.createDataFrame(
        [
            (1, 1.0, "b", True, 1),
            (2, 2.0, "a", True, 0),
            (3, 4.0, "b", False, 1),
            (4, 10.0, "a", None, 0),
        ],
        "id int, `net.price` float, `sales channel` string, member boolean, label int",
    )
    feature_cols = select_features(df, without=["id"])
    assert infer_column_roles(df, feature_cols) == (
        ("sales channel", "member"),
        ("net.price",),
    )
    defaults_df = profile.feature_defaults(df, feature_cols).select(
        "feature", "default_text", "default_number"
    )
    assert_rows(
        defaults_df,
        [
            ("member", "true", None),
            ("net.price", None, 3.0),
            ("sales channel", "a", None),
        ],
    )
    lift_df = segments.segment_lift(df, feature_cols, min_count=2).select(
        "value", "lift"
    )
    assert_rows(lift_df, [("a", 0.0), ("b", 2.0), ("true", 1.0)])
