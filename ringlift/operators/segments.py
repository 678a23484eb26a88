"""Response rate analysis by segment."""

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, pandas_udf

from ringlift.functions.sql import array_literal, literal, quote
from ringlift.functions.values import Bands, safe_divide
from ringlift.operators.columns import (
    count_cells,
    count_rows,
    get_value_count_columns,
    value_counts,
)
from ringlift.operators.frames import aggregate, with_columns, project, create_small_df
from ringlift.operators.ordering import with_row_number
from ringlift.session import checkpoint


def _count_positives(df: DataFrame) -> str:
    return count_cells(df, "label = 1")


def _with_table_totals(summary_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add a `whole` struct with the overall `total` and `yes_count` of `df` to each summary row."""
    totals_df = df.selectExpr(
        f"struct({count_rows(df)} AS total, {count_rows(df, 'label = 1')} AS yes_count)"
    )
    return summary_df.withColumn("whole", totals_df.scalar())


def conversion_by_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each value's response rate and its `position` within the column, ranked by descending rate."""
    counts_df = value_counts(df, columns, yes_count=_count_positives(df))
    rates_df = project(
        counts_df,
        "feature",
        "value",
        "total",
        "yes_count",
        conversion_rate="yes_count / total",
    )
    return with_row_number(rates_df, ["-conversion_rate", "value"], by=["feature"])


def segment_summary(
    df: DataFrame, dimensions: Mapping[str, str], always: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Compute each segment's size, percentage of rows and response percentage for several dimensions in one scan.

    `dimensions` maps a name to an expression that returns a row's segment, or null if it has none. The
    (dimension, segment) pairs in `always` are included even when they are empty.
    """
    segment_exprs = {name: f"string({expr})" for name, expr in dimensions.items()}
    segments_df = project(df, "label", *get_value_count_columns(df), **segment_exprs)
    counts_df = value_counts(
        segments_df, list(dimensions), yes_count=_count_positives(df)
    )
    counts_df = project(
        counts_df,
        dimension="feature",
        segment="value",
        total="total",
        yes_count="yes_count",
    )
    if always:
        zero_counts_df = create_small_df(
            df.sparkSession,
            [(*pair, 0, 0) for pair in always],
            counts_df.schema.toDDL(),
        )
        combined_df = counts_df.union(zero_counts_df)
        counts_df = aggregate(
            combined_df,
            ["dimension", "segment"],
            total="sum(total)",
            yes_count="sum(yes_count)",
        )
    return project(
        _with_table_totals(counts_df, df),
        *counts_df.columns,
        pct_of_all=safe_divide("100 * total", "whole.total", if_zero=0.0),
        yes_pct=safe_divide("100 * yes_count", "total", if_zero=0.0),
    )


def band_summary(df: DataFrame, column: str, bands: Bands) -> DataFrame:
    """Compute the size and response percentage of each band of a numeric column. Empty bands have a null rate."""
    banded_df = project(
        df,
        "label",
        *get_value_count_columns(df),
        band_index=bands.index_of(quote(column)),
    )
    counts_df = aggregate(
        banded_df, ["band_index"], total=count_cells(df), yes_count=_count_positives(df)
    )
    band_names_df = create_small_df(
        df.sparkSession, enumerate(bands.names), "band_index int, band string"
    )
    joined_df = band_names_df.join(broadcast(counts_df), "band_index", "left").fillna(
        0, ["total", "yes_count"]
    )
    return with_columns(joined_df, yes_pct=safe_divide("100 * yes_count", "total"))


def crosstab_margins(
    df: DataFrame, columns: Sequence[str], outcome_col: str
) -> DataFrame:
    """Cross-tabulate each column with the outcome, including zero counts. A null value or outcome marks a margin.

    `share` is the cell count divided by its value's marginal total, so for a positive outcome it is the response rate.
    """
    non_null_df = project(
        df, *columns, *get_value_count_columns(df), outcome=quote(outcome_col)
    ).dropna(subset=["outcome"])
    grouping_sets = [
        ("feature", "value", "outcome"),
        ("feature", "value"),
        ("feature", "outcome"),
        ("feature",),
    ]
    cells_df = value_counts(non_null_df, columns, by=["outcome"])
    counts_df = checkpoint(
        cells_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
            F.sum("total").alias("total")
        )
    )
    row_margins_df = counts_df.where("outcome IS NULL").selectExpr(
        "feature", "value", "total AS row_total"
    )
    outcomes_df = counts_df.where("value IS NULL").select("feature", "outcome")
    grid_df = row_margins_df.join(outcomes_df, "feature").unionByName(
        counts_df, allowMissingColumns=True
    )
    total_expr = "coalesce(max(total), 0)"
    return aggregate(
        grid_df,
        grouping_sets[0],
        total=total_expr,
        share=f"{total_expr} / max(row_total)",
    )


def _with_lift(
    counts_df: DataFrame, df: DataFrame, keys: Sequence[str], min_count: int
) -> DataFrame:
    return project(
        _with_table_totals(counts_df.where(f"total >= {min_count}"), df),
        *keys,
        "total",
        "yes_count",
        conversion="yes_count / total",
        lift=safe_divide("yes_count / total", "whole.yes_count / whole.total"),
    )


def segment_lift(df: DataFrame, columns: Sequence[str], min_count: int) -> DataFrame:
    """Compute the response rate and lift over the base rate for each value with at least `min_count` rows."""
    return _with_lift(
        value_counts(df, columns, yes_count=_count_positives(df)),
        df,
        ["feature", "value"],
        min_count,
    )


def pair_segment_lift(
    df: DataFrame, columns: Sequence[str], min_count: int
) -> DataFrame:
    """Compute `segment_lift` for the value combinations of every pair of columns.

    Rows are pre-aggregated on all `columns`, so only distinct combinations are expanded into pairs.
    """
    strings_df = project(
        df, "label", **{column: f"string({quote(column)})" for column in columns}
    )
    grouped_df = aggregate(
        strings_df, columns, total="count(*)", yes_count=_count_positives(df)
    )
    pairs = list(combinations(columns, 2))
    stack_args = ", ".join(
        f"{index}, {quote(col_a)}, {quote(col_b)}"
        for index, (col_a, col_b) in enumerate(pairs)
    )
    stacked_df = grouped_df.selectExpr(
        "total",
        "yes_count",
        f"stack({len(pairs)}, {stack_args}) AS (pair, value_a, value_b)",
    )
    counts_df = aggregate(
        stacked_df.dropna(),
        ["pair", "value_a", "value_b"],
        total="sum(total)",
        yes_count="sum(yes_count)",
    )
    features_a, features_b = zip(*pairs)
    with_features_df = with_columns(
        counts_df,
        feature_a=f"{array_literal(features_a)}[pair]",
        feature_b=f"{array_literal(features_b)}[pair]",
    )
    return _with_lift(
        with_features_df,
        df,
        ["feature_a", "value_a", "feature_b", "value_b"],
        min_count,
    )


def mutual_information(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the mutual information, in nats, between each value's one-hot indicator and the label.

    Each 2x2 contingency table is derived from value counts and table totals, so no indicators are materialized.
    """
    counts_df = _with_table_totals(
        value_counts(df, columns, yes_count=_count_positives(df)), df
    )
    complement_total = "(whole.total - total)"
    negative_total = "(whole.total - whole.yes_count)"
    contingency_cells = [
        ("yes_count", "total", "whole.yes_count"),
        ("(total - yes_count)", "total", negative_total),
        ("(whole.yes_count - yes_count)", complement_total, "whole.yes_count"),
        (f"({negative_total} - total + yes_count)", complement_total, negative_total),
    ]
    terms = " + ".join(
        f"IF({cell} = 0, 0D, {cell} / whole.total * ln(({cell} / {row_total}) / ({column_total} / whole.total)))"
        for cell, row_total, column_total in contingency_cells
    )
    return project(
        counts_df, "feature", "value", "total", information=f"greatest(0D, {terms})"
    )


def bootstrap_rate_interval(
    df: DataFrame,
    column: str,
    confidence: float = 0.95,
    num_resamples: int = 1_000,
    seed: int = 42,
) -> DataFrame:
    """Compute the response rate for each value of a column, with a percentile bootstrap confidence interval.

    The number of positives in n rows sampled with replacement is binomial, so each resample is a single
    draw based on the group's size and rate, and no rows are copied.
    """
    tail_quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @pandas_udf("array<double>")
    def compute_interval(
        seeds: pd.Series, totals: pd.Series, rates: pd.Series
    ) -> pd.Series:
        resampled_rates = (
            np.random.default_rng(s).binomial(n, p, num_resamples) / n
            for s, n, p in zip(seeds, totals, rates)
        )
        return pd.Series(
            [
                np.quantile(group_rates, tail_quantiles)
                for group_rates in resampled_rates
            ],
            dtype=object,
        )

    rates_df = aggregate(
        df.dropna(subset=[column]),
        [column],
        total="count(*)",
        rate=f"{_count_positives(df)} / count(*)",
    )
    group_seed = F.expr(f"xxhash64({literal(seed)}, {quote(column)}) >>> 1")
    intervals_df = rates_df.withColumn(
        "bounds", compute_interval(group_seed, "total", "rate")
    )
    return project(
        intervals_df,
        column,
        "total",
        "rate",
        rate_low="bounds[0]",
        rate_high="bounds[1]",
    )
