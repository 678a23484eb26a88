"""Call frequency analysis: the conversion curve, its peak and stopping rules.

Only `conversion_curve` scans the contact rows. Everything else operates on the aggregated curve, which has
one row per call count and group, regardless of the number of contacts.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from ringlift.functions.sql import array_literal, case_when, literal, quote
from ringlift.functions.values import polynomial_features, safe_divide
from ringlift.operators.columns import count_cells, get_value_count_columns
from ringlift.operators.frames import (
    aggregate,
    collect_bounded,
    with_columns,
    project,
    with_group_aggregate,
)
from ringlift.operators.joins import join_lookup
from ringlift.operators.ordering import running_totals, top_k
from ringlift.operators.quantiles import quantile

# Minimum number of contacts for a curve point to be supported, i.e. eligible as the peak or a stopping point.
MIN_SUPPORT = 10
# Percentage drops from the peak rate at which the call advice changes.
REDUCTION_LEVELS = (5, 15, 29, 36)
HARD_STOP_PCT = 1
MAX_TREND_POINTS = 10_000

_PEAK = "max_by(struct(calls, total, yes_count, conversion_rate), IF(supported, struct(conversion_rate, ~calls), NULL))"
_AFTER_PEAK = "supported AND calls > peak.calls"


def curve_from_counts(
    counts_df: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Add `conversion_rate` and `supported` to a DataFrame of `calls`, `total` and `yes_count`."""
    return with_columns(
        counts_df,
        conversion_rate="yes_count / total",
        supported=f"total >= {min_support}",
    )


def conversion_curve(
    df: DataFrame,
    calls_col: str,
    by: Sequence[str] = (),
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Compute the response rate per call count as `(*by, calls, total, yes_count, conversion_rate, supported)`."""
    non_null_df = project(
        df, *by, "label", *get_value_count_columns(df), calls=quote(calls_col)
    ).filter("calls IS NOT NULL")
    counts_df = aggregate(
        non_null_df,
        [*by, "calls"],
        total=count_cells(df),
        yes_count=count_cells(df, "label = 1"),
    )
    return curve_from_counts(counts_df, min_support)


def with_peak_point(df: DataFrame, curve_df: DataFrame) -> DataFrame:
    """Add a `peak` struct holding the supported point with the highest rate, or null if none is supported.

    Ties are broken by the lowest call count.
    """
    return df.withColumn("peak", curve_df.selectExpr(_PEAK).scalar())


def with_before_peak_flag(
    df: DataFrame, calls_col: str, curve_df: DataFrame
) -> DataFrame:
    """Add a `before_peak` flag that is true when the row's call count is at most the peak's."""
    return with_columns(
        with_peak_point(df, curve_df), before_peak=f"{quote(calls_col)} <= peak.calls"
    ).drop("peak")


def rank_top_points(curve_df: DataFrame, k: int) -> DataFrame:
    """Add `top_position`, which ranks the top `k` supported points by rate and is null for all others."""
    top_df = top_k(curve_df.filter("supported"), ["-conversion_rate", "calls"], k)
    top_calls_df = top_df.selectExpr(
        "sort_array(collect_list(struct(-conversion_rate, calls))).calls"
    )
    ranked_df = curve_df.withColumn("best_calls", top_calls_df.scalar())
    return project(
        ranked_df,
        *curve_df.columns,
        top_position="int(nullif(array_position(best_calls, calls), 0))",
    )


def _rate_drop_exceeds(percent: int) -> str:
    """Build a predicate for a rate more than `percent` below the peak rate, cross-multiplying to avoid rounding."""
    scaled_rate = "CAST(yes_count AS DECIMAL(17)) * peak.total * 100"
    scaled_threshold = f"CAST(peak.yes_count AS DECIMAL(17)) * total * {100 - percent}"
    return f"({scaled_rate} < {scaled_threshold})"


_STOP_RULES = {
    "peak_calls": "max(peak.calls)",
    "peak_rate": "max(peak.conversion_rate)",
    "half_peak_calls": f"min(IF({_AFTER_PEAK} AND {_rate_drop_exceeds(50)}, calls, NULL))",
    "hard_stop_calls": f"min(IF(supported AND 100 * yes_count < {HARD_STOP_PCT} * total, calls, NULL))",
}


def stop_rules(curve_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's peak, first post-peak point below half the peak rate, and first point below 1%."""
    return aggregate(
        with_group_aggregate(curve_df, by, "peak", _PEAK),
        by,
        total="coalesce(sum(total), 0)",
        supported_points="int(count_if(supported))",
        **_STOP_RULES,
    )


def curve_summary(curve_df: DataFrame) -> DataFrame:
    """Return one row with the stop rules, call statistics for converters, and the rates before and after the peak.

    The peak is included in `before_rate`, and `relative_drop` is the fraction of that rate lost after the peak.
    """
    before_rate, after_rate = (
        safe_divide(
            f"sum(yes_count) FILTER (WHERE {condition})",
            f"sum(total) FILTER (WHERE {condition})",
        )
        for condition in ("calls <= peak.calls", "calls > peak.calls")
    )
    return aggregate(
        running_totals(
            with_peak_point(curve_df, curve_df), ["calls"], converted="yes_count"
        ),
        [],
        **_STOP_RULES,
        converters="coalesce(sum(yes_count), 0)",
        mean_calls=safe_divide("sum(double(calls) * yes_count)", "sum(yes_count)"),
        median_calls=quantile(
            0.5, "IF(yes_count > 0, double(calls), NULL)", "converted"
        ),
        min_calls="min(calls) FILTER (WHERE yes_count > 0)",
        max_calls="max(calls) FILTER (WHERE yes_count > 0)",
        before_rate=before_rate,
        after_rate=after_rate,
        relative_drop=safe_divide(f"{before_rate} - {after_rate}", before_rate),
    )


def compare_before_after_peak(curve_df: DataFrame) -> DataFrame:
    """Return the contact count and rate on each side of the peak, with the difference from the other side's rate."""
    sides_df = aggregate(
        with_before_peak_flag(curve_df, "calls", curve_df).dropna(
            subset=["before_peak"]
        ),
        ["before_peak"],
        total="sum(total)",
        yes_count="sum(yes_count)",
        conversion_rate="sum(yes_count) / sum(total)",
    )
    with_totals_df = sides_df.withColumn(
        "whole",
        curve_df.selectExpr(
            "struct(sum(total) AS total, sum(yes_count) AS yes)"
        ).scalar(),
    )
    other_rate = safe_divide("whole.yes - yes_count", "whole.total - total")
    return project(
        with_totals_df,
        *sides_df.columns,
        rate_difference=f"conversion_rate - {other_rate}",
    )


def reduction_thresholds(
    curve_df: DataFrame, levels: Sequence[int] = REDUCTION_LEVELS
) -> DataFrame:
    """For each level, find the first supported post-peak point whose rate has dropped by more than that percentage."""
    crossing_exprs = ", ".join(
        f"min(IF({_AFTER_PEAK} AND {_rate_drop_exceeds(level)}, struct(calls, conversion_rate), NULL))"
        for level in levels
    )
    crossings_df = aggregate(
        with_peak_point(curve_df, curve_df),
        [],
        peak="max(peak)",
        crossings=f"array({crossing_exprs})",
    )
    return project(
        crossings_df.selectExpr(
            "*", f"posexplode({array_literal(levels)}) AS (level, reduction_pct)"
        ),
        "reduction_pct",
        peak_calls="peak.calls",
        target_rate="peak.conversion_rate * (1 - reduction_pct / 100)",
        first_below_calls="crossings[level].calls",
        rate_there="crossings[level].conversion_rate",
        stop_after="crossings[level].calls - 1",
    )


def stop_rule_savings(curve_df: DataFrame) -> DataFrame:
    """Compute the calls that each call limit would have saved and the subscribers it would have retained."""
    cumulative_df = running_totals(
        curve_df.filter("calls >= 1"),
        ["calls"],
        contacts="total",
        dialled="calls * total",
        subscribers="yes_count",
    )
    calls_made = "(dialled_through + calls * (contacts_all - contacts_through))"
    return project(
        cumulative_df,
        call_limit="calls",
        calls_made=calls_made,
        calls_saved=f"dialled_all - {calls_made}",
        subscribers_kept="subscribers_through",
        kept_share=safe_divide("subscribers_through", "subscribers_all"),
        calls_per_subscriber=safe_divide(calls_made, "subscribers_through"),
    )


def polynomial_trend(
    curve_df: DataFrame, max_calls: int = 20, degree: int = 3
) -> DataFrame:
    """Smooth the curve up to `max_calls` with an unweighted least-squares polynomial fit."""
    points_df = curve_df.filter(f"calls <= {max_calls}").select(
        "calls", "conversion_rate"
    )
    calls, rates = (
        np.array(sorted(collect_bounded(points_df, MAX_TREND_POINTS, "trend points")))
        .reshape(-1, 2)
        .T
    )
    if len(set(rates)) < 2:
        return with_columns(
            points_df, fitted_rate="conversion_rate", r_squared="double(NULL)"
        )
    if len(calls) <= degree + 1:
        return with_columns(points_df, fitted_rate="conversion_rate", r_squared="1D")
    trend = np.polynomial.Polynomial.fit(calls, rates, degree)
    offset, scale = trend.mapparms()
    powers = polynomial_features(
        f"({literal(offset)} + {literal(scale)} * calls)", degree
    )
    return with_columns(
        points_df,
        fitted_rate=" + ".join(
            f"{literal(coef)} * {power}" for coef, power in zip(trend.coef, powers)
        ),
        r_squared=literal(1 - np.mean((rates - trend(calls)) ** 2) / np.var(rates)),
    )


def with_call_advice(clients_df: DataFrame, curve_df: DataFrame) -> DataFrame:
    """Add advice for each client by comparing the observed rate at their `calls` value with the peak rate.

    Call counts missing from the curve get a rate of 0. If the curve has no peak, the result is empty.
    """
    within_near_optimal, within_high, within_not_recommended, within_stop_soon = (
        f"NOT {_rate_drop_exceeds(level)}" for level in REDUCTION_LEVELS
    )
    advice_expr = case_when(
        [
            ("calls = peak.calls", "'optimal'"),
            (within_near_optimal, "'near_optimal'"),
            (within_high, "'high'"),
            ("calls < peak.calls", "'building'"),
            (within_not_recommended, "'not_recommended'"),
            (within_stop_soon, "'stop_soon'"),
        ],
        otherwise="'stop'",
    )
    joined_df = join_lookup(
        clients_df, curve_df.select("calls", "total", "yes_count"), "calls", "left"
    )
    with_peak_df = with_peak_point(
        joined_df.fillna({"total": 1, "yes_count": 0}), curve_df
    ).filter("peak IS NOT NULL")
    return project(
        with_peak_df,
        *clients_df.columns,
        observed_rate="yes_count / total",
        before_peak="calls <= peak.calls",
        reduction_pct=safe_divide(
            "100 * (peak.conversion_rate - yes_count / total)",
            "peak.conversion_rate",
            if_zero=0.0,
        ),
        advice=advice_expr,
    )
