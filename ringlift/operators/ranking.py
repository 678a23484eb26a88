"""Ranking metrics for model scores: ROC, decile lift and the score cutoff for a call capacity.

The exact metrics aggregate to one row per distinct score, which removes ties before sorting, and then use
range-partitioned running totals to avoid skew from large groups or frequent scores.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from ringlift.functions.sql import (
    array_literal,
    group_key,
    quote,
    quote_all,
    explode_structs,
    struct_of,
)
from ringlift.functions.values import (
    apply_threshold,
    to_exact_fraction,
    is_finite,
    safe_divide,
)
from ringlift.operators.frames import aggregate, with_columns, project
from ringlift.operators.joins import join_group_aggregates
from ringlift.operators.ordering import running_totals, assign_range_slices
from ringlift.operators.profile import SKETCH_ACCURACY
from ringlift.operators.quantiles import quantile, at_or_above_quantile

SKETCH_POINTS = 1_000
# Default fraction of clients that a campaign can call.
CALL_CAPACITY = 0.2


def _concordant_pairs(cumulative_negatives: str) -> str:
    """Build an aggregate counting positive-negative pairs where the positive scores higher. Ties count as 0.5."""
    return f"sum(positives * ({cumulative_negatives} - negatives / 2))"


def _auc(concordant_pairs: str) -> str:
    return safe_divide(concordant_pairs, "double(sum(positives)) * sum(negatives)")


def score_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `positives` and `negatives` for each distinct finite score."""
    # Filter after aggregating so the optimizer does not evaluate the model's scoring expression twice.
    positives, negatives = (
        f"count_if(label = {label} AND {is_finite('score')})" for label in (1, 0)
    )
    counts_df = aggregate(
        scored_df, [*by, "score"], positives=positives, negatives=negatives
    )
    return counts_df.filter("positives + negatives > 0")


def auc_from_slices(
    slices_df: DataFrame, by: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute AUC from each slice's `positives`, `negatives` and `wins` (concordant pairs within the slice).

    `_slice` must number the score ranges in ascending order.
    """
    # A group has at most one row per slice. A slice's positives also outrank the negatives in all lower slices.
    sorted_slices = (
        "sort_array(collect_list(struct(_slice, positives, negatives, wins)))"
    )
    merge_expr = struct_of(
        wins="so_far.wins + s.wins + s.positives * so_far.lower",
        lower="so_far.lower + s.negatives",
    )
    concordant_pairs = f"aggregate({sorted_slices}, {struct_of(wins='0D', lower='0D')}, (so_far, s) -> {merge_expr}).wins"
    total_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("positives", "negatives", *sum_cols)
    }
    return aggregate(slices_df, by, **total_exprs, auc=_auc(concordant_pairs))


def roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), **sum_exprs: str
) -> DataFrame:
    """Compute the exact area under the ROC curve for each group, or null if either class is missing.

    Any `sum_exprs`, which are expressions over the `score_counts` output, are summed in the same pass.
    """
    sliced_df = assign_range_slices(score_counts(scored_df, by), ["score"], by)
    keys = ["_slice", *by]
    slice_totals_df = aggregate(
        with_columns(
            sliced_df,
            _through=f"sum(negatives) OVER (PARTITION BY {quote_all(keys)} ORDER BY score)",
        ),
        keys,
        positives="sum(positives)",
        negatives="sum(negatives)",
        wins=_concordant_pairs("_through"),
        **{name: f"sum({expr})" for name, expr in sum_exprs.items()},
    )
    return auc_from_slices(slice_totals_df, by, list(sum_exprs))


def auc_and_confusion(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 0.5,
    **sum_exprs: str,
) -> DataFrame:
    """Compute `roc_auc` and the confusion matrix in one pass. Scores at or above `threshold` predict positive."""
    is_predicted_positive = apply_threshold("score", threshold)
    return roc_auc(
        scored_df,
        by,
        tp=f"IF({is_predicted_positive}, positives, 0)",
        fp=f"IF({is_predicted_positive}, negatives, 0)",
        fn=f"IF({is_predicted_positive}, 0, positives)",
        tn=f"IF({is_predicted_positive}, 0, negatives)",
        **sum_exprs,
    )


def roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positive rates at each distinct score, highest first. Point 0 is the origin."""
    cumulative_df = running_totals(
        score_counts(scored_df, by),
        ["-score"],
        by,
        points="1",
        tp="positives",
        fp="negatives",
    )
    # Explode each group's highest score into two rows to add the origin.
    points_df = with_columns(
        cumulative_df,
        point="explode(IF(points_through = 1, array(0L, 1L), array(points_through)))",
    )
    tp = "IF(point = 0, 0, tp_through)"
    fp = "IF(point = 0, 0, fp_through)"
    return project(
        points_df,
        *by,
        "point",
        threshold="IF(point = 0, NULL, score)",
        tp=tp,
        fp=fp,
        tpr=safe_divide(tp, "tp_all"),
        fpr=safe_divide(fp, "fp_all"),
    )


def capacity_fraction(capacity: float) -> Fraction:
    """Validate a call capacity and convert it to an exact fraction."""
    if not 0 < capacity <= 1:
        raise ValueError(f"A capacity is a share above 0 and up to 1, not {capacity}.")
    return to_exact_fraction(capacity)


def with_call_order(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    capacity: float = CALL_CAPACITY,
) -> DataFrame:
    """Add a 1-based `call_order` per group and flag the first `capacity` fraction, rounded up, as `within_capacity`."""
    numerator, denominator = capacity_fraction(capacity).as_integer_ratio()
    return project(
        running_totals(df, order, by, rows="1"),
        *df.columns,
        call_order="rows_through",
        within_capacity=f"(rows_through - 1) * {denominator} < rows_all * {numerator}",
    )


def capacity_cutoff(
    scored_df: DataFrame, by: Sequence[str] = (), capacity: float = CALL_CAPACITY
) -> DataFrame:
    """Compute each group's AUC and the cutoff, precision, recall and lift for its top `capacity` fraction.

    All rows tied at the cutoff are included, so `called` can exceed the capacity.
    """
    cutoff_quantile = 1 - capacity_fraction(capacity)
    cumulative_df = running_totals(
        score_counts(scored_df, by),
        ["score"],
        by,
        rows="positives + negatives",
        others="negatives",
    )
    is_called = at_or_above_quantile(cutoff_quantile, "rows")
    summary_df = aggregate(
        cumulative_df,
        by,
        total="sum(positives + negatives)",
        positives="sum(positives)",
        auc=_auc(_concordant_pairs("others_through")),
        cutoff=quantile(cutoff_quantile, "score", "rows"),
        called=f"sum(IF({is_called}, positives + negatives, 0))",
        called_positives=f"sum(IF({is_called}, positives, 0))",
    )
    return with_columns(
        summary_df,
        precision="called_positives / called",
        recall=safe_divide("called_positives", "positives"),
        lift=safe_divide("called_positives / called", "positives / total"),
    )


def decile_lift(
    scored_df: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the response rate and lift for each score decile, where 0 is the lowest.

    Deciles are score ranges, so tied scores share a decile and duplicate edges are dropped. A group with
    only one distinct score produces no rows.
    """
    cumulative_df = running_totals(
        score_counts(scored_df, by), ["score"], by, rows="positives + negatives"
    )
    quantiles = ", ".join(
        quantile(Fraction(index, num_bins), "score", "rows")
        for index in range(num_bins + 1)
    )
    with_edges_df = join_group_aggregates(
        cumulative_df,
        by,
        edges=f"array_distinct(array({quantiles}))",
        base_rate="sum(positives) / max(rows_all)",
    )
    edge_indicators = (
        f"int({index} < size(edges) - 1 AND get(edges, {index}) < score)"
        for index in range(1, num_bins)
    )
    binned_df = with_columns(
        with_edges_df.filter("size(edges) > 1"), decile=" + ".join(edge_indicators)
    )
    deciles_df = aggregate(
        binned_df,
        [*by, "decile"],
        total="sum(positives + negatives)",
        positives="sum(positives)",
        base_rate="max(base_rate)",
    )
    rate_expr = "positives / total"
    return with_columns(
        deciles_df, response_rate=rate_expr, lift=safe_divide(rate_expr, "base_rate")
    ).drop("base_rate")


def approx_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate AUC in one pass without a sort, to within 0.0014 of the exact value for any score distribution.

    Each class is approximated by `SKETCH_POINTS` evenly spaced quantiles of its scores. This shifts its CDF,
    and therefore the AUC, by at most half a quantile step plus the sketch's rank error.
    """
    probabilities = array_literal(
        (index + 0.5) / SKETCH_POINTS for index in range(SKETCH_POINTS)
    )
    sketches_df = aggregate(
        scored_df.filter(is_finite("score")),
        [*by, "label"],
        size="count(*)",
        points=f"percentile_approx(score, {probabilities}, {SKETCH_ACCURACY})",
    )
    counts_df = aggregate(
        with_columns(sketches_df, score="explode(points)", _group=group_key(by)),
        ["_group", *by, "score"],
        positives="count_if(label = 1)",
        negatives="count_if(label = 0)",
        all_positives="max(IF(label = 1, size, 0))",
        all_negatives="max(IF(label = 0, size, 0))",
    )
    return aggregate(
        with_columns(
            counts_df,
            _through="sum(negatives) OVER (PARTITION BY _group ORDER BY score)",
        ),
        by,
        positives="max(all_positives)",
        negatives="max(all_negatives)",
        auc=_auc(_concordant_pairs("_through")),
    )


def approx_gains(
    scored_df: DataFrame, capacity_pcts: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """For each capacity percentage, compute an approximate cutoff and exact counts of the rows at or above it."""
    probabilities = array_literal((100 - percent) / 100 for percent in capacity_pcts)
    cutoffs = f"percentile_approx(score, {probabilities}, {SKETCH_ACCURACY})"
    with_cutoffs_df = join_group_aggregates(
        scored_df.filter(is_finite("score")), by, cutoffs=cutoffs
    )
    gain_exprs = {
        f"gain_{index}": struct_of(
            capacity_pct=str(percent),
            total="count(*)",
            cutoff=f"max(cutoffs[{index}])",
            called=f"count_if(score >= cutoffs[{index}])",
            called_positives=f"count_if(score >= cutoffs[{index}] AND label = 1)",
        )
        for index, percent in enumerate(capacity_pcts)
    }
    counts_df = aggregate(
        with_cutoffs_df, by, positives="count_if(label = 1)", **gain_exprs
    )
    exploded_df = counts_df.selectExpr(
        *map(quote, by), explode_structs(gain_exprs), "positives"
    )
    return with_columns(
        exploded_df, recall=safe_divide("called_positives", "positives")
    ).drop("positives")
