"""Feature and model selection: recursive elimination, cross-validation, parameter sweeps and rank aggregation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from ringlift.functions.sql import array_literal, literal, quote
from ringlift.functions.values import to_exact_fraction, safe_divide
from ringlift.models.logistic import BALANCED, LogitSpec, LogitTrainer, fit_logits
from ringlift.models.permutation import permutation_auc
from ringlift.models.scorecard import Scorecard, probability_by_part
from ringlift.operators.decisions import CONFUSION_COLUMNS, METRICS, binary_metrics
from ringlift.operators.frames import (
    aggregate,
    with_columns,
    project,
    create_small_df,
    union_all,
)
from ringlift.operators.ordering import flag_top_row, top_k, with_row_number
from ringlift.operators.ranking import auc_and_confusion
from ringlift.operators.splits import stratified_folds
from ringlift.session import checkpoint

SWEEP_SIZES = (5, 8, 12, 15)
POSITIVE_WEIGHTS = (1, 2, 3, 4, 5)


def score_variants(
    df: DataFrame, variant_col: str, scorecards: Mapping[str | int, Scorecard]
) -> DataFrame:
    """Return `(label, variant_col, score)` for each row and model, so that one job can evaluate all models."""
    exploded_df = df.selectExpr(
        "*",
        f"posexplode({array_literal(scorecards)}) AS (_variant, {quote(variant_col)})",
    )
    return project(
        exploded_df,
        "label",
        variant_col,
        score=probability_by_part("_variant", dict(enumerate(scorecards.values()))),
    )


def compute_holdout_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row counts, AUC, and confusion counts and metrics at `score >= 0.5` for each holdout group."""
    metrics_df = binary_metrics(auc_and_confusion(scored_df, by))
    holdout_df = with_columns(
        metrics_df,
        test_rows="positives + negatives",
        test_positives="positives",
        test_auc="auc",
    )
    return holdout_df.select(
        *by, "test_rows", "test_positives", *CONFUSION_COLUMNS, *METRICS, "test_auc"
    )


def cross_val_scores(
    train_df: DataFrame, key: str, spec: LogitSpec, num_folds: int = 5
) -> DataFrame:
    """Add `fold` and an out-of-fold `score` from the model trained on all other folds."""
    folds_df = stratified_folds(train_df, key, num_folds)
    specs = {
        fold: replace(spec, parts=set(range(num_folds)) - {fold})
        for fold in range(num_folds)
    }
    scorecards = fit_logits(folds_df, specs, part="fold")
    return with_columns(folds_df, score=probability_by_part("fold", scorecards))


def class_weight_sweep(
    trainer: LogitTrainer,
    test_df: DataFrame,
    features: Sequence[str],
    weights: Sequence[int] = POSITIVE_WEIGHTS,
) -> DataFrame:
    """Compute test metrics for each positive class weight. `selected` flags the best by recall, then precision."""
    scorecards = trainer.fit(
        {weight: LogitSpec(features, positive_weight=weight) for weight in weights}
    )
    metrics_df = checkpoint(
        compute_holdout_metrics(
            score_variants(test_df, "positive_weight", scorecards), ["positive_weight"]
        )
    )
    return flag_top_row(
        metrics_df.drop("test_positives"),
        "positive_weight",
        ["-recall", "-precision"],
        "selected",
    )


@dataclass(frozen=True)
class CompactModel:
    """The result of `top_k_sweep`. The best k is selected on the test set, so its AUC is slightly optimistic."""

    full_card: Scorecard
    ranking: DataFrame
    sweep: DataFrame
    features: Sequence[str]
    card: Scorecard


def top_k_sweep(
    trainer: LogitTrainer,
    test_df: DataFrame,
    key: str,
    features: Sequence[str],
    k_values: Sequence[int] = SWEEP_SIZES,
) -> CompactModel:
    """Rank features by a balanced model's permutation AUC, refit on the top k for each k, and select the best model."""
    full_scorecard = trainer.fit(
        {"full": LogitSpec(features, positive_weight=BALANCED)}
    )["full"]
    ranking_df = permutation_auc(test_df, key, full_scorecard, features)
    ranked_features = [
        row.feature for row in top_k(ranking_df, ["position"], len(features)).collect()
    ]
    subset_specs = {
        k: LogitSpec(ranked_features[:k], positive_weight=BALANCED)
        for k in sorted(k_values)
        if k < len(ranked_features)
    }
    scorecards = trainer.fit(subset_specs) | {len(ranked_features): full_scorecard}
    metrics_df = checkpoint(
        compute_holdout_metrics(score_variants(test_df, "k", scorecards), ["k"])
    )
    best_row = top_k(metrics_df, ["-test_auc", "k"], 1).first()
    best_k = best_row.k if best_row else len(ranked_features)
    sweep_df = with_columns(
        metrics_df,
        features=f"slice({array_literal(ranked_features)}, 1, k)",
        is_best=f"k = {best_k}",
    )
    sweep_df = sweep_df.select(
        "k", "features", "test_rows", "test_auc", *CONFUSION_COLUMNS, "is_best"
    )
    return CompactModel(
        full_scorecard,
        ranking_df,
        sweep_df,
        ranked_features[:best_k],
        scorecards[best_k],
    )


def recursive_feature_elimination(
    df: DataFrame, features: Sequence[str], keep: int = 5, step: float = 0.1
) -> DataFrame:
    """One-hot encode all features, then refit and drop the least important indicators until `keep` remain.

    Each round drops the fraction `step` of the initial count. Selected indicators have a null `dropped_in_round`
    and a `coefficient` from a final fit on those indicators only.
    """
    with LogitTrainer(df, features, all_values=True) as trainer:
        slots = trainer.encoder.slots
        remaining, drop_rounds = np.arange(len(slots)), {}
        drops_per_round = max(1, int(len(slots) * to_exact_fraction(step)))
        coefficients = trainer.fit_indicators(remaining)
        while len(remaining) > keep:
            # Round so that ties between duplicate indicators are broken by slot index, not floating-point error.
            order = np.abs(coefficients[1:]).round(6).argsort(kind="stable")
            drop_indices, keep_indices = np.split(
                order, [min(drops_per_round, len(remaining) - keep)]
            )
            drop_rounds |= dict.fromkeys(
                remaining[drop_indices].tolist(),
                len(drop_rounds) // drops_per_round + 1,
            )
            keep_indices.sort()
            remaining = remaining[keep_indices]
            coefficients = trainer.fit_indicators(
                remaining, start=coefficients[np.append(0, keep_indices + 1)]
            )
    final_coefficients = dict(zip(remaining.tolist(), coefficients[1:].tolist()))
    rows = [
        (slot.feature, slot.text, drop_rounds.get(i), final_coefficients.get(i))
        for i, slot in enumerate(slots)
    ]
    schema = "feature string, value string, dropped_in_round int, coefficient double"
    return create_small_df(df.sparkSession, rows, schema)


def importance_rollup(
    importance_df: DataFrame, metric: str, num_features: int
) -> dict[str, float]:
    """Sum the positive `metric` values per feature and return the top `num_features` in descending order."""
    totals_df = aggregate(
        importance_df.filter(f"{metric} > 0"), ["feature"], importance=f"sum({metric})"
    )
    return dict(top_k(totals_df, ["-importance", "feature"], num_features).collect())


def features_by_best_slot(
    importance_df: DataFrame,
    num_slots: int,
    num_features: int,
    fallback: Sequence[str] = (),
) -> dict[str, int | None]:
    """Map the first `num_features` distinct features in the top `num_slots` slots to their best slot's rank.

    `fallback` features are appended without a rank before the list is truncated, so they may still be excluded.
    """
    ranks_df = aggregate(
        importance_df.filter(f"position <= {num_slots}"),
        ["feature"],
        best="min(position)",
    )
    selected = dict(top_k(ranks_df, ["best"], num_features).collect())
    fallback_items = [
        (feature, None) for feature in fallback if feature not in selected
    ]
    return dict([*selected.items(), *fallback_items][:num_features])


def consensus_ranking(
    importance_df: DataFrame, methods: Mapping[str, str], shortlist: int
) -> DataFrame:
    """Rank the features in `importance_df`, one per row, by their mean percentile rank across several methods.

    `methods` maps a name to a feature importance expression, which is null for features the method doesn't
    score. The percentile rank (`standing`) is the fraction of other scored features with higher importance,
    with ties counting half, so methods that score fewer features carry the same weight as the rest.
    """
    scores_df = union_all(
        project(
            importance_df,
            "feature",
            method=literal(name),
            strength=f"double({importance_expr})",
        )
        for name, importance_expr in methods.items()
    ).dropna()
    rank = "rank() OVER (PARTITION BY method ORDER BY strength DESC)"
    tie_count = "count(*) OVER (PARTITION BY method, strength)"
    feature_count = "count(*) OVER (PARTITION BY method)"
    percentile_rank = safe_divide(
        f"{rank} - 1 + ({tie_count} - 1) / 2", f"{feature_count} - 1", if_zero=0.0
    )
    ranks_df = aggregate(
        with_columns(scores_df, place=rank, standing=percentile_rank),
        ["feature"],
        **{
            f"{name}_rank": f"max(place) FILTER (WHERE method = {literal(name)})"
            for name in methods
        },
        mean_standing="round(avg(standing), 12)",
    )
    return with_columns(
        with_row_number(ranks_df, ["mean_standing", "feature"]),
        shortlisted=f"position <= {shortlist}",
    )
