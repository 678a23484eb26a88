"""Evaluation of thresholded scores: confusion counts and binary classification metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ringlift.functions.sql import array_literal, literal, explode_structs, struct_of
from ringlift.functions.values import apply_threshold, safe_divide
from ringlift.operators.frames import aggregate, with_columns

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "precision", "recall", "f1")
_TOTAL = "(tp + fp + fn + tn)"
_ACCURACY = safe_divide("tp + tn", _TOTAL, if_zero=0.0)


def _class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
    """Build precision, recall and F1 expressions for one class. Each is 0 when its denominator is 0."""
    return {
        "precision": safe_divide(tp, f"{tp} + {fp}", if_zero=0.0),
        "recall": safe_divide(tp, f"{tp} + {fn}", if_zero=0.0),
        "f1": safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}", if_zero=0.0),
    }


_POSITIVE_METRICS = _class_metrics("tp", "fp", "fn")
_NEGATIVE_METRICS = _class_metrics("tn", "fn", "fp")


def _count_outcomes(
    scored_df: DataFrame, by: Sequence[str], prediction_expr: str
) -> DataFrame:
    return aggregate(
        scored_df,
        by,
        tp=f"count_if({prediction_expr} AND label = 1)",
        fp=f"count_if({prediction_expr} AND label = 0)",
        fn=f"count_if(NOT {prediction_expr} AND label = 1)",
        tn=f"count_if(NOT {prediction_expr} AND label = 0)",
    )


def confusion_counts(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 0.5,
    strict: bool = False,
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` per group, predicting positive when `score >= threshold` (`>` if `strict`)."""
    return _count_outcomes(scored_df, by, apply_threshold("score", threshold, strict))


def confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot confusion counts to four rows of `actual`, `predicted` and `total`, including zero counts."""
    stack_expr = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, total)"
    )
    return counts_df.selectExpr("*", stack_expr).drop(*CONFUSION_COLUMNS)


def binary_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy and the positive class's precision, recall and F1 to confusion counts."""
    return with_columns(counts_df, accuracy=_ACCURACY, **_POSITIVE_METRICS)


def classification_report(counts_df: DataFrame) -> DataFrame:
    """Expand each row of confusion counts into four: one per class, plus macro and support-weighted averages."""
    macro_avg = {
        name: f"({_NEGATIVE_METRICS[name]} + {_POSITIVE_METRICS[name]}) / 2"
        for name in _POSITIVE_METRICS
    }
    weighted_avg = {
        name: safe_divide(
            f"{_NEGATIVE_METRICS[name]} * (tn + fp) + {_POSITIVE_METRICS[name]} * (tp + fn)",
            _TOTAL,
            if_zero=0.0,
        )
        for name in _POSITIVE_METRICS
    }
    entries = [
        ("no", _NEGATIVE_METRICS, "tn + fp"),
        ("yes", _POSITIVE_METRICS, "tp + fn"),
        ("macro", macro_avg, _TOTAL),
        ("weighted", weighted_avg, _TOTAL),
    ]
    explode_expr = explode_structs(
        struct_of(entry=literal(entry), **metrics, support=support, accuracy=_ACCURACY)
        for entry, metrics, support in entries
    )
    return counts_df.selectExpr("*", explode_expr).drop(*CONFUSION_COLUMNS)


def threshold_sweep(
    scored_df: DataFrame, threshold_pcts: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and per-class metrics at each threshold, given in percent, in a single pass."""
    exploded_df = with_columns(
        scored_df, threshold_pct=f"explode({array_literal(threshold_pcts)})"
    )
    counts_df = _count_outcomes(
        exploded_df, [*by, "threshold_pct"], "(score >= threshold_pct / 100)"
    )
    return with_columns(
        binary_metrics(counts_df),
        **{f"no_{name}": expr for name, expr in _NEGATIVE_METRICS.items()},
    )
