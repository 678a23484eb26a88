"""DuckDB reference queries for `evaluation`."""

from ringlift.plans.inputs_sql import LABELLED, auc_by

_CALLS = f"""{LABELLED},
calls AS (
    SELECT model, score, label, list_id, year(called_at) || '-Q' || quarter(called_at) AS quarter
    FROM dialer_scores JOIN labelled USING (contact_id) WHERE isfinite(score))"""


def _confusion_counts(predicted: str) -> str:
    return f"""count(*) FILTER ({predicted} AND label = 1) AS tp, count(*) FILTER ({predicted} AND label = 0) AS fp,
    count(*) FILTER (NOT {predicted} AND label = 1) AS fn, count(*) FILTER (NOT {predicted} AND label = 0) AS tn,
    (tp + tn) / count(*) AS accuracy"""


def _classification_metrics(
    tp_col: str, fp_col: str, fn_col: str, prefix: str = ""
) -> str:
    precision = f"{tp_col} / ({tp_col} + {fp_col})"
    recall = f"{tp_col} / ({tp_col} + {fn_col})"
    return f"""if({tp_col} = 0, 0, {precision}) AS {prefix}precision, if({tp_col} = 0, 0, {recall}) AS {prefix}recall,
    if({tp_col} = 0, 0, 2 / (1 / ({precision}) + 1 / ({recall}))) AS {prefix}f1"""


def _quantiles(group_keys: str, deciles: str) -> str:
    """Return SQL for each group's score quantile (`edge`) at the given deciles, using integer position arithmetic."""
    return f"""
    SELECT {group_keys}, sorted[spot // 10 + 1] AS low, low + (sorted[(spot + 9) // 10 + 1] - low) * (spot % 10) / 10 AS edge
    FROM (SELECT *, unnest({deciles}) * (len(sorted) - 1) AS spot
          FROM (SELECT {group_keys}, list(score ORDER BY score) AS sorted FROM calls GROUP BY {group_keys}))"""


CONFUSION_MATRIX = f"""
WITH {_CALLS}
SELECT model, cell // 2 AS actual, cell % 2 AS predicted,
       count(*) FILTER (2 * label + (score > 0.5)::INT = cell) AS total
FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM calls) GROUP BY model, cell"""

BINARY_METRICS = f"""
WITH {_CALLS}
SELECT model, {_confusion_counts('(score > 0.5)')}, {_classification_metrics('tp', 'fp', 'fn')} FROM calls GROUP BY model"""

CLASSIFICATION_REPORT = f"""
WITH {_CALLS},
counts AS (SELECT model, {_confusion_counts('(score >= 0.5)')} FROM calls GROUP BY model),
classes AS (
    SELECT model, 'yes' AS entry, {_classification_metrics('tp', 'fp', 'fn')}, tp + fn AS support, accuracy FROM counts
    UNION ALL SELECT model, 'no', {_classification_metrics('tn', 'fn', 'fp')}, tn + fp, accuracy FROM counts)
SELECT * FROM classes
UNION ALL
SELECT model, mean, sum("precision" * weight) / sum(weight), sum(recall * weight) / sum(weight),
       sum(f1 * weight) / sum(weight), sum(support)::BIGINT, min(accuracy)
FROM (SELECT *, unnest(['macro', 'weighted']) AS mean, unnest([1, support]) AS weight FROM classes)
GROUP BY model, mean"""

THRESHOLD_SWEEP = f"""
WITH {_CALLS}
SELECT model, threshold_pct, {_confusion_counts('(score >= threshold_pct / 100)')},
       {_classification_metrics('tp', 'fp', 'fn')}, {_classification_metrics('tn', 'fn', 'fp', prefix='no_')}
FROM (SELECT *, unnest([20, 30, 50]) AS threshold_pct FROM calls) GROUP BY model, threshold_pct"""

ROC_AUC = f"WITH {_CALLS} {auc_by('calls', 'model')}"

ROC_CURVE = f"""
WITH {_CALLS},
steps AS (
    SELECT model, score AS threshold, sum(label) AS positives, sum(1 - label) AS negatives FROM calls GROUP BY ALL
    UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM calls)
SELECT model, row_number() OVER down - 1 AS point, threshold,
       (sum(positives) OVER down)::BIGINT AS tp, (sum(negatives) OVER down)::BIGINT AS fp,
       tp / nullif(sum(positives) OVER whole, 0) AS tpr, fp / nullif(sum(negatives) OVER whole, 0) AS fpr
FROM steps WINDOW whole AS (PARTITION BY model), down AS (PARTITION BY model ORDER BY threshold DESC NULLS FIRST)"""

DECILE_LIFT = f"""
WITH {_CALLS},
edges AS (
    SELECT model, list_sort(list(DISTINCT edge))[2:-2] AS inner_edges FROM ({_quantiles('model', 'range(11)')})
    GROUP BY model HAVING count(DISTINCT edge) > 1)
SELECT model, len(list_filter(inner_edges, lambda edge: edge < score))::INT AS decile, count(*) AS total,
       sum(label)::BIGINT AS positives, avg(label) AS response_rate, response_rate / nullif(min(base), 0) AS lift
FROM (SELECT *, avg(label) OVER (PARTITION BY model) AS base FROM calls) JOIN edges USING (model)
GROUP BY model, decile"""

CAPACITY_CUTOFF = f"""
WITH {_CALLS}
SELECT model, count(*) AS total, edge AS cutoff, count(*) FILTER (score >= edge) AS called,
       count(*) FILTER (score >= edge AND label = 1) AS called_positives,
       called_positives / called AS precision, called_positives / nullif(sum(label), 0) AS recall
FROM calls JOIN ({_quantiles('model', '[8]')}) USING (model) GROUP BY model, edge"""

TARGETING_BY_LIST = f"""
WITH {_CALLS}
SELECT model, list_id, count(*) AS total, positives, auc, edge AS cutoff, count(*) FILTER (score >= edge) AS called,
       count(*) FILTER (score >= edge AND label = 1) AS called_positives,
       called_positives / called / nullif(avg(label), 0) AS lift
FROM calls JOIN ({_quantiles('model, list_id', '[8]')}) USING (model, list_id)
JOIN ({auc_by('calls', 'model, list_id')}) USING (model, list_id)
GROUP BY model, list_id, positives, auc, edge"""

QUARTERLY_SCORE_QUALITY = f"""
WITH {_CALLS},
measured AS (
    SELECT model, quarter, count(*) AS total, avg(score) AS mean_score, {_confusion_counts('(score >= 0.5)')},
           {_classification_metrics('tp', 'fp', 'fn')}
    FROM calls GROUP BY model, quarter)
SELECT model, quarter, total, positives, mean_score, auc, "precision", recall
FROM measured JOIN ({auc_by('calls', 'model, quarter')}) USING (model, quarter)"""
