"""DuckDB reference queries for the `deployment` results that need neither a fitted model nor random sampling."""

from ringlift.layout import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from ringlift.plans.inputs_sql import (
    LABELLED,
    unpivot_sql,
    parse_number,
    null_if_missing,
    sql_string_list,
    trimmed,
)

_CELLS = " UNION ALL ".join(
    f"SELECT batch_id, '{name}' AS feature, {trimmed(null_if_missing(name)) if name in CATEGORICAL_FEATURES else 'NULL'} AS value, "
    f"{parse_number(name) if name in NUMERIC_FEATURES else 'NULL'} AS number FROM prospects"
    for name in FEATURES
)
_DECILE = "len(list_filter(edges, lambda edge: edge < number))::VARCHAR"

BATCH_DRIFT = f"""
WITH {LABELLED},
baseline AS ({unpivot_sql('labelled', FEATURES)}),
cells AS ({_CELLS}),
ranges AS (
    SELECT feature, low, high, list_transform(range(1, 10), lambda k: ordered[(k * len(ordered) + 9) // 10]) AS edges
    FROM (SELECT feature, list(number ORDER BY number) AS ordered,
                 quantile_cont(number, 0.01) AS low, quantile_cont(number, 0.99) AS high
          FROM baseline WHERE number IS NOT NULL GROUP BY feature)),
expected AS (
    SELECT feature, if(number IS NULL, '=' || value, {_DECILE}) AS bin,
           count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM baseline LEFT JOIN ranges USING (feature) GROUP BY feature, bin),
placed AS (
    SELECT batch_id, c.feature, if(number IS NULL, coalesce(e.bin, 'unseen'), {_DECILE}) AS bin,
           if(list_contains({sql_string_list(CATEGORICAL_FEATURES)}, c.feature), e.bin IS NULL, number < low OR number > high) AS odd
    FROM cells c LEFT JOIN ranges USING (feature) LEFT JOIN expected e ON e.feature = c.feature AND e.bin = '=' || value
    WHERE value IS NOT NULL OR number IS NOT NULL),
observed AS (
    SELECT batch_id, feature, bin, count(*) FILTER (odd) AS atypical,
           count(*) / sum(count(*)) OVER (PARTITION BY batch_id, feature) AS share
    FROM placed GROUP BY batch_id, feature, bin),
sizes AS (SELECT batch_id, feature, count(*) AS total, count(value) + count(number) AS usable FROM cells GROUP BY ALL),
shares AS (
    SELECT batch_id, feature, atypical, greatest(o.share, 1e-4) AS b, greatest(e.share, 1e-4) AS t
    FROM (SELECT * FROM sizes JOIN expected USING (feature)) e FULL JOIN observed o USING (batch_id, feature, bin)),
measured AS (
    SELECT batch_id, feature, sum((b - t) * ln(b / t)) AS psi, sum(atypical)::BIGINT AS atypical
    FROM shares WHERE feature IN (SELECT feature FROM baseline) GROUP BY ALL)
SELECT sizes.*, if(usable > 0, psi, NULL) AS psi, atypical FROM sizes LEFT JOIN measured USING (batch_id, feature)"""
