"""DuckDB SQL equivalents of the `profiling` plans."""

from itertools import combinations, pairwise

from ringlift.layout import (
    AGE_BANDS,
    CATEGORICAL_FEATURES,
    CREDIT_FLAGS,
    FEATURES,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    SOURCE_COLUMNS,
)
from ringlift.plans.inputs_sql import LABELLED, has_value, unpivot_sql, sql_string_list

_MEASURES = f"""{LABELLED},
cells AS ({unpivot_sql('labelled', NUMERIC_COLUMNS)}),
listed AS (SELECT unnest({sql_string_list(NUMERIC_COLUMNS)}) AS feature)"""
_LIFT = "avg(label) / (SELECT nullif(avg(label), 0) FROM labelled)"


def _pearson(x: str, y: str) -> str:
    return f"CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1 THEN corr({x}, {y}) END"


def _describe_column(position: int, column: str) -> str:
    kind = "categorical" if SOURCE_COLUMNS[column] == "string" else "numeric"
    role = {"y": "outcome", "duration": "leak"}.get(column, "feature")
    return f"""
SELECT '{column}' AS column_name, {position} AS position, '{kind}' AS kind, '{role}' AS role,
       count(*) FILTER (NOT ({has_value(column)})) AS missing_count,
       count(*) FILTER ({column}::VARCHAR = 'unknown') AS unknown_count, count(*) AS total, avg(label) AS base_rate
FROM labelled"""


def _segment_rates(table: str, dimensions: dict[str, str]) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS dimension, ({segment_expr})::VARCHAR AS segment, y FROM {table}"
        for name, segment_expr in dimensions.items()
    )
    return f"""
SELECT dimension, segment, count(*) AS total, count(*) FILTER (y = 'yes') AS yes_count,
       100 * total / (SELECT count(*) FROM {table}) AS pct_of_all, 100 * yes_count / total AS yes_pct
FROM ({union_sql}) WHERE segment IS NOT NULL GROUP BY dimension, segment"""


TABLE_OVERVIEW = f"""
WITH {LABELLED}
SELECT count(*) AS total, count(*) FILTER (label = 1) AS positives, avg(label) AS base_rate,
       21 AS column_count, {sql_string_list(SOURCE_COLUMNS)} AS columns
FROM labelled"""

COLUMN_OVERVIEW = f"WITH {LABELLED}" + " UNION ALL ".join(
    _describe_column(position, column)
    for position, column in enumerate(SOURCE_COLUMNS, start=1)
)

CLASS_DISTRIBUTION = """
SELECT y, count(*) AS total, 100 * total / (SELECT count(*) FROM contacts) AS pct, (y = 'yes')::INT AS label,
       CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS strict_label
FROM contacts WHERE y IS NOT NULL GROUP BY y"""

NUMERIC_SUMMARY = f"""
WITH {_MEASURES}
SELECT feature AS column_name, count(number) AS n, avg(number) AS mean, stddev_samp(number) AS std,
       min(number) AS min_value, quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
       quantile_cont(number, 0.75) AS p75, max(number) AS max_value
FROM listed LEFT JOIN cells USING (feature) GROUP BY feature"""

FEATURE_DEFAULTS = f"""
WITH {LABELLED},
cells AS ({unpivot_sql('labelled', FEATURES)}),
texts AS (
    SELECT feature, first(value ORDER BY total DESC, value) AS default_text, list(value ORDER BY value) AS options
    FROM (SELECT feature, value, count(*) AS total FROM cells WHERE number IS NULL GROUP BY ALL) GROUP BY feature),
numbers AS (
    SELECT feature, median(number) AS default_number, quantile_cont(number, 0.01) AS typical_low,
           quantile_cont(number, 0.99) AS typical_high, max(number) AS max_value
    FROM cells GROUP BY feature)
SELECT feature, if(list_contains({sql_string_list(NUMERIC_FEATURES)}, feature), 'numeric', 'categorical') AS kind, default_text,
       coalesce(options, []) AS options, default_number, typical_low, typical_high, max_value
FROM (SELECT unnest({sql_string_list(FEATURES)}) AS feature)
LEFT JOIN texts USING (feature) LEFT JOIN numbers USING (feature)"""

AGE_HISTOGRAM = """
WITH extremes AS (SELECT min(age)::DOUBLE AS low, max(age)::DOUBLE AS high FROM contacts HAVING count(age) > 0),
bins AS (
    SELECT unnest(range(30))::INT AS bin, if(low = high, low - 0.5, low) AS lo, if(low = high, 1, high - low) AS span
    FROM extremes)
SELECT bin, lo + bin * span / 30 AS lower_edge, lo + (bin + 1) * span / 30 AS upper_edge, count(age) AS total
FROM bins LEFT JOIN contacts ON (age - lo) * 30 >= bin * span AND ((age - lo) * 30 < (bin + 1) * span OR bin = 29)
GROUP BY ALL"""

OUTCOME_DENSITY = f"""
WITH {LABELLED}
SELECT feature, number AS value, label, count(*) AS total
FROM ({unpivot_sql('labelled', ['duration', 'emp_var_rate', 'euribor3m', 'nr_employed'])})
GROUP BY feature, number, label"""

TARGET_CORRELATION = f"""
WITH {_MEASURES}
SELECT feature AS column_name, count(number) AS n, {_pearson('number', 'label')} AS correlation
FROM listed LEFT JOIN cells USING (feature) GROUP BY feature"""

CORRELATION_MATRIX = f"""
WITH {_MEASURES},
found AS (
    SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS n,
           {_pearson('a.number', 'b.number')} AS correlation
    FROM cells a JOIN cells b USING (contact_id) GROUP BY ALL)
SELECT column_a, column_b, coalesce(n, 0) AS n, correlation
FROM (SELECT feature AS column_a, unnest({sql_string_list(NUMERIC_COLUMNS)}) AS column_b FROM listed)
LEFT JOIN found USING (column_a, column_b)"""

CONVERSION_BY_CATEGORY = f"""
WITH {LABELLED}
SELECT feature, value, count(*) AS total, sum(label)::BIGINT AS yes_count, yes_count / total AS conversion_rate,
       row_number() OVER (PARTITION BY feature ORDER BY conversion_rate DESC, value)::INT AS position
FROM ({unpivot_sql('labelled', CATEGORICAL_FEATURES)}) GROUP BY feature, value"""

OUTCOME_CROSSTABS = f"""
WITH {LABELLED},
used AS (
    SELECT feature, value, y AS outcome
    FROM ({unpivot_sql('labelled', CREDIT_FLAGS)}) JOIN contacts USING (contact_id) WHERE y IS NOT NULL),
counts AS (SELECT feature, value, outcome, count(*) AS total FROM used GROUP BY feature, CUBE (value, outcome))
SELECT v.feature, v.value, o.outcome, coalesce(c.total, 0) AS total, coalesce(c.total, 0) / v.total AS share
FROM counts v JOIN counts o ON v.feature = o.feature AND v.outcome IS NULL AND o.value IS NULL
LEFT JOIN counts c
    ON c.feature = v.feature AND c.value IS NOT DISTINCT FROM v.value AND c.outcome IS NOT DISTINCT FROM o.outcome"""

SEGMENT_LIFT = f"""
WITH {LABELLED}
SELECT feature, value, count(*) AS total, sum(label) / total AS conversion, {_LIFT} AS lift,
       row_number() OVER (ORDER BY conversion DESC, feature, value)::INT AS position
FROM ({unpivot_sql('labelled', FEATURES)}) GROUP BY feature, value HAVING total >= 80"""

PAIR_SEGMENT_LIFT = f"WITH {LABELLED}" + " UNION ALL ".join(
    f"""
SELECT '{a}' AS feature_a, {a} AS value_a, '{b}' AS feature_b, {b} AS value_b,
       count(*) AS total, avg(label) AS conversion, {_LIFT} AS lift
FROM labelled WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b} HAVING total >= 80"""
    for a, b in combinations(CATEGORICAL_FEATURES, 2)
)

LEGACY_SEGMENT_RATES = _segment_rates(
    "legacy_contacts",
    {name: name for name in CATEGORICAL_FEATURES if name != "day_of_week"}
    | {"contacted_before": "pdays <> -1"},
)

_CLIENT_DIMENSIONS = {name: name for name in ("job", "marital", "education", "contact")}
_AGE_BANDS = ", ".join(
    f"('{name}', {low}, {high})"
    for name, (low, high) in zip(AGE_BANDS.names, pairwise(AGE_BANDS.edges))
)

CLIENT_SEGMENT_RATES = f"""
{_segment_rates('contacts', _CLIENT_DIMENSIONS | {'contacted_before': 'pdays IS DISTINCT FROM 999'})}
UNION ALL
SELECT 'age_band', band, count(age) AS total, count(*) FILTER (y = 'yes') AS yes_count,
       if(total = 0, 0, 100 * total / (SELECT count(*) FROM contacts)), if(total = 0, 0, 100 * yes_count / total)
FROM (VALUES {_AGE_BANDS}) bands(band, low, high) LEFT JOIN contacts ON age >= low AND age < high GROUP BY band"""
