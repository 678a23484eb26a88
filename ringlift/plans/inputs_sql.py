"""DuckDB common table expressions and SQL expression helpers shared by the other `_sql` modules."""

from collections.abc import Iterable

from ringlift.functions.cells import MISSING_TOKENS
from ringlift.layout import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

_SPACE = r"[\p{Z}\t-\r\x{85}]"


def sql_string_list(values: Iterable[str]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def null_if_missing(expr: str) -> str:
    return f"(CASE WHEN NOT list_contains({sql_string_list(MISSING_TOKENS)}, {expr}) THEN {expr} END)"


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def parse_number(expr: str) -> str:
    is_decimal = rf"regexp_full_match({trimmed(expr)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    value_expr = f"TRY_CAST({trimmed(expr)} AS DOUBLE)"
    return f"(CASE WHEN {is_decimal} AND isfinite({value_expr}) THEN {value_expr} END)"


def has_value(column: str) -> str:
    return (
        f"{column} IS NOT NULL"
        if column in (*CATEGORICAL_FEATURES, "y")
        else f"coalesce(isfinite({column}::DOUBLE), false)"
    )


def unpivot_sql(table: str, columns: Iterable[str]) -> str:
    """Build a query unpivoting `columns` to `(contact_id, label, place, feature, value, number)`.

    Missing values are skipped.
    """
    selects = []
    for index, column in enumerate(columns):
        value_expr = (
            column
            if column in CATEGORICAL_FEATURES
            else f"if({column} = 0, abs({column}), {column})"
        )
        numeric_expr = "NULL" if column in CATEGORICAL_FEATURES else value_expr
        selects.append(
            f"SELECT contact_id, label, {index} AS place, '{column}' AS feature, {value_expr}::VARCHAR AS value, "
            f"{numeric_expr}::DOUBLE AS number FROM {table} WHERE {has_value(column)}"
        )
    return " UNION ALL ".join(selects)


def auc_by(table: str, keys: str) -> str:
    """Build a query for `(keys, positives, negatives, auc)`, computing AUC from the rank sum of the positives."""
    return f"""
    SELECT {keys}, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
           (sum(label * midrank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS midrank FROM {table})
    GROUP BY {keys}"""


IS_COMPLETE = " AND ".join(map(has_value, FEATURES))

LABELLED = f"""
labelled AS (SELECT *, coalesce(y = 'yes', false)::INT AS label FROM contacts),
complete AS (SELECT * FROM labelled WHERE {IS_COMPLETE})"""

CURVE = f"""{LABELLED},
curve AS (
    SELECT campaign AS calls, count(*) AS total, sum(label)::BIGINT AS yes_count,
           yes_count / total AS conversion_rate, total >= 10 AS supported
    FROM labelled WHERE campaign IS NOT NULL GROUP BY campaign),
peak AS (SELECT * FROM curve WHERE supported ORDER BY conversion_rate DESC, calls LIMIT 1),
half_peak AS (
    SELECT min(c.calls) AS calls FROM curve c JOIN peak p ON c.calls > p.calls
    WHERE c.supported AND 2 * c.yes_count * p.total < p.yes_count * c.total)"""


def bad_cells(table: str, keys: str) -> str:
    """Build a query returning `(keys, feature, rule_order, reason, found)` for each cell that fails its input rule."""
    cells_query = " UNION ALL ".join(
        f"SELECT {keys}, '{feature}' AS feature, {null_if_missing(feature)} AS cell FROM {table}"
        for feature in FEATURES
    )
    is_numeric = f"list_contains({sql_string_list(NUMERIC_FEATURES)}, feature)"
    return f"""
    SELECT {keys}, feature, rule_order,
           CASE WHEN NOT {is_numeric} THEN if(NOT list_contains(allowed, {trimmed('cell')}), 'not_allowed', NULL)
                WHEN {parse_number('cell')} IS NULL THEN 'not_numeric'
                WHEN {parse_number('cell')} < min_value OR {parse_number('cell')} > max_value THEN 'out_of_range' END AS reason,
           if({is_numeric}, cell, {trimmed('cell')}) AS found
    FROM ({cells_query}) JOIN input_rules USING (feature) WHERE cell IS NOT NULL AND reason IS NOT NULL"""


PROSPECT_VALIDATION_ERRORS = (
    f"faults AS ({bad_cells('prospects', 'prospect_id, batch_id, row_pos')})"
)
