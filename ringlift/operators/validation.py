"""Validate string cells against input rules. All checks run in a single projection, for both batch and streaming."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ringlift.functions.cells import (
    MISSING_TOKENS,
    WHITESPACE,
    is_missing,
    parse_double,
    trim_whitespace,
)
from ringlift.functions.sql import literal, is_in, quote, struct_of
from ringlift.operators.frames import aggregate, collect_bounded, with_columns, project
from ringlift.operators.ordering import top_k_per_group

MAX_REPORTED_CELLS = 50


@dataclass(frozen=True)
class CategoryRule:
    """Requires a non-missing cell to be one of the allowed values after trimming."""

    feature: str
    order: int
    allowed: Sequence[str]

    @property
    def reason(self) -> str:
        """SQL expression for the cell's failure reason, or null if it is valid."""
        cell = quote(self.feature)
        valid_raw_values = [
            *MISSING_TOKENS,
            *(value for value in self.allowed if value == value.strip(WHITESPACE)),
        ]
        return f"IF(NOT {is_in(cell, valid_raw_values)} AND NOT {is_in(trim_whitespace(cell), self.allowed)}, 'not_allowed', NULL)"


@dataclass(frozen=True)
class NumberRule:
    """Requires a non-missing cell to be a number within the inclusive bounds."""

    feature: str
    order: int
    low: float | None = None
    high: float | None = None

    @property
    def reason(self) -> str:
        """SQL expression for the cell's failure reason, or null if it is valid."""
        cell = quote(self.feature)
        low = literal(-math.inf if self.low is None else self.low)
        high = literal(math.inf if self.high is None else self.high)
        # Index on the range check's result (false, true or null) so the cell is parsed only once.
        reason_index = f"nvl(int({parse_double(cell)} BETWEEN {low} AND {high}), 2)"
        return f"elt({reason_index} + 1, 'out_of_range', NULL, IF({is_missing(cell)}, NULL, 'not_numeric'))"


Rules = Sequence[CategoryRule | NumberRule]


def load_rules(
    rules_table: DataFrame,
    categorical_features: Collection[str],
    numeric_features: Collection[str],
) -> Rules:
    """Load the rules for the given features in reporting order. Expects at most one rule per feature."""
    features = [*categorical_features, *numeric_features]
    rules = []
    for row in collect_bounded(
        rules_table.filter(is_in("feature", features)), len(features), "input rules"
    ):
        if row.feature in numeric_features:
            rules.append(
                NumberRule(row.feature, row.rule_order, row.min_value, row.max_value)
            )
        elif row.allowed is not None:
            allowed = tuple(value for value in row.allowed if value is not None)
            rules.append(CategoryRule(row.feature, row.rule_order, allowed))
    return sorted(rules, key=lambda rule: (rule.order, rule.feature))


def invalid_cell_count(rules: Rules) -> str:
    """Return SQL for the number of invalid cells in a row."""
    return (
        "("
        + " + ".join(["0", *(f"int({rule.reason} IS NOT NULL)" for rule in rules)])
        + ")"
    )


def _reported_value(cell: str, reason: str) -> str:
    """Return SQL for an invalid cell's reported value: trimmed if categorical, unchanged if numeric."""
    return f"IF({reason} = 'not_allowed', {trim_whitespace(cell)}, {cell})"


def invalid_cell_array(rules: Rules) -> str:
    """Return SQL for a row's invalid cells as an array of `(feature, reason, found)`, in reporting order."""
    cell_structs = (
        struct_of(
            feature=literal(rule.feature), reason=rule.reason, cell=quote(rule.feature)
        )
        for rule in rules
    )
    cell_array = f"CAST(array({', '.join(cell_structs)}) AS ARRAY<STRUCT<feature: STRING, reason: STRING, cell: STRING>>)"
    error_struct = struct_of(
        feature="c.feature",
        reason="c.reason",
        found=_reported_value("c.cell", "c.reason"),
    )
    return f"transform(filter({cell_array}, c -> c.reason IS NOT NULL), c -> {error_struct})"


def bad_cells(frame: DataFrame, rules: Rules, *passthrough_cols: str) -> DataFrame:
    """Return one row `(*passthrough_cols, rule_order, feature, reason, found)` per invalid cell."""
    checks = [
        f"{rule.order}, {literal(rule.feature)}, {rule.reason}, {quote(rule.feature)}"
        for rule in rules
    ]
    checks = checks or ["0, '', string(NULL), ''"]
    stack_expr = f"stack({len(checks)}, {', '.join(checks)}) AS (rule_order, feature, reason, found)"
    invalid_cells = frame.selectExpr(*map(quote, passthrough_cols), stack_expr).filter(
        "reason IS NOT NULL"
    )
    return with_columns(invalid_cells, found=_reported_value("found", "reason"))


def validate_batches(
    frame: DataFrame, rules: Rules, batch_col: str, row_number_col: str
) -> DataFrame:
    """Return row and error counts per batch. A batch is `accepted` only if it has no invalid cells."""
    return aggregate(
        project(frame, batch_col, row_number_col, faults=invalid_cell_count(rules)),
        [batch_col],
        total="count(*)",
        bad_cells="sum(faults)",
        bad_rows="count_if(faults > 0)",
        first_bad_row=f"min(IF(faults > 0, {quote(row_number_col)}, NULL))",
        accepted="sum(faults) = 0",
    )


def validation_report(
    invalid_cells: DataFrame,
    batch_col: str,
    order_by: Sequence[str],
    limit: int = MAX_REPORTED_CELLS,
) -> DataFrame:
    """Return each batch's first `limit` rows of `bad_cells` by `order_by`; `has_more` flags truncation."""
    top_cells = top_k_per_group(invalid_cells, [batch_col], order_by, limit + 1)
    flagged = with_columns(
        top_cells,
        has_more=f"max(position) OVER (PARTITION BY {quote(batch_col)}) > {limit}",
    )
    return flagged.filter(f"position <= {limit}")
