"""Imputation of missing values in scoring input with the training data's medians and modes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from ringlift.functions.cells import (
    trim_to_null,
    parse_double,
    null_if_missing,
    trim_whitespace,
)
from ringlift.functions.sql import literal, quote
from ringlift.functions.values import truncate
from ringlift.operators.columns import infer_column_roles
from ringlift.operators.encoding import MAX_SLOTS
from ringlift.operators.frames import collect_bounded
from ringlift.operators.profile import category_domains, typical_ranges
from ringlift.session import run_concurrently


@dataclass(frozen=True)
class FeatureDefaults:
    """The imputation value for each feature, or None if the feature had no values in the training data."""

    categories: Mapping[str, str | None]
    numerics: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Compute each categorical feature's mode (the smallest on ties) and each numeric feature's exact median."""
        categorical_cols, numeric_cols = infer_column_roles(df, features)

        def collect_modes() -> list:
            return (
                category_domains(df, categorical_cols)
                .select("feature", "default_text")
                .collect()
                if categorical_cols
                else []
            )

        def collect_medians() -> list:
            return (
                typical_ranges(df, numeric_cols)
                .select("feature", "default_number")
                .collect()
                if numeric_cols
                else []
            )

        modes, medians = run_concurrently(
            df.sparkSession, collect_modes, collect_medians
        )
        return cls(
            dict.fromkeys(categorical_cols) | dict(modes),
            dict.fromkeys(numeric_cols) | dict(medians),
        )

    @classmethod
    def load(cls, defaults_df: DataFrame) -> Self:
        """Load the defaults from a stored `profile.feature_defaults` table."""
        rows = collect_bounded(
            defaults_df.select("feature", "kind", "default_text", "default_number"),
            MAX_SLOTS,
            "features",
        )
        return cls(
            {
                row.feature: row.default_text
                for row in rows
                if row.kind == "categorical"
            },
            {row.feature: row.default_number for row in rows if row.kind == "numeric"},
        )

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.categories, *self.numerics)

    def value(self, feature: str) -> str:
        """Return the feature's default as a typed SQL literal."""
        if feature in self.categories:
            return f"string({literal(self.categories[feature])})"
        return f"double({literal(self.numerics[feature])})"

    def filled_cell(self, feature: str) -> str:
        """Build an expression that parses a spreadsheet cell as trimmed text or a number, or imputes the default."""
        column = quote(feature)
        parsed_expr = (
            trim_whitespace(null_if_missing(column))
            if feature in self.categories
            else parse_double(column)
        )
        return f"coalesce({parsed_expr}, {self.value(feature)})"

    def filled_field(self, feature: str) -> str:
        """Like `filled_cell`, but for a form field, where only blank text is missing and 'NA' is a regular string."""
        column = quote(feature)
        return f"coalesce({trim_to_null(column) if feature in self.categories else parse_double(column)}, {self.value(feature)})"

    def whole_count(self, feature: str, imputed_expr: str) -> str:
        """Build an expression that truncates an imputed count, or the default if the result would be negative."""
        return f"IF({imputed_expr} > -1, {truncate(imputed_expr)}, {truncate(self.value(feature))})"
