"""Logistic models represented as lists of terms, scored with a single SQL expression and stored as tables."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from ringlift.functions.sql import bucketed_lookup, literal, lookup, quote
from ringlift.functions.values import sigmoid
from ringlift.operators.encoding import MAX_SLOTS
from ringlift.operators.frames import collect_bounded, project, create_small_df

INTERCEPT = "intercept"
TERM_SCHEMA = "model string, feature string, category string, center double, spread double, coefficient double"

# Terms are scaled down by this factor before summing, so huge inputs can't overflow to infinity minus infinity.
# Scaling by a power of two introduces no rounding error.
_HEADROOM = 2.0**128


class NumericTerm(NamedTuple):
    """A numeric feature adds `coefficient * (value - center) / spread` to the log odds."""

    coefficient: float
    center: float = 0.0
    spread: float = 1.0


@dataclass(frozen=True)
class Scorecard:
    """A logistic model. Null values and unknown categories contribute 0 to the log odds.

    If a class was missing from the training data, the intercept is None and every score is null.
    """

    intercept: float | None
    slopes: Mapping[str, NumericTerm]
    weights: Mapping[str, Mapping[str, float]]

    def term(
        self, feature: str, value_expr: str | None = None, divisor: float = 1.0
    ) -> str:
        """Return SQL for a feature's log-odds contribution, using `value_expr` instead of its column if given."""
        value_expr = value_expr or quote(feature)
        if feature in self.slopes:
            coefficient, center, spread = self.slopes[feature]
            return f"coalesce({literal(coefficient / spread / divisor)} * ({value_expr} - {literal(center)}), 0D)"
        weights = {
            category: weight / divisor
            for category, weight in self.weights.get(feature, {}).items()
        }
        return lookup(f"string({value_expr})", weights, default=0.0)

    def log_odds(self, **overrides: str) -> str:
        """Return SQL for the positive-class log odds. `overrides` are SQL expressions that replace feature columns."""
        if self.intercept is None:
            return "double(NULL)"
        terms = [
            self.term(feature, overrides.get(feature), _HEADROOM)
            for feature in (*self.slopes, *self.weights)
        ]
        return f"(({' + '.join([literal(self.intercept / _HEADROOM), *terms])}) * {literal(_HEADROOM)})"

    def probability(self, **overrides: str) -> str:
        """Return SQL for the positive-class probability; see `log_odds`."""
        return sigmoid(self.log_odds(**overrides))

    def on_raw_values(self) -> Self:
        """Return an equivalent model with standardization folded into the coefficients and the intercept."""
        if self.intercept is None:
            return self
        slopes = {
            feature: NumericTerm(slope.coefficient / slope.spread)
            for feature, slope in self.slopes.items()
        }
        offset = sum(
            slopes[feature].coefficient * slope.center
            for feature, slope in self.slopes.items()
        )
        return replace(self, intercept=self.intercept - offset, slopes=slopes)


# A model with no terms, which predicts 0.5 for every row.
NEUTRAL_SCORECARD = Scorecard(0.0, {}, {})


def probability_by_part(part: str, scorecards: Mapping[int, Scorecard]) -> str:
    """Return SQL for each row's probability under the scorecard for its `part` (e.g. fold), or null if there is none.

    Model parameters are looked up in constant arrays, so the generated code doesn't grow with the
    number of parts.
    """
    fitted = {
        part_id: model
        for part_id, model in scorecards.items()
        if model.intercept is not None
    }
    if not fitted:
        return "double(NULL)"
    part_ids = range(min(fitted), max(fitted) + 1)
    models = fitted.values()

    def select_by_part(constants: Iterable[str]) -> str:
        by_part = dict(zip(fitted, constants))
        return f"get(array({', '.join(by_part.get(n, 'NULL') for n in part_ids)}), {part} - {literal(part_ids.start)})"

    terms = [select_by_part(literal(model.intercept) for model in models)]
    for feature in sorted({feature for model in models for feature in model.slopes}):
        slopes = [model.slopes.get(feature, NumericTerm(0.0)) for model in models]
        slope_expr = select_by_part(
            literal(slope.coefficient / slope.spread) for slope in slopes
        )
        terms.append(
            f"{slope_expr} * ({quote(feature)} - {select_by_part(literal(slope.center) for slope in slopes)})"
        )
    for feature in sorted({feature for model in models for feature in model.weights}):
        weights = [model.weights.get(feature, {}) for model in models]
        terms.append(
            f"nvl({bucketed_lookup(f'string({quote(feature)})', weights, select_by_part)}, 0D)"
        )
    return sigmoid(" + ".join(terms))


def build_term_table(spark: SparkSession, models: Mapping[str, Scorecard]) -> DataFrame:
    """Convert named models to a DataFrame with one row per term."""
    rows = []
    for name, model in models.items():
        rows.append((name, INTERCEPT, "", 0.0, 1.0, model.intercept))
        for feature, slope in model.slopes.items():
            rows.append(
                (name, feature, "", slope.center, slope.spread, slope.coefficient)
            )
        for feature, weights in model.weights.items():
            rows.extend(
                (name, feature, category, 0.0, 1.0, weight)
                for category, weight in weights.items()
            )
    return create_small_df(spark, rows, TERM_SCHEMA)


def build_weight_table(
    spark: SparkSession, models: Mapping[str, Scorecard]
) -> DataFrame:
    """Convert named models to the `scorecards` table schema, whose weights apply to raw feature values."""
    terms_df = build_term_table(
        spark, {name: model.on_raw_values() for name, model in models.items()}
    )
    return project(terms_df, "model", "feature", "category", weight="coefficient")


def load_scorecards(
    terms_df: DataFrame,
    categorical_features: Collection[str],
    numeric_features: Collection[str],
) -> dict[str, Scorecard]:
    """Load models from the output of `build_term_table`. Terms for features in neither list are ignored."""
    intercepts = {}
    slopes = defaultdict(dict)
    weights = defaultdict(dict)
    for row in sorted(
        collect_bounded(terms_df, MAX_SLOTS, "model terms"),
        key=lambda row: (row.feature, row.category),
    ):
        intercepts.setdefault(row.model, 0.0)
        if row.feature == INTERCEPT:
            intercepts[row.model] = row.coefficient
        elif row.feature in numeric_features:
            slopes[row.model][row.feature] = NumericTerm(
                row.coefficient, row.center, row.spread
            )
        elif row.feature in categorical_features:
            weights[row.model].setdefault(row.feature, {})[
                row.category
            ] = row.coefficient
    return {
        name: Scorecard(intercept, slopes[name], weights[name])
        for name, intercept in intercepts.items()
    }
