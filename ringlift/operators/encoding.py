"""Feature encoding: scaling, one-hot encoding, slot indexing and class weights.

The fitted state is only a few numbers per column or value. It is stored as Python values and inlined as
literals in a projection, so encoding any number of new rows needs no join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ringlift.functions.sql import array_literal, literal, lookup, quote
from ringlift.functions.values import finite_or_null
from ringlift.operators.columns import infer_column_roles, value_counts
from ringlift.operators.frames import (
    collect_bounded,
    with_columns,
    project,
    create_small_df,
)
from ringlift.operators.joins import join_lookup
from ringlift.session import run_concurrently

# Maximum number of model inputs. A column with higher cardinality is a key, not a categorical feature.
MAX_SLOTS = 1 << 20
# Columns with up to this many levels use an inline literal lookup; higher cardinalities use a join.
_MAX_INLINE_LEVELS = 128


class Scale(NamedTuple):
    """A column's mean and population standard deviation. A constant column uses a standard deviation of 1."""

    center: float = 0.0
    spread: float = 1.0

    def standardize(self, expr: str) -> str:
        return f"(({expr} - {literal(self.center)}) / {literal(self.spread)})"

    def scale_only(self, expr: str) -> str:
        return f"({expr} / {literal(self.spread)})"


def fit_scales(df: DataFrame, numeric_cols: Sequence[str]) -> dict[str, Scale]:
    """Fit each column's scaling parameters on its non-missing values."""
    if not numeric_cols:
        return {}
    value_exprs = (finite_or_null(quote(column)) for column in numeric_cols)
    stats_df = df.selectExpr(
        *(
            f"IF(min({v}) < max({v}), array(avg({v}), stddev_pop({v})), array(nvl(min({v}), 0D), 1D))"
            for v in value_exprs
        )
    )
    return {
        column: Scale(*scale) for column, scale in zip(numeric_cols, stats_df.first())
    }


def build_scale_table(spark: SparkSession, scales: Mapping[str, Scale]) -> DataFrame:
    """Convert scaling parameters to a DataFrame, so they can be stored and later applied to new data."""
    rows = [(column, *scale) for column, scale in scales.items()]
    return create_small_df(spark, rows, "feature string, center double, spread double")


def load_scales(scales_df: DataFrame) -> dict[str, Scale]:
    """Load scaling parameters from a table created by `build_scale_table`."""
    return {
        row.feature: Scale(row.center, row.spread)
        for row in collect_bounded(scales_df, MAX_SLOTS, "scales")
    }


class FeatureSlot(NamedTuple):
    """One model input: a numeric column, or the one-hot indicator for `level`, whose string form is `text`."""

    feature: str
    level: str | float | None = None
    text: str = ""

    @property
    def name(self) -> str:
        return self.feature if self.level is None else f"{self.feature}_{self.text}"

    @property
    def value(self) -> str:
        """The SQL expression for the slot's unscaled value."""
        if self.level is None:
            return f"double({quote(self.feature)})"
        return f"double({quote(self.feature)} <=> {literal(self.level)})"


@dataclass(frozen=True)
class Encoder:
    """Indexes a model's inputs from 0: numeric features first, then each encoded column's levels in sorted order.

    No reference level is dropped, and a level that wasn't seen in training activates no slot.
    """

    numerics: tuple[str, ...]
    indicators: Mapping[str, tuple[FeatureSlot, ...]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], encode_numerics: bool = False
    ) -> Self:
        """Learn the levels of the categorical features and, if `encode_numerics` is set, of the numeric features."""
        encoded_cols, numeric_cols = (
            (tuple(features), ())
            if encode_numerics
            else infer_column_roles(df, features)
        )
        slots_by_feature = {feature: [] for feature in encoded_cols}
        if encoded_cols:
            levels_df = value_counts(df, encoded_cols).select(
                "feature", "value", "number"
            )
            for feature, text, number in collect_bounded(
                levels_df, MAX_SLOTS, "values to encode"
            ):
                slots_by_feature[feature].append(
                    FeatureSlot(feature, text if number is None else number, text)
                )
        return cls(
            numeric_cols,
            {
                feature: tuple(sorted(slots))
                for feature, slots in slots_by_feature.items()
            },
        )

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numerics, *self.indicators)

    @property
    def slots(self) -> list[FeatureSlot]:
        return [
            *map(FeatureSlot, self.numerics),
            *(slot for slots in self.indicators.values() for slot in slots),
        ]

    @property
    def width(self) -> int:
        return len(self.numerics) + sum(map(len, self.indicators.values()))

    @property
    def first_slots(self) -> dict[str, int]:
        """The slot index of each encoded column's first indicator."""
        return dict(
            zip(
                self.indicators,
                accumulate(
                    map(len, self.indicators.values()), initial=len(self.numerics)
                ),
            )
        )

    def slot_table(self, spark: SparkSession) -> DataFrame:
        """Return each slot's index, name, source column and value, to trace model inputs back to the source table."""
        rows = [
            (i, slot.name, slot.feature, None if slot.level is None else slot.text)
            for i, slot in enumerate(self.slots)
        ]
        return create_small_df(
            spark, rows, "slot int, name string, feature string, value string"
        )

    def _slot_numbers(self, feature: str) -> tuple[str, dict[str | float, int]]:
        """Return the SQL type of an encoded column's levels and a mapping from level to slot index."""
        slot_by_level = {
            slot.level: i
            for i, slot in enumerate(
                self.indicators[feature], self.first_slots[feature]
            )
        }
        return (
            "double" if isinstance(next(iter(slot_by_level), None), float) else "string"
        ), slot_by_level

    def slot_of(self, feature: str) -> str:
        """Build an expression for an encoded column's active slot index, or -1 if there is none."""
        level_type, slot_by_level = self._slot_numbers(feature)
        return lookup(f"{level_type}({quote(feature)})", slot_by_level, default=-1)

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add `active_slots`: the indices of each row's active indicators, in ascending order."""
        input_cols, slot_exprs = df.columns, []
        for feature, offset in self.first_slots.items():
            level_type, slot_by_level = self._slot_numbers(feature)
            if len(slot_by_level) <= _MAX_INLINE_LEVELS:
                slot_exprs.append(self.slot_of(feature))
                continue
            lookup_df = create_small_df(
                df.sparkSession,
                slot_by_level.items(),
                f"_level_{offset} {level_type}, _slot_{offset} int",
            )
            typed_df = with_columns(
                df, **{f"_level_{offset}": f"{level_type}({quote(feature)})"}
            )
            df = join_lookup(typed_df, lookup_df, f"_level_{offset}", "left")
            slot_exprs.append(f"nvl(_slot_{offset}, -1)")
        return project(
            df,
            *input_cols,
            active_slots=f"array_remove(array({', '.join([*slot_exprs, '-1'])}), -1)",
        )

    def inputs(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select `passthrough_cols`, plus the features cast to the types that `numbers` and `active` expect."""
        numeric_cols = infer_column_roles(df, self.features).numerics
        # Adding zero normalizes -0.0 to 0.0. Spark treats them as the same value, but Arrow doesn't.
        cast_exprs = {
            f: (
                f"double({quote(f)}) + 0D"
                if f in numeric_cols
                else f"string({quote(f)})"
            )
            for f in self.features
        }
        return project(df, *passthrough_cols, **cast_exprs)

    def numbers(self, batch: pa.RecordBatch) -> np.ndarray:
        """Convert a batch of `inputs` to a matrix with one column per numeric feature."""
        matrix = np.empty((batch.num_rows, len(self.numerics)))
        for i, feature in enumerate(self.numerics):
            matrix[:, i] = batch[feature].to_numpy(zero_copy_only=False)
            if not np.isfinite(matrix[:, i]).all():
                raise ValueError(
                    f"{feature} has missing values; keep only `complete_rows` for a model."
                )
        return matrix

    def active(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the active slot index per row and encoded column in a batch of `inputs`, or `width` if none."""
        matrix = np.empty((batch.num_rows, len(self.indicators)), np.int32)
        for i, (feature, offset) in enumerate(self.first_slots.items()):
            levels = pa.array(
                [slot.level for slot in self.indicators[feature]], batch[feature].type
            )
            matrix[:, i] = (
                pc.add(pc.index_in(batch[feature], levels), offset)
                .fill_null(self.width)
                .to_numpy()
            )
        return matrix


def fit_encoder_and_scales(
    df: DataFrame, features: Sequence[str]
) -> tuple[Encoder, dict[str, Scale]]:
    """Fit the one-hot encoder for categorical features and the scaling parameters for numeric features."""
    numeric_cols = infer_column_roles(df, features).numerics
    encoder, scales = run_concurrently(
        df.sparkSession,
        lambda: Encoder.fit(df, features),
        lambda: fit_scales(df, numeric_cols),
    )
    return encoder, scales


def assemble_features(
    df: DataFrame, encoder: Encoder, scales: Mapping[str, Scale]
) -> DataFrame:
    """Add a sparse feature vector as `width`, `slots` and `slot_values`: scaled numerics, then one-hot indicators."""
    scaled_exprs = ", ".join(
        scales[column].standardize(quote(column)) for column in encoder.numerics
    )
    return project(
        encoder.one_hot(df),
        *df.columns,
        width=literal(encoder.width),
        slots=f"concat({array_literal(range(len(encoder.numerics)))}, active_slots)",
        slot_values=f"concat(array({scaled_exprs}), array_repeat(1D, size(active_slots)))",
    )


def balanced_class_weights(class_counts: Sequence[float]) -> tuple[float, ...]:
    """Compute per-class sample weights that give every non-empty class the same total weight."""
    total_per_class = sum(class_counts) / max(
        1, sum(count > 0 for count in class_counts)
    )
    return tuple(total_per_class / count if count else 0.0 for count in class_counts)


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the counts of negative and positive rows."""
    return tuple(df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first())


def class_weights(df: DataFrame) -> DataFrame:
    """Add a `weight` column that balances the two classes and sums to the row count."""
    return with_columns(
        df,
        weight=lookup(
            "label", dict(enumerate(balanced_class_weights(class_sizes(df))))
        ),
    )
