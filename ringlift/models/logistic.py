"""Logistic regression for many model variants at once.

Every model minimizes the total weighted log loss plus an L2 penalty (half the sum of squared coefficients, excluding
the intercept). Studies fit families of such models: per fold, per quarter, per feature list, per class weight.
Newton's method converges in about six passes over the data, whereas L-BFGS takes hundreds on
unscaled features, and all variants share those passes.
"""

import math
from collections.abc import Collection, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from ringlift.functions.sql import quote
from ringlift.models.newton import Objective, minimize
from ringlift.models.packed import Arrays, PackedLayout
from ringlift.models.passes import CachedRows, stored_packs
from ringlift.models.scorecard import Scorecard, NumericTerm
from ringlift.operators.columns import infer_column_roles
from ringlift.operators.encoding import Encoder, Scale, balanced_class_weights
from ringlift.operators.frames import aggregate, collect_bounded, with_columns, project
from ringlift.session import run_concurrently

Key = TypeVar("Key", bound=Hashable)

BALANCED = "balanced"
MAX_PARTS = 10_000


@dataclass(frozen=True)
class LogitSpec:
    """Configuration for one logistic model.

    Numeric features are penalized on the standardized scale if `standardize` is set, otherwise on the raw scale.
    Negatives have weight 1 and positives `positive_weight`; `BALANCED` instead gives both classes the same
    total weight. `parts` restricts training to those subsets of the rows (see `LogitTrainer`).
    """

    features: Sequence[str]
    standardize: bool = True
    positive_weight: float | Literal["balanced"] = 1.0
    parts: Collection[int] | None = None


def _model_family_key(objective: Objective) -> Hashable:
    """Return a key shared by models that differ only in their class weights."""
    return tuple(objective.slots), tuple(objective.parts), objective.penalty.tobytes()


class LogitTrainer:
    """Encodes and caches training data once for reuse across fits. Use as a context manager.

    `part` is an integer SQL expression, such as a fold or a quarter, that `LogitSpec.parts` filters on.
    If `all_values` is set, numeric features are also one-hot encoded.
    """

    def __init__(
        self,
        train_df: DataFrame,
        features: Sequence[str],
        part: str = "0",
        all_values: bool = False,
    ):
        self._rows = project(train_df, *features, "label", _part=f"int({part})")
        numeric_columns = (
            ()
            if all_values
            else map(quote, infer_column_roles(train_df, features).numerics)
        )
        stats_sql = ", ".join(
            f"array(avg({x}), var_pop({x}), min({x}), max({x}))"
            for x in numeric_columns
        )
        stats_df = aggregate(
            self._rows,
            ["_part", "label"],
            size="count(*)",
            moments=f"array({stats_sql})",
        )
        self.encoder, self._groups = run_concurrently(
            train_df.sparkSession,
            lambda: Encoder.fit(train_df, features, all_values),
            lambda: sorted(collect_bounded(stats_df, 2 * MAX_PARTS, "training parts")),
        )
        self._encoded: CachedRows | None = None
        # Warm-start offsets: each model family's latest coefficients minus those of the intercept-only model.
        self._moves: dict[Hashable, np.ndarray] = {}
        self._packing = PackedLayout(
            numbers=(float, (len(self.encoder.numerics),)),
            active=(
                np.min_scalar_type(self.encoder.width),
                (len(self.encoder.indicators),),
            ),
            label=np.uint8,
            part=np.int32,
            copies=np.int64 if len(self.encoder.features) == 1 else np.uint8,
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._encoded:
            self._encoded.release()

    @property
    def parts(self) -> list[int]:
        """The sorted ids of the non-empty parts."""
        return sorted({group["_part"] for group in self._groups})

    def class_sizes(self, parts: Collection[int] | None = None) -> list[int]:
        """Return the negative and positive counts in the given parts (all parts by default)."""
        groups = self._groups_in(parts)
        return [
            sum(group.size for group in groups if group.label == label)
            for label in (0, 1)
        ]

    def fit(self, specs: Mapping[Key, LogitSpec]) -> dict[Key, Scorecard]:
        """Fit all models in shared passes, warm-starting from earlier fits that differ only in class weights."""
        slots = self.encoder.slots
        objectives = {
            key: self._objective(
                spec,
                [i for i, slot in enumerate(slots) if slot.feature in spec.features],
            )
            for key, spec in specs.items()
            if all(self.class_sizes(spec.parts))
        }
        scorecards = dict.fromkeys(specs, Scorecard(None, {}, {}))
        warm_started = [
            replace(obj, start=obj.start + self._moves.get(_model_family_key(obj), 0))
            for obj in objectives.values()
        ]
        for (key, objective), coefficients in zip(
            objectives.items(), self._solve(warm_started)
        ):
            self._moves[_model_family_key(objective)] = coefficients - objective.start
            scorecards[key] = self._scorecard(specs[key], objective, coefficients)
        return scorecards

    def fit_indicators(
        self, slots: Sequence[int], start: np.ndarray | None = None
    ) -> np.ndarray:
        """Fit an unweighted model on indicator `slots` (in ascending order); return its intercept and coefficients."""
        if not all(self.class_sizes()):
            return np.zeros(1 + len(slots))
        objective = self._objective(LogitSpec(self.encoder.features), slots)
        return self._solve(
            [objective if start is None else replace(objective, start=start)]
        )[0]

    def _groups_in(self, parts: Collection[int] | None) -> list[Row]:
        return [
            group for group in self._groups if parts is None or group["_part"] in parts
        ]

    def _scale(self, parts: Collection[int] | None, slot: int) -> Scale:
        """Return a numeric feature's mean and standard deviation (exactly 0 if constant) over the given parts."""
        groups = self._groups_in(parts)
        means, variances, mins, maxes = np.array(
            [group.moments[slot] for group in groups]
        ).T
        if mins.min() == maxes.max():
            return Scale(float(mins[0]), 0.0)
        sizes = [group.size for group in groups]
        center = np.average(means, weights=sizes)
        return Scale(
            float(center),
            math.sqrt(np.average(variances + (means - center) ** 2, weights=sizes)),
        )

    def _objective(self, spec: LogitSpec, slot_indices: Sequence[int]) -> Objective:
        slots = self.encoder.slots
        columns = list(self.encoder.indicators)
        numerics, indicators = {}, {}
        for index in map(int, slot_indices):
            if slots[index].level is not None:
                indicators.setdefault(columns.index(slots[index].feature), []).append(
                    index
                )
            elif (scale := self._scale(spec.parts, index)).spread:
                # Skip constant features: the intercept absorbs them, so their optimal coefficient is exactly zero.
                numerics[index] = scale
        # The solver always works on standardized features, so convert the penalty to that scale.
        penalty = np.ones(1 + len(numerics) + sum(map(len, indicators.values())))
        penalty[0] = 0.0
        if not spec.standardize:
            penalty[1 : 1 + len(numerics)] = [
                scale.spread**-2 for scale in numerics.values()
            ]

        sizes = self.class_sizes(spec.parts)
        weights = (
            balanced_class_weights(sizes)
            if spec.positive_weight == BALANCED
            else (1.0, spec.positive_weight)
        )
        start = np.zeros(len(penalty))
        start[0] = math.log(weights[1] * sizes[1] / (weights[0] * sizes[0]))
        parts = self.parts if spec.parts is None else sorted(spec.parts)
        return Objective(numerics, indicators, penalty, weights, parts, start)

    def _scorecard(
        self, spec: LogitSpec, objective: Objective, coefficients: np.ndarray
    ) -> Scorecard:
        coefficient_by_slot = dict(zip(objective.slots, coefficients[1:].tolist()))
        intercept = float(coefficients[0])
        slopes = {}
        weights = {}
        for index, slot in enumerate(self.encoder.slots):
            coefficient = coefficient_by_slot.get(index, 0.0)
            if slot.feature not in spec.features:
                continue
            if slot.level is not None:
                weights.setdefault(slot.feature, {})[slot.level] = coefficient
                continue
            center, stddev = self._scale(spec.parts, index)
            slope = NumericTerm(coefficient, center, stddev or 1.0)
            if not spec.standardize:
                slope = NumericTerm(coefficient / slope.spread)
                intercept -= slope.coefficient * center
            slopes[slot.feature] = slope
        return Scorecard(
            intercept, dict(sorted(slopes.items())), dict(sorted(weights.items()))
        )

    def _solve(self, objectives: Sequence[Objective]) -> list[np.ndarray]:
        if not objectives:
            return []
        self._encoded = self._encoded or CachedRows(self._encode(), stored_packs)
        return minimize(self._encoded.frame, self._packing, objectives)

    def _encode(self) -> DataFrame:
        encoder = self.encoder

        def encode_batch(batch: pa.RecordBatch) -> Arrays:
            label, part, counts = (
                batch[name].to_numpy() for name in ("label", "_part", "_copies")
            )
            feature_arrays = {
                "numbers": encoder.numbers(batch).T,
                "active": encoder.active(batch).T,
            }
            return feature_arrays | {"label": label, "part": part, "copies": counts}

        df = encoder.inputs(self._rows, "label", "_part")
        if len(encoder.features) == 1:
            # With a single feature most rows are duplicates, so collapse them into count-weighted rows.
            df = aggregate(df, df.columns, _copies="count(*)")
        else:
            df = with_columns(df, _copies="1L")
        return self._packing.deal(df, encode_batch)


def fit_logits(
    train_df: DataFrame, specs: Mapping[Key, LogitSpec], part: str = "0"
) -> dict[Key, Scorecard]:
    """Fit several logistic models on the same training data."""
    features = tuple(
        dict.fromkeys(feature for spec in specs.values() for feature in spec.features)
    )
    with LogitTrainer(train_df, features, part) as trainer:
        return trainer.fit(specs)


def fit_logit(train_df: DataFrame, spec: LogitSpec) -> Scorecard:
    """Fit one logistic model."""
    return fit_logits(train_df, {"only": spec})["only"]
