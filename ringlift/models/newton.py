"""Newton solver for L2-regularized log loss, with gradients and Hessians aggregated in passes over cached rows.

The Hessian is sparse, with entries only for features that co-occur in some row, so the same method
works for ten features or for thousands.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringlift.errors import SizeLimitExceededError
from ringlift.models.bundles import bundle_columns
from ringlift.models.packed import Arrays, PackedLayout
from ringlift.operators.encoding import Scale
from ringlift.operators.frames import aggregate

MAX_PASSES = 100
# Maximum number of aggregated entries that a pass may collect to the driver.
MAX_SUMS = 1 << 24
# The Hessian block for up to this many features is solved directly to precondition the full system.
DIRECT_INPUTS = 1_024

# A fit converges once a step's predicted decrease in total loss is below this threshold.
_TOLERANCE = 1e-7
_PACKS_PER_BATCH = 6
# Maximum joint cardinality of encoded columns that are bundled for aggregation.
_MAX_JOINT_CODES = 256
# Sentinel index in the matrix of sums: this row holds the gradient, and its entry in this column holds the loss.
_MARGIN = -1

# Sparse matrix entries in COO format: row indices, column indices and values.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def _sums_by(
    keys: np.ndarray, amounts: np.ndarray, key_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum `amounts` by key and return (keys, sums), omitting zeros. Memory use doesn't grow with the key space."""
    unique_keys, indices = (
        np.unique(keys, return_inverse=True)
        if key_count > len(keys)
        else (np.arange(key_count), keys)
    )
    np.add.at(sums := np.zeros(len(unique_keys)), indices, amounts)
    nonzero = np.flatnonzero(sums != 0)
    return unique_keys.take(nonzero), sums.take(nonzero)


class _IndicatorMatrix:
    """A one-hot matrix built from each column's codes and size. A code equal to the size means no active indicator.

    Rows are aggregated per column bundle, and per-column and pairwise sums are derived from those totals.
    """

    def __init__(self, codes: Sequence[np.ndarray], sizes: Sequence[int]):
        self._sizes = sizes
        self._firsts = list(accumulate(sizes, initial=0))
        # Per bundle: each row's code, the number of codes, and a bundle-code-to-column-code lookup for each column.
        self._bundles = [
            (
                bundle.codes(codes),
                bundle.size,
                {
                    col: bundle.values(col, np.arange(bundle.size))
                    for col in bundle.columns
                },
            )
            for bundle in bundle_columns([size + 1 for size in sizes], _MAX_JOINT_CODES)
        ]

    def _of(self, column: int) -> slice:
        return slice(self._firsts[column], self._firsts[column + 1])

    def weigh(self, weights: np.ndarray) -> np.ndarray | int:
        """Sum the weights of the active indicators in each row."""
        return sum(
            sum(
                np.append(weights[self._of(column)], 0.0).take(lookup)
                for column, lookup in lookups.items()
            ).take(codes)
            for codes, _, lookups in self._bundles
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each indicator, sum `values` over the rows where it is active."""
        sums = np.zeros(self._firsts[-1])
        for codes, size, lookups in self._bundles:
            np.add.at(code_sums := np.zeros(size), codes, values)
            for column, lookup in lookups.items():
                sums[self._of(column)] = np.bincount(lookup, code_sums)[:-1]
        return sums

    def pair_sums(self, values: np.ndarray) -> Iterator[Entries]:
        """Sum `values` for each pair of co-occurring indicators, yielding upper-triangular entries."""
        for codes, size, lookups in self._bundles:
            code_sums = np.bincount(codes, values, size)
            yield from (
                self._of_pair(dict(pair), code_sums)
                for pair in combinations(lookups.items(), 2)
            )
        for (left_codes, height, left_lookups), (
            right_codes,
            width,
            right_lookups,
        ) in combinations(self._bundles, 2):
            flat_indices, sums = _sums_by(
                left_codes * width + right_codes, values, height * width
            )
            row = flat_indices // width
            sides = ((left_lookups, row), (right_lookups, flat_indices - row * width))
            decoded = (
                [(column, lookup.take(indices)) for column, lookup in lookups.items()]
                for lookups, indices in sides
            )
            yield from (self._of_pair(dict(pair), sums) for pair in product(*decoded))

    def _of_pair(self, codes: Mapping[int, np.ndarray], values: np.ndarray) -> Entries:
        first, second = sorted(codes)
        height = self._sizes[first]
        width = self._sizes[second]
        flat_indices, sums = _sums_by(
            codes[first] * (width + 1) + codes[second],
            values,
            (height + 1) * (width + 1),
        )
        row, column = np.divmod(flat_indices, width + 1)
        both_active = (row < height) & (column < width)
        return (
            self._firsts[first] + row[both_active],
            self._firsts[second] + column[both_active],
            sums[both_active],
        )


@dataclass(frozen=True)
class Objective:
    """The objective function of one logistic model over the rows in `parts`.

    Coefficients are ordered as the intercept, the standardized `numerics`, then the `indicators`,
    which maps each encoded column to its slots in use. `penalty` holds each coefficient's L2 weight.
    """

    numerics: Mapping[int, Scale]
    indicators: Mapping[int, Sequence[int]]
    penalty: np.ndarray
    class_weights: Sequence[float]
    parts: Sequence[int]
    start: np.ndarray

    @property
    def slots(self) -> list[int]:
        """The slot of each coefficient after the intercept."""
        return [
            *self.numerics,
            *(slot for slots in self.indicators.values() for slot in slots),
        ]

    def _inputs(self, rows: Arrays) -> tuple[np.ndarray, _IndicatorMatrix]:
        """Build the design matrix as a dense block (one row per feature) followed by an indicator block."""
        dense = np.ones((1 + len(self.numerics), len(rows["label"])))
        codes = []
        for values, (slot, (center, stddev)) in zip(dense[1:], self.numerics.items()):
            np.divide(rows["numbers"][slot] - center, stddev, out=values)
        for column, slots in self.indicators.items():
            code_by_slot = np.full(
                slots[-1] + 2, len(slots), np.min_scalar_type(len(slots))
            )
            code_by_slot[slots] = np.arange(len(slots))
            codes.append(code_by_slot.take(rows["active"][column], mode="clip"))
        return dense, _IndicatorMatrix(codes, list(map(len, self.indicators.values())))

    def measure(self, rows: Arrays, coefficients: np.ndarray) -> Iterator[Entries]:
        """Yield the contribution of `rows` to the loss, the gradient and the Hessian's upper triangle."""
        if not (in_parts := np.isin(rows["part"], self.parts)).any():
            return
        if not in_parts.all():
            rows = {
                name: values.compress(in_parts, axis=-1)
                for name, values in rows.items()
            }
        (dense, indicators), label = self._inputs(rows), rows["label"]
        logits = coefficients[: len(dense)] @ dense + indicators.weigh(
            coefficients[len(dense) :]
        )
        softplus = np.logaddexp(0.0, logits)
        probability = np.exp(logits - softplus)
        weight = np.take(self.class_weights, label) * rows["copies"]
        curvature = weight * probability * np.exp(-softplus)

        def sum_by_feature(row_weights: np.ndarray, start: int = 0) -> np.ndarray:
            return np.concatenate(
                [dense[start:] @ row_weights, indicators.sums(row_weights)]
            )

        indices = np.arange(len(coefficients))
        yield np.broadcast_arrays(
            _MARGIN, _MARGIN, [weight @ (softplus - label * logits)]
        )
        yield np.broadcast_arrays(
            _MARGIN, indices, sum_by_feature(weight * (probability - label))
        )
        dense_hessian_rows = [
            sum_by_feature(curvature * values, row) for row, values in enumerate(dense)
        ]
        yield from (
            np.broadcast_arrays(row, indices[row:], sums)
            for row, sums in enumerate(dense_hessian_rows)
        )
        # An indicator equals its own square, and indicators of the same column are mutually exclusive.
        yield indices[len(dense) :], indices[len(dense) :], dense_hessian_rows[0][
            len(dense) :
        ]
        for row, column, sums in indicators.pair_sums(curvature):
            yield len(dense) + row, len(dense) + column, sums


def _solve(
    hessian_upper: Entries, penalty: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Compute the Newton step by conjugate gradients. One iteration is exact for up to `DIRECT_INPUTS` features."""
    size = len(gradient)
    on_diagonal = hessian_upper[0] == hessian_upper[1]
    diagonal = penalty + np.bincount(
        hessian_upper[0][on_diagonal], hessian_upper[2][on_diagonal], size
    )
    rows, columns, values = (array[~on_diagonal] for array in hessian_upper)

    block_features = np.sort(np.argsort(-diagonal)[:DIRECT_INPUTS])
    positions = np.full(size, -1)
    positions[block_features] = np.arange(len(block_features))
    block = np.diag(diagonal[block_features] / 2)
    in_block = (positions[rows] >= 0) & (positions[columns] >= 0)
    block[positions[rows[in_block]], positions[columns[in_block]]] = values[in_block]
    block = block + block.T

    step = np.zeros(size)
    direction = np.zeros(size)
    residual = gradient.copy()
    rho = math.inf
    for _ in range(10 * size + 10):
        preconditioned = residual / diagonal
        # Inverting the block once would use LAPACK's threads, which can hang after the fork that started the JVM.
        preconditioned[block_features] = np.linalg.solve(
            block, residual[block_features]
        )
        rho_prev, rho = rho, residual @ preconditioned
        if rho <= 1e-12 * (gradient @ step):
            return step
        direction = preconditioned + rho / rho_prev * direction
        hessian_product = diagonal * direction
        hessian_product += np.bincount(rows, values * direction[columns], size)
        hessian_product += np.bincount(columns, values * direction[rows], size)
        step_size = rho / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
    raise ArithmeticError("A Newton step of a logistic regression did not converge.")


class _NewtonState:
    """Solver state for one fit between passes. Backtracks by halving any step that increases the loss."""

    def __init__(self, objective: Objective):
        self.objective = objective
        self.coefficients = objective.start
        self.converged = False
        self._loss = math.inf
        self._step = np.zeros_like(objective.start)

    def advance(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> None:
        penalty = self.objective.penalty
        in_gradient_row = rows == _MARGIN
        loss_and_gradient = np.bincount(
            columns[in_gradient_row] - _MARGIN,
            values[in_gradient_row],
            1 + len(penalty),
        )
        loss = loss_and_gradient[0] + penalty @ self.coefficients**2 / 2
        if loss > self._loss * (1 + 1e-12):
            self._step = self._step / 2
            self.coefficients = self.coefficients + self._step
            return
        gradient = loss_and_gradient[1:] + penalty * self.coefficients
        self._loss = loss
        self._step = _solve(
            (
                rows[~in_gradient_row],
                columns[~in_gradient_row],
                values[~in_gradient_row],
            ),
            penalty,
            gradient,
        )
        self.coefficients = self.coefficients - self._step
        self.converged = gradient @ self._step < _TOLERANCE


def one_pass(
    rows: DataFrame,
    packing: PackedLayout,
    points: Sequence[tuple[Objective, np.ndarray]],
) -> list[Entries]:
    """Aggregate the loss, gradient and Hessian over all rows for each (objective, coefficients) pair."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            packing.join, batched(packing.unpack(batches), _PACKS_PER_BATCH)
        ):
            for model_id, (objective, coefficients) in enumerate(points):
                if arrays := list(
                    map(np.concatenate, zip(*objective.measure(chunk, coefficients)))
                ):
                    yield pa.record_batch(
                        [np.full(len(arrays[0]), model_id), *arrays],
                        ["model", "row", "column", "value"],
                    )

    partial_sums = rows.mapInArrow(
        compute_partial_sums, "model bigint, row bigint, column bigint, value double"
    )
    sums = (
        aggregate(partial_sums, ["model", "row", "column"], value="sum(value)")
        .limit(MAX_SUMS + 1)
        .toArrow()
    )
    if len(sums) > MAX_SUMS:
        raise SizeLimitExceededError(
            f"More than {MAX_SUMS:,} pairs of inputs occur together."
        )
    model_ids, *entries = (column.to_numpy() for column in sums.columns)
    return [
        tuple(array[model_ids == model_id] for array in entries)
        for model_id in range(len(points))
    ]


def minimize(
    rows: DataFrame, packing: PackedLayout, objectives: Sequence[Objective]
) -> list[np.ndarray]:
    """Return the optimal coefficients for each objective. All unconverged objectives share each pass.

    Each packed row has `numbers`, `active` slots, a `label`, a `part` and a frequency weight, `copies`.
    """
    states = [_NewtonState(objective) for objective in objectives]
    for _ in range(MAX_PASSES):
        unconverged = [state for state in states if not state.converged]
        if not unconverged:
            return [state.coefficients for state in states]
        points = [(state.objective, state.coefficients) for state in unconverged]
        for state, entries in zip(
            unconverged, one_pass(rows, packing, points), strict=True
        ):
            state.advance(*entries)
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_PASSES} passes."
    )
