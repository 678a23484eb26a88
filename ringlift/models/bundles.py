"""Bundle low-cardinality columns into a single code, so one aggregation over the rows covers all of them."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class FeatureBundle(NamedTuple):
    """A mixed-radix encoding of `columns` with cardinalities `sizes`. Each column's values lie in [0, size)."""

    columns: tuple[int, ...]
    sizes: tuple[int, ...]

    @property
    def size(self) -> int:
        """The number of possible codes."""
        return math.prod(self.sizes)

    def codes(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each row's bundle code, given the values of all columns."""
        codes = values[self.columns[0]].astype(np.intp)
        for column, size in zip(self.columns[1:], self.sizes[1:]):
            codes *= size
            codes += values[column]
        return codes

    def values(self, column: int, codes: np.ndarray) -> np.ndarray:
        """Decode one column's values from the bundle codes."""
        index = self.columns.index(column)
        quotient = codes // math.prod(self.sizes[index + 1 :])
        size = self.sizes[index]
        # In NumPy, floor division by a constant is much faster than modulo.
        return quotient - quotient // size * size if index else quotient


def bundle_columns(sizes: Sequence[int], max_codes: int) -> list[FeatureBundle]:
    """Bundle columns by first-fit decreasing bin packing, merging only while a bundle stays within `max_codes`."""
    bundles = []
    for column, size in sorted(enumerate(map(int, sizes)), key=lambda entry: -entry[1]):
        for index, bundle in enumerate(bundles):
            if bundle.size * size <= max_codes:
                bundles[index] = FeatureBundle(
                    (*bundle.columns, column), (*bundle.sizes, size)
                )
                break
        else:
            bundles.append(FeatureBundle((column,), (size,)))
    return bundles
