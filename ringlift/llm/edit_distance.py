"""Bounded Levenshtein distance checks using furthest-reaching diagonals (Ukkonen, 1985).

A pair of length n with d edits costs about O(n + d^2), compared with O(n^2) for Spark's `levenshtein`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ringlift.llm.batches import lengths_to_offsets, slice_batches

_COMPARISON_BATCH_SIZE = 1 << 18
_OUT_OF_BOUNDS = -(1 << 40)


def _common_prefix_lengths(
    code_points: np.ndarray, left_pos: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Return the length, in code points, of the longest common prefix at each pair of positions."""
    lengths = (code_points.take(left_pos) == code_points.take(right_pos)).astype(int)
    active, width = np.flatnonzero(lengths), 1
    while len(active):
        width = min(8 * width, _COMPARISON_BATCH_SIZE // len(active) + 1)
        offsets = lengths[active, None] + np.arange(width)
        differs = np.not_equal(
            *(
                code_points.take(pos[active, None] + offsets, mode="clip")
                for pos in (left_pos, right_pos)
            )
        )
        has_mismatch = differs.any(axis=1)
        lengths[active] += np.where(has_mismatch, differs.argmax(axis=1), width)
        active = active[~has_mismatch]
    return lengths


def is_within_edit_distance(
    texts: pa.Array, other_texts: pa.Array, max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each pair's edit distance is at most its `max_edits` value. Vectorized across all pairs."""
    lengths = np.concatenate(
        [pc.utf8_length(side).to_numpy() for side in (texts, other_texts)]
    )
    joined = "".join(
        f"{text} " for side in (texts, other_texts) for text in side.to_pylist()
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32).copy()
    (length, other_length), (start, other_start) = lengths.reshape(
        2, -1
    ), lengths_to_offsets(lengths + 1)[:-1].reshape(2, -1)
    # These sentinels match no code point, so a common prefix stops at the end of either text.
    code_points[start + length], code_points[other_start + other_length] = -1, -2

    is_match = np.zeros(len(max_edits), bool)
    pairs = np.flatnonzero(abs(length - other_length) <= max_edits)
    edits = 0
    frontier = np.zeros((len(pairs), 1), int)
    while len(pairs):
        diagonals = np.arange(-edits, edits + 1)
        frontier = np.minimum(
            frontier,
            np.minimum(length[pairs, None], other_length[pairs, None] - diagonals),
        )
        in_bounds = frontier >= np.maximum(-diagonals, 0)
        left_pos = start[pairs, None] + frontier
        right_pos = other_start[pairs, None] + diagonals + frontier
        frontier[in_bounds] += _common_prefix_lengths(
            code_points, left_pos[in_bounds], right_pos[in_bounds]
        )
        target_diagonal = other_length[pairs] - length[pairs]
        furthest = frontier[
            np.arange(len(pairs)), target_diagonal.clip(-edits, edits) + edits
        ]
        is_match[pairs] = (abs(target_diagonal) <= edits) & (furthest == length[pairs])
        active = ~is_match[pairs] & (max_edits[pairs] > edits)
        prev_frontier = np.full((active.sum(), len(diagonals) + 4), _OUT_OF_BOUNDS)
        prev_frontier[:, 2:-2] = frontier[active]
        frontier = np.maximum(
            prev_frontier[:, :-2],
            np.maximum(prev_frontier[:, 1:-1], prev_frontier[:, 2:]) + 1,
        )
        pairs, edits = pairs[active], edits + 1
    return is_match


def filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    """Keep rows where `text` and `other_text` are within edit distance `edits`, and drop those three columns."""
    output_schema = pairs.drop("text", "other_text", "edits").schema

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            is_match = is_within_edit_distance(
                batch["text"], batch["other_text"], batch["edits"].to_numpy()
            )
            yield batch.select(output_schema.names).filter(is_match)

    return pairs.mapInArrow(filter_batches, output_schema)
