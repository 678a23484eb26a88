"""Near-duplicate detection by circulant MinHash (Li and Li, "C-MinHash", 2022).

An initial permutation spreads a text's shingles over the hash universe. Coordinate k of the signature is their
minimum under a second permutation, circularly shifted by k. A shingle's values under all shifts are adjacent
in memory, so each shingle costs one contiguous read instead of one hash per coordinate.
"""

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ringlift.functions.values import to_exact_fraction
from ringlift.llm.batches import to_list_array, mix64
from ringlift.llm.duplicates import find_duplicate_clusters, deduplicate_by_cluster
from ringlift.llm.shingles import compute_shingle_sets
from ringlift.operators.frames import project

UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 1_024


class CirculantMinHash:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Uses enough LSH bands of `band_size` coordinates that a pair exactly at the threshold shares no band with
    probability at most `false_negative_rate`. Every match is verified against the full shingle sets.
    """

    needs_text = False

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        band_size: int = 5,
        false_negative_rate: float = 1e-6,
        seed: int = 1,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self.shingle_words = shingle_words
        self.band_size = band_size
        self.seed = seed
        self.bands = (
            math.ceil(math.log(false_negative_rate, 1 - threshold**band_size))
            if threshold < 1
            else 1
        )
        self._part, self._whole = to_exact_fraction(threshold).as_integer_ratio()

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial and circulant permutations. Each task generates them from the seed."""
        rng = np.random.default_rng(self.seed)
        return rng.permutation(UNIVERSE_SIZE).astype(np.int32), rng.permutation(
            UNIVERSE_SIZE
        ).astype(np.int32)

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the MinHash signature matrix, with one row per shingle set."""
        (initial_perm, circulant_perm), length = (
            self.permutations,
            self.bands * self.band_size,
        )
        shift_windows = sliding_window_view(
            np.concatenate([circulant_perm, circulant_perm[: length - 1]]), length
        )
        signatures = np.full((len(shingle_sets), length), UNIVERSE_SIZE, np.int32)
        for signature, shingles in zip(signatures, shingle_sets):
            positions = initial_perm[shingles % UNIVERSE_SIZE]
            for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
                batch_min = shift_windows[
                    positions[start : start + _SHINGLE_BATCH_SIZE]
                ].min(axis=0)
                np.minimum(signature, batch_min, out=signature)
        return signatures

    def sign(self, texts: pa.Array) -> list[pa.Array]:
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bands = (
            self.signatures(shingle_sets)[sizes > 0]
            .astype(np.uint64)
            .reshape(-1, self.bands, self.band_size)
        )
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for coordinate in range(self.band_size):
            buckets = mix64(buckets + bands[:, :, coordinate])
        return [
            pa.array(sizes),
            to_list_array(buckets.view(np.int64).ravel(), self.bands * (sizes > 0)),
        ]

    def most_lost(self, size: str, chars: str) -> str:
        return f"({size} * {self._whole - self._part}L DIV {self._whole})"

    def most_different(self, size: str, other_size: str, chars: str) -> str:
        return f"(({size} + {other_size}) * {self._whole - self._part}L DIV {self._whole + self._part})"

    def confirms(self, left: str, right: str) -> str:
        intersection_size = f"size(array_intersect({left}.shingles, {right}.shingles))"
        return f"{self._whole + self._part}L * {intersection_size} >= {self._part}L * ({left}.size + {right}.size)"


def find_near_duplicates(docs: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its cluster) and `kept` flag.

    Clusters are connected components of matching pairs. Text that is null or has no words has no shingles and matches
    nothing. Null ids sort last, and rows with duplicate ids are each clustered by their own text.
    """
    clusters = find_duplicate_clusters(docs, minhash)
    return project(
        clusters, "doc_id", n_shingles="size", component_id="component_id", kept="kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` cluster, preserving all columns.

    Rows whose text has no words are kept unless they duplicate another row's id and text.
    """
    return deduplicate_by_cluster(docs, find_duplicate_clusters(docs, minhash))
