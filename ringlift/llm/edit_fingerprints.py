"""Edit-distance fingerprints based on the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a random walk emits the current character and advances if the random bit for that step and
character is set. All texts share the same bits, so two walks misaligned by an edit quickly resynchronize:
a small edit distance maps to a small Hamming distance between their outputs.

A fingerprint samples steps from several walks, one byte per sample, and packs eight samples into each band.
Steps are selected by jump consistent hashing (Lamping and Veach, 2014), so they cover the whole walk uniformly
while walks of nearly equal length select nearly the same steps.

Once the edit count exceeds the square root of the length, walks over full texts are misaligned most of the time.
Duplicate detection therefore adds bands that sample short character shingles, selected by content alone.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ringlift.functions.sql import quote
from ringlift.functions.values import to_exact_fraction
from ringlift.llm.batches import (
    to_list_array,
    map_column,
    matrix_to_list_array,
    lengths_to_offsets,
    mix64,
    slice_batches,
)
from ringlift.llm.duplicates import find_duplicate_clusters
from ringlift.llm.edit_distance import filter_by_edit_distance
from ringlift.operators.frames import project

# Maximum edit distance between duplicates: a fraction of the longer text's length, with a floor for short texts.
MAX_EDIT_RATIO = 0.05
SHORT_TEXT_EDITS = 16

_SAMPLES_PER_BAND = 8
# The shared random bits form one circular buffer, in which each code point has its own starting offset.
_POINT_BITS = 21
_PERIOD = 1 << _POINT_BITS
_ODD_STRIDE = 1_296_121
_JUMPS = 96
_WALK_BATCH_BYTES = 6 << 20
_CHUNK_CELLS = 1 << 17
_SHINGLE_CHARS = 12
_SHINGLES_PER_BAND = 3
_FALSE_NEGATIVE_RATE = 0.01
_EDIT_RATIO_CAP = 0.1
_HISTOGRAM_BINS = 64
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class EditEmbedding:
    """Random walks and sampled steps shared by all fingerprints with the same settings."""

    def __init__(self, num_walks: int = 4, bands_per_walk: int = 6, seed: int = 1):
        self.walks = num_walks
        self.samples = bands_per_walk * _SAMPLES_PER_BAND
        self.seed = seed

    @cached_property
    def moves(self) -> np.ndarray:
        """The shared random bits. A walk advances past a character if the bit at `place(code_point) + step` is set."""
        return np.append(
            np.random.default_rng([self.seed, 0]).integers(
                2, size=_PERIOD - 1, dtype=bool
            ),
            True,
        )

    @cached_property
    def first_steps(self) -> np.ndarray:
        """The step number at which each walk starts."""
        return np.random.default_rng([self.seed, 1]).integers(_PERIOD, size=self.walks)

    @staticmethod
    def place(code_points: np.ndarray) -> np.ndarray:
        """Return each code point's starting offset in the shared random bits."""
        return (code_points * np.uint32(_ODD_STRIDE) & np.uint32(_PERIOD - 1)).astype(
            np.intp
        )

    @cached_property
    def _waits(self) -> np.ndarray:
        """The number of steps from each offset up to and including the next set bit."""
        set_bits = np.flatnonzero(self.moves)
        return (
            np.repeat(set_bits, np.diff(set_bits, prepend=-1)) - np.arange(_PERIOD) + 1
        ).astype(np.uint8)

    @cached_property
    def _jumps(self) -> np.ndarray:
        """For each walk and sample, the ascending steps that jump consistent hashing selects as the walk grows."""
        draws = 1 - np.random.default_rng([self.seed, 2]).random(
            (_JUMPS, self.walks, self.samples)
        )
        jumps = [np.zeros(draws.shape[1:])]
        for draw in draws:
            jumps.append(np.floor((jumps[-1] + 1) / draw).clip(max=2.0**40))
        return np.stack(jumps, axis=-1).astype(np.int64)

    def stays(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of steps each walk spends on each character (dwell time). Vectorized across texts."""
        offsets = lengths_to_offsets(lengths)
        packed_dtype = f"V{self.walks}"
        take_waits = self._waits.take
        dwell_times = np.empty(len(code_points), packed_dtype)
        text_ids = np.arange(len(lengths))
        steps = np.tile(self.first_steps, (len(lengths), 1))
        chunk_start = 0
        while (active := lengths[text_ids] > chunk_start).any():
            text_ids = text_ids[active]
            steps = steps[active] % _PERIOD
            chunk_size = min(
                max(_CHUNK_CELLS // steps.size, 1),
                lengths[text_ids].max() - chunk_start,
            )
            positions = (
                offsets[text_ids]
                + np.arange(chunk_start, chunk_start + chunk_size)[:, None]
            )
            bit_offsets = np.stack(
                [self.place(code_points.take(positions, mode="clip"))] * self.walks,
                axis=-1,
            )
            chunk = np.empty(bit_offsets.shape, np.uint8)
            for bit_offset, dwell_time in zip(bit_offsets, chunk):
                take_waits(bit_offset + steps, mode="wrap", out=dwell_time)
                steps += dwell_time
            in_bounds = positions < offsets[text_ids + 1]
            dwell_times[positions[in_bounds]] = chunk.view(packed_dtype)[:, :, 0][
                in_bounds
            ]
            chunk_start += chunk_size
        return dwell_times.view(np.uint8).reshape(-1, self.walks)

    def _sample(self, texts: pa.Array) -> np.ndarray:
        lengths = pc.utf8_length(texts).to_numpy()
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
        )
        dwell_times = self.stays(code_points, lengths)
        non_empty = np.flatnonzero(lengths)
        samples = np.zeros((len(texts), self.walks, self.samples), np.uint8)
        for walk, jumps_by_sample in enumerate(self._jumps):
            end_steps = dwell_times[:, walk].cumsum(dtype=np.uint32)
            bounds = np.append(
                0, end_steps[lengths_to_offsets(lengths)[non_empty + 1] - 1]
            )
            steps = np.column_stack(
                [
                    jumps[jumps.searchsorted(np.diff(bounds)) - 1]
                    for jumps in jumps_by_sample
                ]
            )
            emitted = code_points[
                end_steps.searchsorted(
                    (bounds[:-1, None] + steps).astype(np.uint32), side="right"
                )
            ]
            samples[non_empty, walk] = (
                mix64((steps.astype(np.uint64) + 1) << _POINT_BITS | emitted) & 0xFF
            )
        return samples.reshape(len(texts), -1).view("<i8")

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return one row of bands per text. Texts are deduplicated and batched by length before embedding."""
        encoded = texts.dictionary_encode()
        by_length = np.argsort(pc.binary_length(encoded.dictionary).to_numpy())
        ordered = pa.record_batch({"text": encoded.dictionary.take(by_length)})
        bands = np.concatenate(
            [
                self._sample(batch["text"])
                for batch in slice_batches([ordered], "text", _WALK_BATCH_BYTES)
            ]
        )
        return bands[np.argsort(by_length)[encoded.indices.to_numpy()]]


def fingerprint_texts(
    df: DataFrame,
    embedding: EditEmbedding,
    columns: Sequence[str] = ("text",),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and, per text column, `COLUMN_fingerprint`: an array of 64-bit bands of the full text.

    Identical texts have identical fingerprints, and null or empty texts have all-zero fingerprints. Rows with null
    or duplicate ids get no special handling. No shuffle is required.
    """

    def fingerprint_lists(lists: pa.ListArray) -> list[pa.Array]:
        return [
            to_list_array(
                matrix_to_list_array(embedding.fingerprints(lists.flatten())),
                np.full(len(lists), len(columns)),
            )
        ]

    text_exprs = ", ".join(
        f"coalesce(string({quote(column)}), '')" for column in columns
    )
    passthrough_cols = {f"kept_{i}": quote(name) for i, name in enumerate(keep)}
    input_df = project(df, **passthrough_cols, texts=f"array({text_exprs})")
    fingerprinted_df = map_column(
        input_df, "texts", fingerprint_lists, "fingerprints array<array<bigint>>"
    )
    fingerprint_cols = {
        f"{column}_fingerprint": f"fingerprints[{i}]"
        for i, column in enumerate(columns)
    }
    return project(
        fingerprinted_df, **(dict(zip(keep, passthrough_cols)) | fingerprint_cols)
    )


def fingerprint_similarity(fingerprint: str, other: str) -> str:
    """Return SQL for the fraction of samples that match between two fingerprints, from 0 to 1."""
    matches = " + ".join(
        f"int((shiftrightunsigned(x ^ y, {8 * byte}) & 255) = 0)"
        for byte in range(_SAMPLES_PER_BAND)
    )
    total = f"aggregate(zip_with({fingerprint}, {other}, (x, y) -> {matches}), 0, (total, more) -> total + more)"
    return f"({total} / ({_SAMPLES_PER_BAND} * size({fingerprint})))"


def fingerprint_to_hex(fingerprint: str) -> str:
    """Return SQL that formats a fingerprint as lowercase hexadecimal, two digits per sample."""
    return f"array_join(transform({fingerprint}, band -> lower(lpad(hex(band), 16, '0'))), '')"


class OnePermutationBands:
    """MinHash bands over character shingles, using one permutation hashing (Li, Owen and Zhang, 2012).

    The band count gives about 99% recall on long texts with a fraction `share` of their characters randomly edited.
    """

    def __init__(self, share: float):
        intact_prob = (1 - share) ** _SHINGLE_CHARS
        collision_prob = (intact_prob / (2 - intact_prob)) ** _SHINGLES_PER_BAND
        self.count = math.ceil(-math.log(_FALSE_NEGATIVE_RATE) / collision_prob)

    def of(self, text: str) -> np.ndarray:
        """Return the bands of a text. Empty bins are densified with the minimum hash of the next non-empty bin."""
        num_bins = self.count * _SHINGLES_PER_BAND
        code_points = np.frombuffer(
            text.ljust(_SHINGLE_CHARS).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        num_shingles = len(code_points) - _SHINGLE_CHARS + 1
        hashes = code_points[:num_shingles].copy()
        for offset in range(1, _SHINGLE_CHARS):
            hashes *= _ODD_MULTIPLIER
            hashes += code_points[offset : offset + num_shingles]
        hashes = np.sort(mix64(hashes))
        min_hashes = hashes.take(
            hashes.searchsorted(
                np.arange(num_bins, dtype=np.uint64) * (2**64 // num_bins)
            ),
            mode="wrap",
        )
        return mix64(min_hashes.reshape(_SHINGLES_PER_BAND, -1).sum(axis=0))


class _EditDistanceSimilarity:
    """Matches texts that share a band and are within an edit distance. One edit changes at most three word bigrams."""

    shingle_words, needs_text = 2, True

    def __init__(self, embedding: EditEmbedding, max_edits: int | None, share: float):
        self._embedding = embedding
        self._max_edits = max_edits
        self._stretches = OnePermutationBands(share)
        self._share = to_exact_fraction(share)

    def sign(self, texts: pa.Array) -> list[pa.Array]:
        shingle_bands = np.array(
            [self._stretches.of(text) for text in texts.to_pylist()]
        )
        bands = np.hstack(
            [self._embedding.fingerprints(texts).view(np.uint64), shingle_bands]
        )
        buckets = mix64(bands) + np.arange(bands.shape[1], dtype=np.uint64)
        return [
            pc.utf8_length(texts).cast(pa.int64()),
            matrix_to_list_array(buckets.view(np.int64)),
        ]

    def _edits(self, chars: str, share: Fraction) -> str:
        if self._max_edits is not None:
            return str(self._max_edits)
        return f"int(greatest({SHORT_TEXT_EDITS}, {chars} * {share.numerator}BD DIV {share.denominator}))"

    def most_lost(self, size: str, chars: str) -> str:
        # The other text may be longer by up to one character per edit.
        return f"3 * {self._edits(chars, self._share / (1 - self._share))}"

    def most_different(self, size: str, other_size: str, chars: str) -> str:
        return f"6 * {self._edits(chars, self._share)}"

    def _edits_between(self, item: str, other_item: str) -> str:
        return self._edits(
            f"greatest(length({item}.text), length({other_item}.text))", self._share
        )

    def confirms(self, item: str, other_item: str) -> str:
        overlap = f"size(array_intersect({item}.shingles, {other_item}.shingles))"
        return f"greatest({item}.size, {other_item}.size) - {overlap} <= 3 * {self._edits_between(item, other_item)}"

    def tallies(self, texts: pa.Array) -> np.ndarray:
        encoded = (
            np.frombuffer(text.encode("utf-32-le"), np.int32)
            for text in texts.to_pylist()
        )
        return np.array(
            [
                np.bincount(code_points % _HISTOGRAM_BINS, minlength=_HISTOGRAM_BINS)
                for code_points in encoded
            ]
        )

    def allows(
        self, chars: str, histogram: str, other_chars: str, other_histogram: str
    ) -> str:
        # An edit changes either two character counts by one, or one count and the length.
        max_edits = self._edits(f"greatest({chars}, {other_chars})", self._share)
        length_diff = f"abs({chars} - {other_chars})"
        l1_distance = f"aggregate(zip_with({histogram}, {other_histogram}, (x, y) -> abs(x - y)), 0L, (total, more) -> total + more)"
        return f"IF({length_diff} <= {max_edits}, {l1_distance} + {length_diff} <= 2L * {max_edits}, FALSE)"

    def verified(self, pairs: DataFrame) -> DataFrame:
        max_edits = self._edits_between("a_item", "b_item")
        return filter_by_edit_distance(
            project(
                pairs,
                "a",
                "b",
                text="a_item.text",
                other_text="b_item.text",
                edits=max_edits,
            )
        )


def find_edit_duplicates(
    docs: DataFrame,
    embedding: EditEmbedding,
    max_edits: int | None = None,
    max_edit_ratio: float = MAX_EDIT_RATIO,
) -> DataFrame:
    """Return each row's `doc_id`, `n_chars`, `component_id` (the smallest id in its cluster) and `kept` flag.

    Texts match if they share a band and their Levenshtein distance is at most `max_edit_ratio` times the longer
    text's length or `SHORT_TEXT_EDITS`, whichever is greater. `max_edits` overrides this with a fixed threshold.
    There are no false positives. The false negative rate is a few percent at exactly `max_edit_ratio`, much lower
    for closer pairs, and higher for short texts that exceed the ratio.
    Null and empty texts are duplicates of each other. Null ids sort last, and rows with duplicate ids are each
    clustered by their own text.
    """
    if not 0 < max_edit_ratio <= _EDIT_RATIO_CAP:
        raise ValueError(
            f"The share of edits must be above 0 and at most {_EDIT_RATIO_CAP}."
        )
    clusters = find_duplicate_clusters(
        docs, _EditDistanceSimilarity(embedding, max_edits, max_edit_ratio)
    )
    return project(
        clusters, "doc_id", n_chars="size", component_id="component_id", kept="kept"
    )
