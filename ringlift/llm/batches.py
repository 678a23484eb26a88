"""Utilities for processing Arrow batches of text on executors with bounded memory."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `size` bytes or list elements in `column`."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if hasattr(batch[column].type, "value_type")
            else pc.binary_length
        )
        lengths = length_func(batch[column]).fill_null(0).to_numpy()
        _, starts, counts = np.unique(
            (lengths.cumsum() - lengths) // size, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, counts)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to `column` and replace it with the returned arrays, whose schema is given by `result_ddl`."""
    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(result_ddl)])
    names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, size):
            yield pa.record_batch(
                [*batch.drop_columns(column).columns, *func(batch[column])], names=names
            )

    return df.mapInArrow(map_batches, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group flat `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from the bytes between consecutive `offsets` of a buffer."""
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.array(offsets, pa.int32()).buffers()[1], data],
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Words(NamedTuple):
    """Dictionary-encoded words in text order: `codes` index into `distinct`, and `counts` holds words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, given per distinct word, over the words of each text."""
        return np.diff(
            lengths_to_offsets(values[self.codes])[lengths_to_offsets(self.counts)]
        )

    def replace(self, parts: "Words") -> "Words":
        """Replace each word with zero or more words. `parts` holds one replacement text per distinct word."""
        counts = parts.counts.take(self.codes)
        indices = ranges(lengths_to_offsets(parts.counts).take(self.codes), counts)
        return Words(
            parts.distinct,
            parts.codes.take(indices),
            np.diff(lengths_to_offsets(counts)[lengths_to_offsets(self.counts)]),
        )

    def join(self, strings: pa.BinaryArray) -> pa.BinaryArray:
        """Concatenate byte `strings`, given per distinct word, over the words of each text."""
        _, offsets, data = strings.take(self.codes).buffers()
        return to_binary_array(
            data, np.frombuffer(offsets, np.int32)[lengths_to_offsets(self.counts)]
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.fill_null(""))
    )
    counts = pc.list_value_length(word_lists).to_numpy()
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    if not non_empty.all():
        counts = counts * non_empty[lengths_to_offsets(counts)[:-1]]
        words = words.filter(non_empty)
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def split_words_by_pattern(words: pa.Array, pattern: str, replacement: str) -> Words:
    """Replace `pattern` with `replacement`, then split on whitespace. Purely alphabetic words are left unchanged."""
    non_alpha = pc.invert(pc.utf8_is_alpha(words))
    replaced = pc.replace_substring_regex(words.filter(non_alpha), pattern, replacement)
    return split_words(pc.replace_with_mask(words, non_alpha, replaced))


def extract_search_terms(words: Words) -> Words:
    """Extract lowercase alphanumeric terms from the words."""
    trimmed = pc.utf8_lower(pc.ascii_trim(words.distinct, string.punctuation))
    return words.replace(split_words_by_pattern(trimmed, r"[^\pL\pM\pN]+", " "))
