"""Vectorised byte-level BPE merges over batches of short pre-tokens."""

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringlift.llm.batches import to_binary_array, lengths_to_offsets
from ringlift.llm.vocabularies import TOKEN_DTYPE

# The byte-level alphabet maps printable bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = [
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]

_ODD_MULTIPLIER = 0x61C8864680B583EB
_COLLISION_SLOT = -1


class MergeTable:
    """Lookup table of the ranked BPE merges in the `model` section of a tokenizer file."""

    def __init__(self, model: Mapping):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._symbols = np.array(
            [vocab[char + ending] for ending in ("", suffix) for char in BYTE_ALPHABET],
            np.int32,
        )
        self._unions = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )
        # One extra rank at the end is the sentinel for pairs with no merge rule.
        self._pairs = np.array(
            [
                *(vocab[left] << 32 | vocab[right] for left, right in pairs),
                np.iinfo(np.int64).max,
            ]
        )
        self._no_pair = len(pairs)
        self._slot_bits = len(pairs).bit_length() + 3

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return pairs * _ODD_MULTIPLIER >> 64 - self._slot_bits

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """A slot-to-rank hash table, plus all ranks sorted by pair as a fallback for the few collisions."""
        slots, ranks, counts = np.unique(
            self._slots(self._pairs), return_index=True, return_counts=True
        )
        hash_table = np.full(1 << self._slot_bits, self._no_pair, np.int32)
        hash_table[slots] = np.where(counts == 1, ranks, _COLLISION_SLOT)
        return hash_table, self._pairs.argsort()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        (hash_table, ranks_by_pair), pairs = (
            self._tables,
            left.astype(np.int64) << 32 | right,
        )
        ranks = hash_table.take(self._slots(pairs))
        collisions = np.flatnonzero(ranks == _COLLISION_SLOT)
        ranks[collisions] = ranks_by_pair[
            self._pairs.searchsorted(pairs[collisions], sorter=ranks_by_pair)
        ]
        return np.where(self._pairs.take(ranks) == pairs, ranks, self._no_pair)

    def apply(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token, packed as `TOKEN_DTYPE` bytes.

        Pre-tokens with the same symbol count form the rows of a matrix. Each row merges its highest-priority pair
        (the leftmost on ties) and moves to the next narrower matrix, until no mergeable pair remains.
        """
        lengths = pc.binary_length(pre_tokens).to_numpy()
        results = []
        rows = np.zeros(0, int)
        symbols = np.zeros(0, np.int32)
        ranks = np.zeros(0, np.int32)
        for width in range(lengths.max(initial=1), 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            byte_codes = np.frombuffer(
                pre_tokens.take(new_rows).buffers()[2], np.uint8, width * len(new_rows)
            ).astype(int)
            byte_codes[width - 1 :: width] += len(BYTE_ALPHABET)
            new_symbols = self._symbols.take(byte_codes)
            rows = np.append(rows, new_rows)
            symbols = np.append(symbols, new_symbols)
            ranks = np.append(ranks, self._ranks(new_symbols, np.roll(new_symbols, -1)))
            ranks[width - 1 :: width] = self._no_pair

            best_idx = ranks.reshape(-1, width).argmin(axis=1) + width * np.arange(
                len(rows)
            )
            done = ranks.take(best_idx) == self._no_pair
            drop_mask = done.repeat(width)
            merge_idx = best_idx[~done]
            results.append((rows[done], symbols[drop_mask], np.full(done.sum(), width)))

            symbols[merge_idx], drop_mask[merge_idx + 1] = (
                self._unions.take(ranks.take(merge_idx)),
                True,
            )
            merged_ids = symbols.take(merge_idx)
            ranks[merge_idx - 1] = self._ranks(symbols.take(merge_idx - 1), merged_ids)
            ranks[merge_idx] = self._ranks(
                merged_ids, symbols.take(merge_idx + 2, mode="clip")
            )
            keep_idx = np.flatnonzero(~drop_mask)
            rows = rows[~done]
            symbols = symbols.take(keep_idx)
            ranks = ranks.take(keep_idx)
        order, ids, counts = map(np.concatenate, zip(*results))
        packed = to_binary_array(
            pa.py_buffer(ids.astype(TOKEN_DTYPE)),
            lengths_to_offsets(counts) * TOKEN_DTYPE.itemsize,
        )
        return packed.take(pc.inverse_permutation(order))
