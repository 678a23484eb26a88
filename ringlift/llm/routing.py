"""Routing keys: binary sort keys that place related documents next to each other.

A key starts with the document's most frequent term, which indicates its language or topic. Next come terms sampled
in proportion to their corpus-wide BM25 weights. Sampling is consistent across documents (Moulton and Jiang, 2018),
so the probability that two documents get the same term approximates their weighted overlap. The row hash comes last.
Range partitioning therefore splits a skewed term by the next one, and splits randomly only when all terms are equal.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringlift.llm.batches import to_binary_array, mix64, slice_batches
from ringlift.llm.term_hashes import hash_terms

_SAMPLED_TERMS = 3
ROUTING_KEY_DTYPE = np.dtype(f"S{4 * (1 + _SAMPLED_TERMS) + 8}")

# Terms are hashed into slots to keep the table size independent of the vocabulary.
_SLOT_BITS = 21
_SLOTS = 1 << _SLOT_BITS
_BLOCK_SLOTS = 4_096


def _build_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, slot and term frequency of each posting, sorted by document and then by slot."""
    hashes, doc_lengths = hash_terms(texts)
    doc_prefixes = np.repeat(np.arange(len(doc_lengths)) << _SLOT_BITS, doc_lengths)
    posting_keys, term_freqs = np.unique(
        doc_prefixes | hashes & (_SLOTS - 1), return_counts=True
    )
    return posting_keys >> _SLOT_BITS, posting_keys & (_SLOTS - 1), term_freqs


def _encode_doc_frequencies(doc_freqs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero slots and their packed entries: frequency in the high bits, offset in the block below."""
    slots = np.flatnonzero(doc_freqs)
    return slots, doc_freqs[slots] * _BLOCK_SLOTS + slots % _BLOCK_SLOTS


def _sum_block_frequencies(entries: bytes) -> np.ndarray:
    """Decode a block's packed entries and sum the document frequencies per slot."""
    counts, offsets = np.divmod(np.frombuffer(entries, np.int64), _BLOCK_SLOTS)
    return np.bincount(offsets, counts, _BLOCK_SLOTS).astype(np.int64)


def compute_idf(texts: DataFrame, row_count: int) -> np.ndarray:
    """Return each slot's corpus-wide inverse document frequency, or 0 if it occurs in fewer than two rows."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_SLOTS, np.int64)
        for batch in slice_batches(batches, "text"):
            np.add.at(doc_freqs, _build_postings(batch["text"])[1], 1)
        slots, entries = _encode_doc_frequencies(doc_freqs)
        offsets = (
            slots.searchsorted(np.arange(0, _SLOTS + 1, _BLOCK_SLOTS))
            * entries.itemsize
        )
        yield pa.record_batch(
            {
                "block": np.arange(len(offsets) - 1),
                "entries": to_binary_array(pa.py_buffer(entries), offsets),
            }
        )

    def merge_counts(partials: pa.Table) -> pa.Table:
        _, entries = _encode_doc_frequencies(
            sum(
                _sum_block_frequencies(partial.as_py())
                for partial in partials["entries"]
            )
        )
        return pa.table(
            {"block": partials["block"][:1], "entries": [entries.tobytes()]}
        )

    schema = "block bigint, entries binary"
    totals = (
        texts.select("text")
        .mapInArrow(count_doc_frequencies, schema)
        .groupBy("block")
        .applyInArrow(merge_counts, schema)
    )
    doc_freqs = np.concatenate(
        [_sum_block_frequencies(row.entries) for row in sorted(totals.collect())]
    )
    return (
        np.log1p((row_count - doc_freqs + 0.5) / (doc_freqs + 0.5)) * (doc_freqs > 1)
    ).astype(np.float32)


def compute_routing_keys(
    texts: pa.Array, row_hashes: pa.Array, idf: np.ndarray
) -> np.ndarray:
    """Return each row's routing key. The term fields are zero if the text shares no term with any other."""
    doc_indices, slots, term_freqs = _build_postings(texts)
    weights = idf.take(slots) * term_freqs / (term_freqs + 1.2)
    doc_indices, slots, term_freqs, weights = (
        values[weights > 0] for values in (doc_indices, slots, term_freqs, weights)
    )
    starts = np.flatnonzero(np.diff(doc_indices, prepend=-1))
    terms = np.zeros((len(texts), 1 + _SAMPLED_TERMS), ">u4")
    for level in range(1 + _SAMPLED_TERMS):
        if level:
            uniform = (
                mix64((level << _SLOT_BITS | slots).view(np.uint64)) >> 32
            ) * 2.0**-32 + 2.0**-33
            # Positive floats keep their sort order when reinterpreted as integers.
            scores = (
                (weights / -np.log(uniform))
                .astype(np.float32)
                .view(np.int32)
                .astype(np.int64)
            )
        else:
            scores = term_freqs
        terms[doc_indices[starts], level] = np.maximum.reduceat(
            scores << _SLOT_BITS | slots, starts
        ) & (_SLOTS - 1)
    hashes = row_hashes.to_numpy().astype(">i8")[:, None]
    return (
        np.hstack([terms.view(np.uint8), hashes.view(np.uint8)])
        .view(ROUTING_KEY_DTYPE)
        .ravel()
    )
