"""Compute XXH32 term hashes directly from text buffers, without allocating a string per term."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ringlift.llm.batches import to_list_array, extract_search_terms, split_words

# XXH32 mixes inputs shorter than this into a single accumulator: first the 4-byte lanes, then the remaining bytes.
_SHORT_BYTES = 16
_PRIME_1 = 0x9E3779B1
_PRIME_2 = 0x85EBCA77
_PRIME_3 = 0xC2B2AE3D
_PRIME_4 = 0x27D4EB2F
_PRIME_5 = 0x165667B1
# Small enough for a batch's hash states to fit in the CPU cache.
_TERM_BATCH_SIZE = 1 << 15


def _mix(
    states: np.ndarray,
    mask: np.ndarray,
    values: np.ndarray,
    rotation: int,
    multiplier: int,
) -> None:
    """Mix `values` into the hash states selected by `mask`, in place."""
    sums = states + values
    states += ((sums << rotation | sums >> 32 - rotation) * multiplier - states) * mask


def _hash_short_spans(lanes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the first `lengths` bytes of each four-lane row. Only valid for lengths below `_SHORT_BYTES`."""
    states = lengths + _PRIME_5
    tail_lanes = lanes.take(np.arange(0, lanes.size, 4) + (lengths >> 2 & 3))
    for lane in range(3):
        _mix(states, lengths >> 2 > lane, lanes[:, lane] * _PRIME_3, 17, _PRIME_4)
    for byte in range(3):
        _mix(
            states,
            lengths & 3 > byte,
            (tail_lanes >> 8 * byte & 0xFF) * _PRIME_5,
            11,
            _PRIME_1,
        )
    states = (states ^ states >> 15) * _PRIME_2
    states = (states ^ states >> 13) * _PRIME_3
    return states ^ states >> 16


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of `data`, which must have `_SHORT_BYTES` bytes of padding after the last span."""
    lengths = (ends - starts).astype(np.uint32)
    hashes = np.empty(len(starts), np.uint32)
    windows = np.ndarray(len(data) - _SHORT_BYTES, f"V{_SHORT_BYTES}", data, strides=1)
    for batch_start in range(0, len(starts), _TERM_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _TERM_BATCH_SIZE)
        hashes[batch] = _hash_short_spans(
            windows[starts[batch]].view("<u4").reshape(-1, 4), lengths[batch]
        )
    long_indices = np.flatnonzero(lengths >= _SHORT_BYTES)
    long_spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = [
        xxhash.xxh32_intdigest(data[start:end]) for start, end in long_spans
    ]
    return hashes


def _normalise_separators(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII term separators with spaces."""
    lowercased = pc.utf8_lower(texts)
    normalised = pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]+", " ")
    changed = pc.if_else(
        pc.equal(pc.binary_length(normalised), pc.binary_length(lowercased)),
        "",
        lowercased,
    )
    # Arrow recognises more letters than its regex engine does. Whether such a letter belongs to a term depends on
    # the rest of its word.
    has_unclassified = pc.match_substring_regex(changed, r"[^\pL\pM\pN\pP\pS\pZ\pC]")
    if not has_unclassified.true_count:
        return normalised
    terms = extract_search_terms(split_words(texts.filter(has_unclassified)))
    joined_terms = pc.binary_join(
        to_list_array(terms.distinct.take(terms.codes), terms.counts), " "
    )
    return pc.replace_with_mask(normalised, has_unclassified, joined_terms)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes in text order and the term count per text. Terms follow `extract_search_terms`."""
    normalised = _normalise_separators(texts.cast(pa.string()).fill_null(""))
    _, offsets, buffer = pc.binary_join_element_wise("", normalised, " ").buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = b"".join([buffer[: offsets[-1]], bytes(_SHORT_BYTES)])
    byte_values = np.frombuffer(data, np.uint8)
    in_term = (
        (byte_values - ord("a") < 26)
        | (byte_values - ord("0") < 10)
        | (byte_values > 0x7F)
    )
    bounds = np.flatnonzero(in_term[1:] != in_term[:-1]) + 1
    return (
        _hash_spans(data, bounds[::2], bounds[1::2]),
        np.diff(bounds.searchsorted(offsets, side="right")) // 2,
    )
