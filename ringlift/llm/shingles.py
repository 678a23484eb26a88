"""Represent texts as sets of hashed word shingles."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ringlift.llm.batches import lengths_to_offsets, mix64, split_words

SKETCH_WORDS = 8
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `width` words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width` words yields
    one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.codes
    ]
    shingle_sets = []
    for word_hashes in np.split(hashes, lengths_to_offsets(words.counts)[1:-1]):
        num_shingles = max(len(word_hashes) - width + 1, 1)
        shingles = word_hashes[:num_shingles]
        for offset in range(1, min(width, len(word_hashes))):
            shingles = (
                shingles * _ODD_MULTIPLIER + word_hashes[offset : offset + num_shingles]
            )
        shingles = np.sort(mix64(shingles))
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def compute_parity_sketches(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a bitmap per set in which a bit is 1 if an odd number of the set's hashes map to it.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference
    (Sandes et al., "Bitmap Filter", 2020).
    """
    bits = 64 * SKETCH_WORDS
    packed = [
        np.packbits(np.bincount((hashes % bits).astype(int), minlength=bits) & 1)
        for hashes in shingle_sets
    ]
    return np.array(packed).view(np.int64)
