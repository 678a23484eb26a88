"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from ringlift.llm.batches import lengths_to_offsets, ranges

BLOCK_SIZE = 128
# Round scores to this many decimals so that floating-point summation order doesn't affect tie-breaking.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index of positive-weight postings that stores each term's maximum weight per block of vectors.

    The maxima give an upper bound on the score of every vector in a block. A search visits blocks in descending
    order of their bounds and stops once no remaining block can reach the current k-th best score.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ):
        # Cluster vectors by their highest-weighted term to tighten the bounds.
        by_weight = np.argsort(-weights, kind="stable")
        unique_ids, top_postings = np.unique(vector_ids[by_weight], return_index=True)
        order = np.argsort(terms[by_weight][top_postings], kind="stable")
        self._vectors = unique_ids[order]
        self._blocks = len(unique_ids) // BLOCK_SIZE + 1
        slots = np.argsort(order)[unique_ids.searchsorted(vector_ids)]

        term_blocks = terms.astype(np.int64) * self._blocks + slots // BLOCK_SIZE
        by_term_block = np.argsort(term_blocks, kind="stable")
        self._slots = slots[by_term_block].astype(np.int32)
        self._weights = weights[by_term_block]
        self._starts = lengths_to_offsets(
            np.bincount(term_blocks, minlength=term_count * self._blocks)
        ).astype(np.int32)
        self._maxima = np.zeros((term_count, self._blocks))
        np.maximum.at(self._maxima.reshape(-1), term_blocks, weights)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors by positive inner product, breaking ties by lowest id."""
        upper_bounds = weights @ self._maxima[terms]
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2
        while len(pending_blocks):
            term_blocks = terms[:, None] * self._blocks + pending_blocks[:batch_size]
            lengths = self._starts[term_blocks + 1] - self._starts[term_blocks]
            postings = ranges(self._starts[term_blocks].ravel(), lengths.ravel())
            slot_scores = np.bincount(
                self._slots[postings],
                self._weights[postings] * weights.repeat(lengths.sum(axis=1)),
            )
            slots = np.flatnonzero(slot_scores > 0)
            ids = np.append(ids, self._vectors[slots])
            scores = np.append(scores, slot_scores[slots].round(_DECIMALS))
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            if len(ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return ids, scores
