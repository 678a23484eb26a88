"""Exact top-k search by integer inner product, using histograms to find each query's k-th score.

Query blocks are paired with candidate shards in bounded-size tiles, so the score matrix is never shuffled. Each pass
builds a histogram of the scores in each query's current range. The merged histogram identifies the bin containing the
k-th score, which becomes the next pass's range. Once the range is a single value, a final pass filters on it.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ringlift.llm.tables import ScratchDir, store
from ringlift.operators.frames import aggregate, with_columns, project
from ringlift.operators.ordering import top_k_per_group

BIN_BITS = 10
TILE_QUERIES = 4_096
TILE_CANDIDATES = 8_192

_QUERY_BATCH_SIZE = 64
# Sentinel score that falls below every search range.
_NO_SCORE = -(1 << 62)

# Reduces a query batch, its score matrix and the candidate ids to integer columns.
Reducer = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], list[np.ndarray]]


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector`, mapping each `embedding` component x to floor(scale * x).

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    is_valid = "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x)))"
    return project(
        project(embeddings, "vec_id", "embedding").filter(is_valid),
        vec_id="bigint(vec_id)",
        vector=vector_expr,
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int, kind: type) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to `width`."""
    matrix = np.zeros((len(vectors), width), kind)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _score_tile(queries: pa.Table, candidates: pa.Table, kind: type) -> Iterator[tuple]:
    """Yield (query batch, scores, candidate ids) for a tile, with candidates sorted by id."""
    if not (len(queries) and len(candidates)):
        return
    candidates = candidates.sort_by("vec_id")
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    ids = candidates["vec_id"].to_numpy()
    candidate_matrix = _to_padded_matrix(candidates["vector"], width, kind)
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        scores = (
            _to_padded_matrix(batch["vector"], width, kind) @ candidate_matrix.T
        ).astype(np.int64)
        scores[batch["vec_id"].to_numpy()[:, None] == ids] = _NO_SCORE
        yield batch, scores, ids


def _top_score_histograms(
    shift: int, bins: int, queries: pa.RecordBatch, scores: np.ndarray, _: np.ndarray
) -> list[np.ndarray]:
    """Return each query's highest histogram bins, stopping once they cover `needed` scores within this tile."""
    # Out-of-range scores go to underflow and overflow bins, which are then dropped.
    bin_indices = ((scores - queries["low"].to_numpy()[:, None]) >> shift).clip(
        -1, bins
    )
    bin_indices += 1 + (bins + 2) * np.arange(len(queries))[:, None]
    counts = np.bincount(
        bin_indices.ravel(), minlength=(bins + 2) * len(queries)
    ).reshape(len(queries), -1)[:, 1:-1]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, top_bins = np.nonzero(
        (counts > 0) & (counts_above < queries["needed"].to_numpy()[:, None])
    )
    return [queries["row"].to_numpy()[rows], top_bins, counts[rows, top_bins]]


def _select_top_k(
    queries: pa.RecordBatch, scores: np.ndarray, ids: np.ndarray
) -> list[np.ndarray]:
    """Select candidates above each query's k-th score, plus up to `needed` ties, smallest ids first."""
    kth_score = queries["low"].to_numpy()[:, None]
    needed = queries["needed"].to_numpy()[:, None]
    is_tied = scores == kth_score
    rows, columns = np.nonzero(
        (scores > kth_score)
        | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= needed)
    )
    return [
        queries["row"].to_numpy()[rows],
        queries["vec_id"].to_numpy()[rows],
        ids[columns],
        scores[rows, columns],
    ]


def _assign_row_ids(
    vectors: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, int, float]:
    """Return the vectors with a unique `row` id, along with the row count and the maximum L2 norm."""
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    indexed_df = scratch.store(
        project(
            vectors,
            "vec_id",
            "vector",
            length=norm_expr,
            row="monotonically_increasing_id()",
        )
    )
    return (
        indexed_df.drop("length"),
        *indexed_df.selectExpr("count(*)", "coalesce(max(length), 0)").first(),
    )


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs use the output schema of `quantise`. Ties go to the smaller id, and candidates with the query's id are
    excluded. Neither queries nor candidates are deduplicated. Shorter vectors are zero-padded.
    Raises `OverflowError` if the vector norms are so large that a score might not fit in 61 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    with ScratchDir(queries.sparkSession) as scratch:
        queries, query_count, max_query_norm = _assign_row_ids(queries, scratch)
        candidates, candidate_count, max_candidate_norm = _assign_row_ids(
            candidates, scratch
        )
        score_bound = math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9))
        if score_bound >= 1 << 60:
            raise OverflowError(
                "The inner products of these vectors may not fit into 61 bits."
            )
        # Doubles are faster, and exact as long as every partial sum fits in the mantissa.
        dtype = np.float64 if score_bound < 1 << 53 else np.int64
        num_blocks = query_count // TILE_QUERIES + 1
        num_shards = candidate_count // TILE_CANDIDATES + 1
        tiled_candidates = with_columns(
            candidates,
            block=f"explode(sequence(0L, {num_blocks - 1}))",
            shard=f"pmod(xxhash64(row), {num_shards})",
        )

        def map_tiles(
            state_df: DataFrame, reducer: Reducer, *output_columns: str
        ) -> DataFrame:
            def reduce_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
                schema = pa.schema(dict.fromkeys(output_columns, pa.int64()))
                batches = [
                    pa.record_batch(reducer(*scored), schema)
                    for scored in _score_tile(block, shard, dtype)
                ]
                return pa.Table.from_batches(batches, schema)

            tiled_queries = with_columns(
                state_df,
                block=f"pmod(xxhash64(row), {num_blocks})",
                shard=f"explode(sequence(0L, {num_shards - 1}))",
            )
            tiles = tiled_queries.groupBy("block", "shard").cogroup(
                tiled_candidates.drop("row").groupBy("block", "shard")
            )
            return tiles.applyInArrow(
                reduce_tile, ", ".join(f"{name} bigint" for name in output_columns)
            )

        # Invariant: the k-th score is in [low, low + 2^bits), and `needed` of the top k fall in that range.
        state_df, bits = (
            with_columns(queries, low=f"{-score_bound}L", needed=f"{k}L"),
            (2 * score_bound).bit_length(),
        )
        while bits:
            shift = max(bits - BIN_BITS, 0)
            tile_counts = map_tiles(
                state_df,
                partial(_top_score_histograms, shift, 1 << bits - shift),
                "row",
                "bin",
                "scores",
            )
            histograms = aggregate(tile_counts, ["row", "bin"], scores="sum(scores)")
            cumulative_df = with_columns(
                histograms,
                above="sum(scores) OVER (PARTITION BY row ORDER BY bin DESC) - scores",
            )
            top_bins_df = cumulative_df.join(
                state_df.select("row", "needed"), "row"
            ).filter("above < needed")
            kth_bin_df = state_df.join(
                aggregate(top_bins_df, ["row"], bin="min(bin)", above="max(above)"),
                "row",
            )
            narrowed_df = with_columns(
                kth_bin_df,
                low=f"low + shiftleft(bin, {shift})",
                needed="needed - above",
            )
            state_df, bits = scratch.store(narrowed_df.drop("bin", "above")), shift

        matches_df = map_tiles(
            state_df, _select_top_k, "row", "query_id", "vec_id", "score"
        )
        top_k_df = top_k_per_group(matches_df, ["row"], ["-score", "vec_id"], k)
        return store(
            project(
                top_k_df, "query_id", rank="position", vec_id="vec_id", score="score"
            )
        )
