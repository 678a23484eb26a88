import math
import random

import pytest

from ringlift.llm import queries, queries_sql, vector_search
from ringlift.llm.vector_search import quantise, top_inner_products
from ringlift.operators.frames import create_small_df
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support.compare import assert_rows, rows


def search(spark, input_rows, k):
    vectors = quantise(
        with_conflicting_columns(
            create_small_df(spark, input_rows, "vec_id bigint, embedding array<double>")
        )
    )
    return top_inner_products(vectors.filter("vec_id % 10 = 0"), vectors, k)


def brute_force_top_k(input_rows, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in input_rows
    ]
    results = []
    for query_id, query in (row for row in vectors if row[0] % 10 == 0):
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, candidate)), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def test_tiled_search_with_ties_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_QUERIES", 12)
    monkeypatch.setattr(vector_search, "TILE_CANDIDATES", 70)
    monkeypatch.setattr(vector_search, "BIN_BITS", 7)
    rng = random.Random(0)
    input_rows = [
        (
            n - 50,
            [rng.uniform(-1, 1) for _ in range(4)] if n % 3 else [0.9, -0.9, 0.9, 0.9],
        )
        for n in range(300)
    ]
    input_rows += [
        (400, [0.0] * 4),
        (410, []),
        (420, [1.0]),
        (431, [0.5] * 9),
        input_rows[10],
        input_rows[11],
    ]
    invalid_rows = [
        (500, None),
        (510, [1.0, None]),
        (520, [math.nan]),
        (530, [-math.inf]),
        (None, [9.0]),
    ]
    assert_rows(
        search(spark, input_rows + invalid_rows, 5), brute_force_top_k(input_rows, 5)
    )


def test_handles_fewer_than_k_candidates_and_scores_exceeding_double_precision(spark):
    input_rows = [
        (0, [1e6 + 1 / 256, 1 / 256]),
        (1, [1e6 + 1 / 256, 0.0]),
        (2, [1e6 + 1 / 256, 1 / 256]),
        (3, [-1e6, 0.0]),
    ]
    assert_rows(search(spark, input_rows, 5), brute_force_top_k(input_rows, 5))


@pytest.mark.parametrize(
    "given",
    [[], [(0, [1.0])], [(0, [0.0]), (1, [0.0])]],
    ids=["none", "alone", "zeros"],
)
def test_handles_empty_single_row_and_all_zero_inputs(spark, given):
    assert_rows(search(spark, given, 5), brute_force_top_k(given, 5))


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(OverflowError):
        search(spark, [(0, [1e30]), (1, [1e30])], 5)


def test_vector_search_matches_reference_sql(spark, medium_data):
    actual = queries.top_scoring_vectors(spark, medium_data).toArrow()
    expected = run_sql(queries_sql.TOP_INNER_PRODUCTS, medium_data, "embeddings")
    assert actual.schema.types == expected.schema.types and rows(actual) == rows(
        expected
    )
