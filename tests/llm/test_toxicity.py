"""Tests for toxicity scoring and filtering. All insults and labels are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from ringlift.llm import block_max, queries
from ringlift.llm.block_max import BlockMaxIndex
from ringlift.llm.tables import read_corpus
from ringlift.llm.toxicity import STEM_LENGTHS, drop_toxic, fit_toxicity, score_toxicity
from ringlift.operators.frames import with_columns, create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labelled_texts,
    with_edge_case_ids,
)
from tests.support.brute_force import auc, to_pandas_by_id
from tests.support.compare import assert_rows, rows

TEXTS, TOXIC = make_labelled_texts(random.Random(0), 400)


def make_labels_df(spark, input_rows):
    return create_small_df(spark, input_rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_labels_df(
        spark, [*enumerate(TOXIC), (0, 0), (1, None), (None, 1), (9_999, 1)]
    )
    return fit_toxicity(
        make_documents_df(spark, [*enumerate(TEXTS), (2, TEXTS[2]), (3, None)]),
        labels_df,
    )


def dense_vector(text: str, vocabulary) -> np.ndarray:
    term_freqs = Counter([None])
    for word in text.split():
        forms = [
            word,
            *(f"{word[:length]}*" for length in STEM_LENGTHS if len(word) > length),
        ]
        term_freqs.update(
            [form for form in forms if form in vocabulary.telling] or [None]
        )
    weights = [
        1 + np.log(term_freqs[term]) if term_freqs[term] else 0
        for term in (*vocabulary.telling, None)
    ]
    return weights * vocabulary.rarity / np.linalg.norm(weights * vocabulary.rarity)


def test_block_max_index_matches_full_scan_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (5_000, 60)) * (rng.random((5_000, 60)) < 0.04)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(*matrix.nonzero(), matrix[matrix > 0], 60)
    original_ranges = block_max.ranges
    read_counts = []
    monkeypatch.setattr(
        block_max,
        "ranges",
        lambda starts, sizes: read_counts.append(sizes.sum())
        or original_ranges(starts, sizes),
    )
    for query in matrix[:200]:
        scores = (matrix @ query).round(12)
        expected_ids = np.argsort(-scores, kind="stable")[
            : min(5, np.count_nonzero(scores))
        ]
        actual_ids, actual_scores = index.search(
            query.nonzero()[0], query[query > 0], 5
        )
        assert list(actual_ids) == list(expected_ids)
        assert_allclose(actual_scores, scores[expected_ids])
    assert (
        sum(read_counts) < 0.8 * ((matrix[:200] > 0) @ (matrix > 0).sum(axis=0)).sum()
    )


def test_score_returns_nearest_examples_by_cosine_similarity(model):
    texts, _ = make_labelled_texts(random.Random(1), 40)
    example_vectors = np.array([dense_vector(text, model.vocabulary) for text in TEXTS])
    doc_freqs = (example_vectors > 0).sum(axis=0)
    assert_allclose(
        model.vocabulary.rarity, 1 + np.log((len(TEXTS) + 1) / (doc_freqs + 1))
    )
    for text, neighbours in zip(texts, model.score(pa.array(texts))[2].to_pylist()):
        similarities = example_vectors @ dense_vector(text, model.vocabulary)
        actual = [
            neighbour["similarity"]
            for neighbour in neighbours
            for _ in range(neighbour["examples"])
        ]
        assert_allclose(actual[: model.k], np.sort(similarities)[::-1][: model.k])
        assert all(
            similarities[n["doc_id"]] == pytest.approx(n["similarity"])
            for n in neighbours
        )


def test_classifies_unseen_texts_and_treats_edge_cases_as_non_toxic(spark, model):
    texts, labels = make_labelled_texts(random.Random(2), 100)
    input_rows = with_edge_case_ids(
        [
            *texts,
            LONG_TEXT + " Grubnik, SNOLLOP! vexwort" * 400,
            LONG_TEXT,
            *EDGE_CASE_TEXTS,
        ]
    )
    expected_labels = [*labels, 1, *[0] * len(input_rows)]
    docs = make_documents_df(spark, input_rows)
    scores_df = score_toxicity(docs, model)
    assert scores_df.where("NOT score BETWEEN 0 AND 1").count() == 0
    assert_rows(
        scores_df.selectExpr("doc_id", "int(score >= 0.5)"),
        [(doc_id, label) for (doc_id, _), label in zip(input_rows, expected_labels)],
    )
    assert "snollop" in scores_df.where("doc_id = 100").first().terms
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [row for row, label in zip(input_rows, expected_labels) if not label],
    )


def test_training_sample_is_capped_at_max_examples(spark):
    model = fit_toxicity(
        make_documents_df(spark, enumerate(TEXTS)),
        make_labels_df(spark, enumerate(TOXIC)),
        max_examples=120,
    )
    assert model.examples.sum() == 120


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.0), ([0, 0, 0], 0.0), ([1, 1, 1], 0.8)]
)
def test_handles_single_class_or_empty_labels(spark, marks, score):
    docs = make_documents_df(spark, enumerate(TEXTS[:3]))
    result_pdf = score_toxicity(
        docs, fit_toxicity(docs, make_labels_df(spark, enumerate(marks)))
    ).toPandas()
    assert_allclose(result_pdf.score, score, atol=1e-6)


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels_df = read_corpus(spark, medium_data, "labels")
    scores_df = queries.toxicity_scores(spark, medium_data)
    result_pdf = to_pandas_by_id(scores_df, "doc_id").join(
        to_pandas_by_id(labels_df, "doc_id")
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result_pdf.index
    ]
    test_pdf = result_pdf[result_pdf.held_out].dropna()
    assert (
        auc(test_pdf.toxic, test_pdf.score) > 0.8
        and (test_pdf.predicted == test_pdf.toxic).mean() > 0.95
    )

    read_corpus(spark, medium_data, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_df = with_columns(
        labels_df, toxic="IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert rows(queries.toxicity_scores(spark, str(tmp_path))) == rows(scores_df)
