import math
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ringlift.llm import queries
from ringlift.llm.batches import extract_search_terms, split_words
from ringlift.llm.packing import Bm25Index, pack_by_retrieval, build_padded_sequences
from ringlift.llm.tables import read_corpus
from ringlift.llm.token_counts import VerifiedVocabulary
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_tokenizer,
    random_text,
    with_edge_case_ids,
)
from tests.support.compare import rows


@pytest.fixture(scope="module")
def vocabulary() -> VerifiedVocabulary:
    return VerifiedVocabulary.from_file(queries.WORD_VOCABULARY)


def packed_ids(texts: list[str | None]) -> list[bytes]:
    tokenizer = reference_tokenizer()
    ids_per_text = (
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    )
    return [
        struct.pack(f"<{len(token_ids)}I", *token_ids) for token_ids in ids_per_text
    ]


def assert_contiguous_and_get_lengths(chunks, group_col: str, offset_col: str):
    """Assert that each group's chunks are contiguous from offset 0 and return the total length per group."""
    sorted_chunks = chunks.sort_values([group_col, offset_col])
    assert (sorted_chunks.length > 0).all()
    assert (
        sorted_chunks.groupby(group_col).length.cumsum() - sorted_chunks.length
        == sorted_chunks[offset_col]
    ).all()
    return sorted_chunks.groupby(group_col).length.sum()


def test_every_corpus_token_is_packed_exactly_once(spark, small_data):
    docs = read_corpus(spark, small_data, "documents").toPandas()
    chunks = queries.packed_pieces(spark, small_data).toPandas()
    ids_by_doc = dict(zip(docs.doc_id, packed_ids(docs.text)))
    assert assert_contiguous_and_get_lengths(chunks, "doc_id", "start").to_dict() == {
        doc_id: len(id_bytes) // 4 for doc_id, id_bytes in ids_by_doc.items()
    }
    for chunk in chunks.itertuples():
        assert chunk.doc_tokens == len(ids_by_doc[chunk.doc_id]) // 4
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][4 * chunk.start : 4 * (chunk.start + chunk.length)]
        )
    lengths = assert_contiguous_and_get_lengths(chunks, "sequence_id", "offset")
    assert lengths.max() == 4096 and (lengths < 4096).sum() <= 1


def test_packs_edge_case_rows_across_shards_regardless_of_input_order(
    spark, vocabulary
):
    input_rows = with_edge_case_ids([LONG_TEXT, *EDGE_CASE_TEXTS])
    forward_df, reversed_df = (
        pack_by_retrieval(make_documents_df(spark, r), vocabulary, 2, 512, 100_000)
        for r in (input_rows, input_rows[::-1])
    )
    assert rows(forward_df) == rows(reversed_df)
    assert (
        assert_contiguous_and_get_lengths(
            forward_df.toPandas(), "sequence_id", "offset"
        ).max()
        == 512
    )

    sequences = build_padded_sequences(forward_df, pad_id=99_999, window=512).toPandas()
    actual = np.frombuffer(b"".join(sequences.ids), "<u4").reshape(len(sequences), 512)
    assert (
        (actual == 99_999) == (np.arange(512) >= sequences.length.values[:, None])
    ).all()
    expected = np.frombuffer(
        b"".join(packed_ids([text for _, text in input_rows])), "<u4"
    )
    assert (np.sort(actual[actual != 99_999]) == np.sort(expected)).all()


def test_sequences_group_documents_by_topic(spark, vocabulary):
    rng = random.Random(0)
    docs = make_documents_df(
        spark,
        [
            (doc_id, random_text(rng, 60, topic="bcdfgh"[doc_id % 6]))
            for doc_id in range(240)
        ],
    )
    chunks = pack_by_retrieval(docs, vocabulary, 2, window=1024).toPandas()
    assert ((chunks.doc_id % 6).groupby(chunks.sequence_id).nunique() == 1).mean() > 0.7


def test_heavily_duplicated_row_is_spread_across_shards(spark, vocabulary):
    duplicates_df = spark.range(6_000, numPartitions=6).selectExpr(
        "7 AS doc_id", "'the same row' AS text"
    )
    chunks = pack_by_retrieval(
        duplicates_df, vocabulary, 2, window=64, shard_bytes=5_000
    ).toPandas()
    assert (
        assert_contiguous_and_get_lengths(chunks, "sequence_id", "offset").sum()
        == 6_000 * 4
    )
    assert (chunks.sequence_id // 2**32).nunique() >= 4


def test_handles_empty_texts_and_empty_input(spark, vocabulary):
    chunks = pack_by_retrieval(
        make_documents_df(spark, [(2, ""), (1, None)]), vocabulary, 2
    ).select("doc_id", "offset", "ids")
    assert rows(chunks) == [(1, 0, b"\2\0\0\0"), (2, 1, b"\2\0\0\0")]
    assert pack_by_retrieval(make_documents_df(spark, []), vocabulary, 2).count() == 0


def test_neighbours_match_bm25_ranking_as_documents_are_removed():
    rng = random.Random(0)
    texts = [random_text(rng, rng.randrange(1, 200)) for _ in range(60)]
    term_freqs = [Counter(text.split()) for text in texts]
    avg_doc_length = np.mean([len(text.split()) for text in texts])
    doc_freqs = Counter(term for doc_terms in term_freqs for term in doc_terms)

    def bm25_score(query_id: int, doc_id: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs[doc_id].total() / avg_doc_length)
        idf = {
            term: math.log(1 + (60 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            for term in term_freqs[query_id]
        }
        return sum(
            weight
            * term_freqs[doc_id][term]
            * 2.2
            / (term_freqs[doc_id][term] + length_norm)
            for term, weight in idf.items()
        )

    index = Bm25Index(extract_search_terms(split_words(pa.array(texts))))
    for query_id in range(59):
        index.retire(np.array([query_id]))
        expected = sorted(
            (bm25_score(query_id, doc_id) for doc_id in range(query_id + 1, 60)),
            reverse=True,
        )
        assert [
            bm25_score(query_id, doc_id) for doc_id in index.neighbours(query_id)
        ] == pytest.approx(expected)


@pytest.mark.parametrize("opening", ["", "the the the the "])
def test_related_documents_are_routed_to_same_shard(spark, vocabulary, opening):
    rng = random.Random(0)
    base_texts = [opening + random_text(rng, 60) for _ in range(400)]
    docs = make_documents_df(
        spark,
        [
            (doc_id, f"{base_texts[doc_id % 400]} {random_text(rng, 3)}")
            for doc_id in range(800)
        ],
    )
    chunks = pack_by_retrieval(
        docs, vocabulary, 2, window=1024, shard_bytes=16_000
    ).toPandas()
    shards = (chunks.sequence_id // 2**32).groupby(chunks.doc_id).first()
    assert (
        len(shards) == 800
        and shards.nunique() >= 15
        and shards.value_counts().max() < 80
    )
    assert (shards.groupby(shards.index % 400).nunique() == 1).mean() > 0.85
