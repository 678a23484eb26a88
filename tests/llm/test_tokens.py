import base64
import hashlib
import json
import random
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ringlift.llm import queries
from ringlift.llm.batches import split_words
from ringlift.llm.byte_bpe import SPLIT_PATTERN, BytePairModel, decode_ids, encode_texts
from ringlift.llm.tables import read_corpus
from ringlift.llm.token_counts import (
    VerifiedVocabulary,
    FastPathTokenizer,
    count_tokens,
)
from ringlift.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_tokenizer,
    with_edge_case_ids,
)
from tests.support.compare import assert_rows, get_physical_plan

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def reference_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, read_vocabulary(name).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def random_unicode_texts(count: int) -> list[str]:
    """Generate random strings from a wide range of Unicode characters."""
    rng = random.Random(0)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS[:16])) + "".join(
        map(chr, range(0x500))
    )
    return [
        "".join(rng.choices(alphabet + " " * 200, k=rng.randrange(40)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def word_tokenizers() -> tuple[FastPathTokenizer, Tokenizer]:
    return (
        FastPathTokenizer(VerifiedVocabulary.from_file(queries.WORD_VOCABULARY)),
        reference_tokenizer(),
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_bpe_matches_tiktoken_and_round_trips(spark, name):
    input_rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, LONG_TEXT, *random_unicode_texts(500)]
    )
    model = BytePairModel.from_file(name)
    encode = reference_encoding(name).encode_ordinary
    encoded_df = encode_texts(make_documents_df(spark, input_rows), model)
    assert sorted(map(repr, map(tuple, encoded_df.collect()))) == sorted(
        repr((doc_id, encode(text or ""))) for doc_id, text in input_rows
    )
    assert_rows(
        decode_ids(encoded_df, model),
        [(doc_id, (text or "").encode()) for doc_id, text in input_rows],
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_pretokenization_matches_tiktoken_for_every_code_point(spark):
    # The contraction is left unsplit only after a letter, a digit or whitespace.
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    input_rows = list(enumerate("'s".join(batch) for batch in batched(chars, 10_000)))
    model = BytePairModel.from_file(queries.BYTE_VOCABULARY)
    reference = reference_encoding(queries.BYTE_VOCABULARY)
    actual = (
        encode_texts(make_documents_df(spark, input_rows), model)
        .toArrow()
        .sort_by("doc_id")["ids"]
        .to_pylist()
    )
    assert [
        doc_id
        for (doc_id, text), ids in zip(input_rows, actual, strict=True)
        if ids != reference.encode_ordinary(text)
    ] == []


def test_bpe_handles_rank_gaps_and_tokens_unreachable_by_merges(spark):
    model = BytePairModel(SINGLE_BYTES | {b"aa": 300, b"xyz": 900})
    assert_rows(
        encode_texts(make_documents_df(spark, [(1, "xyz\naaa\nxyzz")]), model),
        [(1, [900, 10, 300, 97, 10, *b"xyzz"])],
    )
    ids_df = spark.createDataFrame(
        [(1, [900]), (2, None), (3, [299]), (4, [97, None])],
        "doc_id int, ids array<int>",
    )
    assert_rows(
        decode_ids(ids_df, model), [(1, b"xyz"), (2, b""), (3, None), (4, None)]
    )


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTES | {b"aa": 5}])
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        BytePairModel(ranks)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_reference(spark, name):
    input_rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, LONG_TEXT, *random_unicode_texts(2_000)]
    )
    reference = reference_tokenizer(name)
    texts = [(doc_id, text or "") for doc_id, text in input_rows]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(reference.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]
    assert_rows(
        count_tokens(
            make_documents_df(spark, input_rows), VerifiedVocabulary.from_file(name)
        ),
        expected,
    )


def assert_same_ids(
    tokenizer: FastPathTokenizer, reference: Tokenizer, texts: list[str]
) -> None:
    column = pa.array(texts, pa.string())
    actual = [
        memoryview(ids).cast("I").tolist()
        for ids in tokenizer.encode(column, split_words(column)).to_pylist()
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text(" 'sSaA1.é<|>"), min_size=1))
def test_token_ids_match_reference_for_arbitrary_text(word_tokenizers, texts):
    assert_same_ids(*word_tokenizers, texts)


def test_preprocessing_matches_reference_for_low_code_points(word_tokenizers):
    assert_same_ids(
        *word_tokenizers, [f"{c} a{c}B 1{c}. {c}{c}" for c in map(chr, range(0x600))]
    )


def test_fast_path_excludes_vocabulary_entries_that_encode_to_multiple_tokens():
    definition = json.loads(read_vocabulary(queries.WORD_VOCABULARY))
    definition["added_tokens"], definition["model"]["vocab"]["qzxqzx</w>"] = [], 60_000
    vocabulary = VerifiedVocabulary(json.dumps(definition))
    assert "qzxqzx" not in vocabulary.whole and "house" in vocabulary.whole
    assert_same_ids(
        FastPathTokenizer(vocabulary),
        Tokenizer.from_str(vocabulary.definition),
        ["qzxqzx house"],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert encode_texts(empty_df, BytePairModel(SINGLE_BYTES)).count() == 0
    assert (
        count_tokens(
            empty_df, VerifiedVocabulary.from_file(queries.WORD_VOCABULARY)
        ).count()
        == 0
    )


def test_corpus_token_reports_match_reference(spark, small_data):
    docs = (
        read_corpus(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    encode = reference_encoding(queries.BYTE_VOCABULARY).encode_ordinary
    reference = reference_tokenizer()

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected_round_trip = [
        (
            doc_id,
            len(encode(text)),
            sha256_hex(" ".join(map(str, encode(text)))),
            sha256_hex(text),
        )
        for doc_id, text in docs
    ]
    assert_rows(queries.byte_pair_round_trip(spark, small_data), expected_round_trip)
    expected_counts = [
        (
            doc_id,
            len(text.encode()),
            len(reference.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in docs
    ]
    assert_rows(
        queries.token_counts(spark, small_data),
        [(*row, row[2] > 2048) for row in expected_counts],
    )
