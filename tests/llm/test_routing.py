"""Tests for term hashing and routing keys. All texts are synthetic, including the garbled ones."""

import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ringlift.llm.batches import extract_search_terms, split_words
from ringlift.llm.routing import compute_routing_keys
from ringlift.llm.term_hashes import hash_terms
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, random_text


def assert_hashes_match_reference(texts: pa.Array) -> None:
    terms, (hashes, counts) = extract_search_terms(split_words(texts)), hash_terms(
        texts
    )
    expected = np.array(
        [xxhash.xxh32_intdigest(term.encode()) for term in terms.distinct.to_pylist()],
        np.uint32,
    )
    assert np.array_equal(counts, terms.counts)
    assert np.array_equal(hashes, expected[terms.codes])


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_hashes_match_xxhash_for_any_term_length(kind):
    prefixes = ["Abcdefghij0123456789klmnopqrstuvwxyZ"[:length] for length in range(37)]
    texts = pa.array(
        [*prefixes, *EDGE_CASE_TEXTS, LONG_TEXT, "«Quoted»—and/or, (e.g.) K@[`{:"], kind
    )
    for batch in (
        texts,
        texts[5:],
        texts[:0],
        *(texts[i : i + 1] for i in range(len(texts))),
    ):
        assert_hashes_match_reference(batch)


def test_term_boundaries_match_search_tokenization_for_every_code_point():
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_hashes_match_reference(pa.array([f"a{char}b 1{char}" for char in chars]))


def test_routing_uses_scalar_hashing_only_for_long_terms(monkeypatch):
    hashed_terms = []
    original_digest = xxhash.xxh32_intdigest
    monkeypatch.setattr(
        xxhash,
        "xxh32_intdigest",
        lambda term: hashed_terms.append(term) or original_digest(term),
    )
    text = random_text(random.Random(0), 500)
    routing_keys = compute_routing_keys(
        pa.array([text, text.upper(), "x" * 16]),
        pa.array([1, 1, 1]),
        np.ones(1 << 21, np.float32),
    )
    assert routing_keys[0] == routing_keys[1] != routing_keys[2]
    assert hashed_terms == [b"x" * 16]
