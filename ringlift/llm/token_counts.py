"""Count tokens exactly, running BPE merges only where needed.

Every vocabulary entry is tokenized up front to verify which ones encode to a single token. A pre-token that
matches a verified entry counts as one token, and only the remaining pre-tokens go through the merges.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ringlift.llm.batches import Words, map_column, split_words_by_pattern, split_words
from ringlift.llm.merges import BYTE_ALPHABET, MergeTable
from ringlift.llm.tables import select_texts
from ringlift.llm.vocabularies import TOKEN_DTYPE, MemoCache, read_vocabulary
from ringlift.operators.frames import with_columns

# Preprocessing used by lowercasing word tokenizers. They drop whitespace, and no step crosses a whitespace boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Short words of printable Latin or Cyrillic characters, excluding apostrophes and dotted capital I. They are already
# NFC, and their casing and categories are stable across Unicode versions, so Arrow can preprocess them in bulk.
_PLAIN_WORD = r"^[!-&(-~\x{A1}-\x{12F}\x{131}-\x{17F}\x{400}-\x{45F}]{1,32}$"
_SLICE_BYTES = 6 << 20


class VerifiedVocabulary:
    """A BPE tokenizer in the `tokenizers` JSON format. `whole` maps pre-tokens that encode to one token to its ID."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or model["dropout"]:
            raise ValueError("Only BPE models without dropout give provable tokens.")
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ) or (
            config["normalizer"] and any(token["normalized"] for token in added_tokens)
        ):
            raise ValueError(
                "Added tokens must match the raw text as they are written."
            )
        self.definition = definition
        self.special = {token["content"]: token["id"] for token in added_tokens}
        suffix = model["end_of_word_suffix"] or ""
        can_encode_by_word = (
            config["normalizer"]
            == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
            and not any(re.search(r"\s", content) for content in self.special)
            and not model["continuing_subword_prefix"]
            and all(
                char + ending in model["vocab"]
                for char in BYTE_ALPHABET
                for ending in ("", suffix)
            )
        )
        self.word_merges = MergeTable(model) if can_encode_by_word else None
        tokenize = Tokenizer.from_str(definition).model.tokenize
        pieces = {entry.removesuffix(suffix) for entry in model["vocab"]}
        self.whole = {
            piece: tokens[0].id
            for piece in pieces
            if len(tokens := tokenize(piece)) == 1
        }

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Self:
        """Load a `.json` tokenizer definition."""
        return cls(read_vocabulary(name, folder).decode())


class FastPathTokenizer:
    """A tokenizer backed by a verified vocabulary and loaded lazily in each task."""

    def __init__(self, vocabulary: VerifiedVocabulary):
        self._vocabulary = vocabulary
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._split_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._vocabulary.definition)

    def _library_ids(self, text: str) -> Iterator[int]:
        """Yield token IDs for arbitrary text, using `tokenizers` for normalization and pre-tokenization."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        ids = self._vocabulary.whole
        for i, part in enumerate(self._split_special(text)):
            if i % 2:
                yield self._vocabulary.special[part]
            elif part:
                normalized = normalizer.normalize_str(part) if normalizer else part
                for piece, _ in (
                    pre_tokenizer.pre_tokenize_str(normalized)
                    if pre_tokenizer
                    else [(normalized, None)]
                ):
                    yield from (
                        [ids[piece]]
                        if piece in ids
                        else (t.id for t in self._library.model.tokenize(piece))
                    )

    @cached_property
    def _remembered(self) -> MemoCache:
        return MemoCache(
            lambda text: np.fromiter(self._library_ids(text), TOKEN_DTYPE).tobytes()
        )

    @cached_property
    def _whole(self) -> pa.RecordBatch:
        piece_ids = self._vocabulary.whole
        char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
        pieces = [
            piece.translate(char_to_byte).encode("latin-1") for piece in piece_ids
        ]
        ids = [
            token_id.to_bytes(TOKEN_DTYPE.itemsize, "little")
            for token_id in piece_ids.values()
        ]
        return pa.record_batch({"piece": pieces, "id": ids})

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode distinct words as token IDs. Plain words use vectorized lookups and merges."""
        fallback = pc.invert(pc.match_substring_regex(words, _PLAIN_WORD))
        for special_token in self._vocabulary.special:
            fallback = pc.or_(fallback, pc.match_substring(words, special_token))
        pieces = split_words_by_pattern(
            pc.utf8_lower(pc.if_else(fallback, "", words)), r"\pN|[^\pL\pN]+", r" \0 "
        )
        ids = self._whole["id"].take(
            pc.index_in(pieces.distinct.cast(pa.binary()), self._whole["piece"])
        )
        merged_ids = self._vocabulary.word_merges.apply(
            pieces.distinct.filter(ids.is_null())
        )
        plain_ids = pieces.join(pc.replace_with_mask(ids, ids.is_null(), merged_ids))
        return pc.replace_with_mask(
            plain_ids, fallback, self._one_by_one(words.filter(fallback))
        )

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._remembered[text] for text in texts.to_pylist()], pa.binary()
        )

    def encode(self, texts: pa.Array, words: Words) -> pa.Array:
        """Return each text's token IDs as `TOKEN_DTYPE` bytes. `words` must be `split_words(texts)`."""
        return (
            words.join(self._word_ids(words.distinct))
            if self._vocabulary.word_merges
            else self._one_by_one(texts)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._vocabulary.word_merges:
            return (
                pc.binary_length(self._one_by_one(texts)).to_numpy().astype(np.int64)
                // TOKEN_DTYPE.itemsize
            )
        words = split_words(texts)
        return (
            words.totals(pc.binary_length(self._word_ids(words.distinct)).to_numpy())
            // TOKEN_DTYPE.itemsize
        )


def count_tokens(docs: DataFrame, vocabulary: VerifiedVocabulary) -> DataFrame:
    """Return each row's `doc_id` with the `n_bytes` and `n_tokens` of its full `text`. Does not shuffle.

    No special tokens are added, and one that appears in the text counts as a single token. Null or empty text
    has 0 bytes and 0 tokens. Rows with null or duplicate IDs are counted like any other.
    """
    tokenizer = FastPathTokenizer(vocabulary)
    df = with_columns(select_texts(docs), n_bytes="bigint(octet_length(text))")
    return map_column(
        df,
        "text",
        lambda texts: [tokenizer.count(texts)],
        "n_tokens bigint",
        _SLICE_BYTES,
    )
