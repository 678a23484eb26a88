"""Byte-level BPE backed by a SentencePiece model serialised directly from a rank table.

SentencePiece merges the adjacent pair whose concatenation scores highest, leftmost first. With one character
per byte, negated ranks as scores and no normalisation, this is equivalent to rank-based byte-pair encoding.
"""

import base64
import struct
import sys
from collections.abc import Iterator, Mapping
from functools import cache, cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ringlift.llm.batches import to_list_array, map_column
from ringlift.llm.tables import select_texts
from ringlift.llm.vocabularies import TOKEN_DTYPE, MemoCache, read_vocabulary
from ringlift.operators.frames import project

# Pre-tokens: contractions, runs of letters, digits or symbols with an optional leading space, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b, a letter with no special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}
# Scores are 32-bit floats, which represent integers exactly up to this limit.
_MAX_RANK = 1 << 24
# A code point that is permanently unassigned in Unicode.
_NONCHARACTER = 0xFFFF


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece `ModelProto` with ranks as token ids. Unused ranks get unreachable placeholders."""
    piece_by_rank = {rank: _token_to_chars(token) for token, rank in ranks.items()}
    pieces = [
        _encode_proto_field(1, piece_by_rank.get(rank, f"<{rank}>").encode())
        + _encode_proto_field(2, float(-rank))
        for rank in range(max(piece_by_rank) + 1)
    ]
    unknown_piece = _encode_proto_field(1, b"<unk>") + _encode_proto_field(3, 2)
    bpe_trainer = _encode_proto_field(3, 2)
    # Disable the dummy prefix, whitespace removal and whitespace escaping.
    identity_normaliser = (
        _encode_proto_field(1, b"identity")
        + _encode_proto_field(3, 0)
        + _encode_proto_field(4, 0)
        + _encode_proto_field(5, 0)
    )
    encoded_pieces = b"".join(
        _encode_proto_field(1, piece) for piece in [*pieces, unknown_piece]
    )
    return (
        encoded_pieces
        + _encode_proto_field(2, bpe_trainer)
        + _encode_proto_field(3, identity_normaliser)
    )


@cache
def _find_new_unicode_chars() -> str:
    """Return the characters that are assigned in the `regex` module's Unicode tables but not yet in tiktoken's."""
    assigned_chars = regex.sub(
        r"[\p{Cn}\p{Co}\p{Cs}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    return bytes(unassigned_encoding.encode_ordinary(assigned_chars)).decode()


class BytePairModel:
    """A vocabulary of ranked byte strings and the regex that splits text into pre-tokens.

    For parity with tiktoken, the newer Unicode characters in `recent` are treated as neither letters nor digits.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if len({rank for rank in ranks.values() if 0 <= rank < _MAX_RANK}) < len(ranks):
            raise ValueError(
                f"Ranks must be distinct and lie from 0 to {_MAX_RANK - 1:,}."
            )
        self.proto = serialise_model(ranks)
        self.pattern = pattern
        self.recent = _find_new_unicode_chars()

    @classmethod
    def from_file(
        cls, name: str, tokenizer_dir: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Load a `.tiktoken` file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in read_vocabulary(name, tokenizer_dir).splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


class _Codec:
    """Per-task encoder and decoder that loads the model lazily."""

    def __init__(self, model: BytePairModel):
        self._model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.proto)

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        pieces = enumerate(
            self._processor.id_to_piece(list(range(len(self._processor))))
        )
        return {
            piece.translate(_CHAR_TO_BYTE).encode("latin-1"): rank
            for rank, piece in pieces
            if not piece.isascii()
        }

    @cached_property
    def _token_table(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "rank": pa.array(self._ranks.values(), pa.int32()),
                "token": list(self._ranks),
            }
        )

    @cached_property
    def _encoded(self) -> MemoCache:
        return MemoCache(self._encode_pre_token)

    def _encode_pre_token(self, pre_token: str) -> bytes:
        # A pre-token found in the vocabulary maps directly to its id, even if no merge sequence produces it.
        token_bytes = pre_token.encode()
        ids = (
            [self._ranks[token_bytes]]
            if token_bytes in self._ranks
            else self._processor.encode(_token_to_chars(token_bytes))
        )
        return struct.pack(f"<{len(ids)}I", *ids)

    def _pre_tokens(self, texts: pa.Array) -> Iterator[list[str]]:
        pattern = regex.compile(self._model.pattern)
        mask_table = dict.fromkeys(map(ord, self._model.recent), _NONCHARACTER)
        has_new_chars = pc.match_substring_regex(
            texts, f"[{self._model.recent}{chr(_NONCHARACTER)}]"
        )
        for text, needs_masking in zip(texts.to_pylist(), has_new_chars.to_pylist()):
            if needs_masking:
                yield [
                    text[match.start() : match.end()]
                    for match in pattern.finditer(text.translate(mask_table))
                ]
            else:
                yield pattern.findall(text, concurrent=False)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = [
            b"".join(map(self._encoded.__getitem__, pre_tokens))
            for pre_tokens in self._pre_tokens(texts)
        ]
        lengths = np.array([len(ids) // TOKEN_DTYPE.itemsize for ids in packed])
        return to_list_array(
            np.frombuffer(b"".join(packed), TOKEN_DTYPE).astype(np.int32), lengths
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._token_table["token"].take(
            pc.index_in(ids.flatten(), self._token_table["rank"])
        )
        return pc.binary_join(
            to_list_array(tokens, pc.list_value_length(ids).fill_null(0).to_numpy()),
            b"",
        )


def encode_texts(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Encode each row's full `text` without special tokens, returning `doc_id` and `ids`. Requires no shuffle.

    Null or empty text yields an empty array. Rows with a null or duplicate `doc_id` are encoded normally.
    """
    codec = _Codec(model)
    return map_column(
        select_texts(docs),
        "text",
        lambda texts: [codec.encode(texts)],
        "ids array<int>",
    )


def decode_ids(encoded_df: DataFrame, model: BytePairModel) -> DataFrame:
    """Decode each row's token `ids` to bytes, returning `doc_id` and `decoded`.

    A null or empty array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    codec = _Codec(model)
    ids_df = project(encoded_df, "doc_id", ids="CAST(ids AS ARRAY<INT>)")
    return map_column(ids_df, "ids", lambda ids: [codec.decode(ids)], "decoded binary")


def encode_and_decode(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Round-trip each text in a single pass, returning the columns of both `encode_texts` and `decode_ids`."""
    codec = _Codec(model)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return map_column(
        select_texts(docs), "text", round_trip, "ids array<int>, decoded binary"
    )
