"""Sequence packing that places related documents in the same training context window.

The corpus is range-partitioned by content (`routing.py`) into shards of a few megabytes, each with its own BM25
index. The first document in a window is the query: the index ranks the unused documents against it, and they
fill the window in descending score order. The last one is split at the window boundary and becomes the next
query, so only a shard's final window needs padding.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ringlift.functions.sql import is_in
from ringlift.llm.batches import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    ranges,
    extract_search_terms,
    slice_batches,
    split_words,
)
from ringlift.llm.routing import ROUTING_KEY_DTYPE, compute_routing_keys, compute_idf
from ringlift.llm.tables import select_texts
from ringlift.llm.token_counts import VerifiedVocabulary, FastPathTokenizer
from ringlift.llm.vocabularies import TOKEN_DTYPE
from ringlift.operators.frames import aggregate, with_columns
from ringlift.operators.ordering import top_k
from ringlift.session import checkpoint, core_count, shuffle_partitions

SHARD_BYTES = 4 << 20

# Per-row overhead added to the text size, so that shards of empty texts are bounded too.
_ROW_BYTES = 64
_SHARDS_PER_TASK = 8
# Shard boundaries are estimated by sampling rows in proportion to their size in bytes.
_SAMPLES_PER_SHARD = 32
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Bm25Index:
    """Inverted index over a shard's documents that supports removing them once used."""

    def __init__(self, terms: Words, k1: float = 1.2, b: float = 0.75):
        num_docs = len(terms.counts)
        self._words = terms
        self._word_offsets = lengths_to_offsets(terms.counts)
        posting_keys, term_freqs = np.unique(
            terms.codes.astype(np.int64) * num_docs + terms.owners, return_counts=True
        )
        self._terms, self._docs = np.divmod(posting_keys, num_docs)
        doc_freqs = np.bincount(self._terms)
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = k1 * (1 - b + b * terms.counts / (terms.counts.mean() or 1))
        self._weights = (
            idf[self._terms]
            * term_freqs
            * (k1 + 1)
            / (term_freqs + length_norm[self._docs])
        )
        self.unused = np.ones(num_docs, bool)
        self._keep_postings(doc_freqs[self._terms] > 1)

    def _keep_postings(self, selection: np.ndarray) -> None:
        selection = np.flatnonzero(selection)
        self._terms, self._docs, self._weights = (
            self._terms[selection],
            self._docs[selection],
            self._weights[selection],
        )
        self._lengths = np.bincount(self._terms, minlength=len(self._words.distinct))
        self._starts, self._indexed = (
            lengths_to_offsets(self._lengths),
            self.unused.sum(),
        )

    def retire(self, doc_indices: np.ndarray) -> None:
        """Mark documents as used, compacting the postings once over a third of the indexed documents are used."""
        self.unused[doc_indices] = False
        if 3 * self.unused.sum() < 2 * self._indexed:
            self._keep_postings(self.unused[self._docs])

    def neighbours(self, query_doc: int) -> np.ndarray:
        """Rank all unused documents by BM25 score for the distinct terms of `query_doc`. Ties keep their order."""
        codes = np.sort(
            self._words.codes[
                self._word_offsets[query_doc] : self._word_offsets[query_doc + 1]
            ]
        )
        query_terms = codes[np.diff(codes, prepend=-1) > 0]
        postings = ranges(self._starts[query_terms], self._lengths[query_terms])
        scores = np.bincount(
            self._docs.take(postings), self._weights.take(postings), len(self.unused)
        )
        unused = np.flatnonzero(self.unused)
        return unused[np.argsort(-scores[unused], kind="stable")]


def _retrieval_order(index: Bm25Index, lengths: np.ndarray, window: int) -> np.ndarray:
    """Return the document indices in packing order, given each document's length in tokens."""
    order = []
    selected = np.array([0])
    packed_tokens = 0
    while len(selected):
        order.append(selected)
        index.retire(selected)
        packed_tokens += lengths[selected].sum()
        ranked = index.neighbours(selected[-1])
        selected = ranked[
            : lengths[ranked]
            .cumsum()
            .searchsorted(window - packed_tokens % window, side="right")
            + 1
        ]
    return np.concatenate(order)


def _pack_documents(
    docs: pa.RecordBatch,
    tokenizer: FastPathTokenizer,
    window: int,
    eos_id: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Pack a batch of documents and return its pieces, numbering the sequences from `first_sequence_id`."""
    words = split_words(docs["text"])
    ids = pc.binary_join_element_wise(
        tokenizer.encode(docs["text"], words),
        np.array(eos_id, TOKEN_DTYPE).tobytes(),
        b"",
    )
    lengths = pc.binary_length(ids).to_numpy().astype(np.int64) // TOKEN_DTYPE.itemsize
    order = _retrieval_order(Bm25Index(extract_search_terms(words)), lengths, window)

    # Concatenate the token ids in packing order and split at every document or window boundary.
    doc_starts = lengths_to_offsets(lengths[order])
    boundaries = np.union1d(doc_starts, np.arange(0, doc_starts[-1], window))
    starts = boundaries[:-1]
    doc_positions = doc_starts.searchsorted(starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(order[doc_positions]),
            "start": starts - doc_starts[doc_positions],
            "length": np.diff(boundaries),
            "doc_tokens": lengths[order[doc_positions]],
            "sequence_id": first_sequence_id + starts // window,
            "offset": starts % window,
            "ids": to_binary_array(
                ids.take(order).buffers()[2], boundaries * TOKEN_DTYPE.itemsize
            ),
        }
    )


def _split_shard(
    batches: Iterator[pa.RecordBatch], flush_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine a shard's rows into one batch, flushing early whenever the buffer exceeds `flush_bytes`."""
    buffer = []
    for batch in slice_batches(batches, "text", flush_bytes):
        buffer.append(batch)
        if (
            sum(buffered.nbytes + _ROW_BYTES * len(buffered) for buffered in buffer)
            > flush_bytes
        ):
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _compute_shard_boundaries(weighted_df: DataFrame, idf: Broadcast) -> np.ndarray:
    """Return the starting routing key of each shard after the first, balancing shards by sample weight (`marks`)."""

    def compute_sample_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            keys = compute_routing_keys(batch["text"], batch["row_hash"], idf.value)
            binary_keys = to_binary_array(
                pa.py_buffer(keys.tobytes()),
                np.arange(len(keys) + 1) * ROUTING_KEY_DTYPE.itemsize,
            )
            yield pa.record_batch({"route": binary_keys, "marks": batch["marks"]})

    sample_df = weighted_df.filter("marks > 0").mapInArrow(
        compute_sample_keys, "route binary, marks bigint"
    )
    key_weights = (
        aggregate(sample_df, ["route"], marks="sum(marks)").toArrow().sort_by("route")
    )
    shard_ids = (
        lengths_to_offsets(key_weights["marks"].to_numpy())[:-1] // _SAMPLES_PER_SHARD
    )
    return np.array(key_weights["route"].to_pylist(), ROUTING_KEY_DTYPE)[
        np.diff(shard_ids, prepend=0) > 0
    ]


def _assign_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each row a `shard` by routing key. Duplicates that would overflow a shard are salted by partition id."""
    spark = texts.sparkSession
    row_hash = "xxhash64(doc_id, text)"
    row_size = f"octet_length(text) + {_ROW_BYTES}L"
    hashed_df = with_columns(texts, row_hash=row_hash)
    sizes_df = checkpoint(
        aggregate(hashed_df, ["row_hash"], copies="count(*)", bytes=f"sum({row_size})")
    )
    row_count, total_bytes = sizes_df.selectExpr(
        "sum(copies)", "coalesce(sum(bytes), 0)"
    ).first()
    if total_bytes <= shard_bytes:
        return with_columns(texts, shard="0").repartitionById(1, "shard")

    skewed_df = sizes_df.filter(f"copies > 1 AND bytes > {shard_bytes}")
    hot_keys = top_k(
        skewed_df, ["-bytes", "row_hash"], shuffle_partitions(spark)
    ).collect()
    is_hot_key = is_in(row_hash, [row.row_hash for row in hot_keys])
    stride = math.ceil(shard_bytes / _SAMPLES_PER_SHARD)
    salted_df = with_columns(
        texts,
        row_hash=f"xxhash64({row_hash}, IF({is_hot_key}, spark_partition_id(), 0))",
    )
    weighted_df = with_columns(
        salted_df,
        marks=f"IF({is_hot_key}, {_SAMPLES_PER_SHARD}, ({row_size} + pmod(row_hash, {stride})) DIV {stride})",
    )
    idf = spark.sparkContext.broadcast(compute_idf(texts, row_count))
    boundaries = spark.sparkContext.broadcast(
        _compute_shard_boundaries(weighted_df, idf)
    )

    def add_shard_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shard_ids = boundaries.value.searchsorted(
                compute_routing_keys(batch["text"], batch["row_hash"], idf.value),
                side="right",
            )
            yield batch.select(["doc_id", "text"]).append_column(
                "shard", pa.array(shard_ids, pa.int32())
            )

    num_shards = len(boundaries.value) + 1
    num_partitions = max(
        min(num_shards, core_count(spark)), math.ceil(num_shards / _SHARDS_PER_TASK)
    )
    return salted_df.mapInArrow(
        add_shard_ids, "doc_id bigint, text string, shard int"
    ).repartitionById(num_partitions, "shard")


def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: VerifiedVocabulary,
    eos_id: int,
    window: int = 4096,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces that fill sequences of `window` tokens.

    Each piece has a `doc_id`, a `start` within the document's `doc_tokens`, a `length`, an `offset` within
    sequence `sequence_id`, and token `ids` as unsigned 32-bit little-endian integers. Sequence ids are unique
    but not consecutive. Null or empty text yields only `eos_id`, and long text spans multiple sequences. Every
    row is packed, including those with null or duplicate ids. Score ties go to the smaller id.
    """
    tokenizer = FastPathTokenizer(vocabulary)

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = key[0].as_py() << 32
        for batch in _split_shard(batches, 4 * shard_bytes):
            yield (
                pieces := _pack_documents(
                    batch, tokenizer, window, eos_id, next_sequence_id
                )
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1

    sorted_df = _assign_shards(select_texts(docs), shard_bytes).sortWithinPartitions(
        "shard", "doc_id", "text"
    )
    return sorted_df.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Return one row per `sequence_id`, with its unpadded `length` and its `ids` padded to `window` with `pad_id`."""
    ordered_ids = "sort_array(collect_list(struct(offset, ids))).ids"
    concatenated = (
        f"aggregate({ordered_ids}, X'', (earlier, piece) -> concat(earlier, piece))"
    )
    padded = f"rpad({concatenated}, {window * TOKEN_DTYPE.itemsize}, X'{np.array(pad_id, TOKEN_DTYPE).tobytes().hex()}')"
    return aggregate(pieces, ["sequence_id"], length="sum(length)", ids=padded)
