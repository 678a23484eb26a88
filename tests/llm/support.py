"""Small corpora for tests. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ringlift.llm.vocabularies import read_vocabulary
from ringlift.operators.frames import with_columns, create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "It's  they'LL\twe've   \n x",
    "'''s ?!'t",
    "12,345.6 ²½ ٣",
    "\x00\x1c\x7f\x85\xa0.",
    "İstanbul ΣΟΦΟΣ Straße ǅ Привет",
    "é ́a ﬁ Å",
    "再連絡　です",
    "👩‍👩‍👧 \U0001f600",
    "﻿mark ▁ Ġ Ā",
    "<|endoftext|>",
    "a<|startoftext|>b <|ENDOFTEXT|> </w> <unk>",
    "x" * 3_000,
    "az" * 40,
    "=" * 33,
    " " * 70 + "end",
]
LONG_TEXT = " ".join(f"w{index * index % 9_973}é" for index in range(60_000))

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a",
    "blob",
    "content",
    "doc",
    "file",
    "findings",
    "gaps",
    "host",
    "ids",
    "kept",
    "masked",
    "matches",
    "node",
    "row",
    "row_key",
    "rule",
    "score",
    "shard",
    "size",
    "terms",
    "texts",
    "toxic",
    "vector",
    "verdict",
    "_salt",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return with_columns(
        df, **dict.fromkeys(CONFLICTING_COLUMNS, "'extra'"), **{"odd.name": "map(1, 2)"}
    )


def make_documents_df(
    spark, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of documents with extra, conflicting columns."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def with_edge_case_ids(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs starting at 0, then append a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate(texts),
        (len(texts) - 1, texts[-1]),
        (0, "a second text"),
        (None, "a text without an id"),
    ]


def random_text(rng: random.Random, num_words: int, topic: str = "") -> str:
    return " ".join(
        f"{topic}{''.join(rng.choices('aeioklmnrst', k=rng.randint(2, 6)))}"
        for _ in range(num_words)
    )


def make_labelled_texts(rng: random.Random, count: int) -> tuple[list[str], list[int]]:
    """Generate texts and their labels. Every fifth text contains made-up insults."""
    insults = ["grubnik", "snollop", "vexwort", "dunderfug"]
    labels = [int(index % 5 == 0) for index in range(count)]
    return [
        " ".join(
            [random_text(rng, rng.randint(20, 200)), *rng.sample(insults, 3 * label)]
        )
        for label in labels
    ], labels


def run_sql(sql: str, data_dir: str, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        return (
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
            .sql(sql)
            .to_arrow_table()
        )


def reference_tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_str(read_vocabulary(name).decode())


def brute_force_components(items: Sequence, has_edge: Callable) -> list[int]:
    """Label each item with the lowest index in its connected component."""
    component_ids = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if component_ids[a] != component_ids[b] and has_edge(items[a], items[b]):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids
