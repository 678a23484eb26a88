import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from ringlift.llm import duplicates, joins, queries, queries_sql
from ringlift.llm.components import connected_components
from ringlift.llm.minhash import UNIVERSE_SIZE, CirculantMinHash, find_near_duplicates
from ringlift.llm.tables import ScratchDir
from ringlift.operators.frames import aggregate, create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    random_text,
    run_sql,
)
from tests.support.compare import assert_rows, rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(texts: list) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    component_ids = brute_force_components(
        shingle_sets, lambda a, b: a and 185 * len(a & b) >= 85 * (len(a) + len(b))
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def perturb_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_changes):
        words[pos] = rng.choice(["one", "two"])
    return " ".join(words)


def make_adversarial_texts() -> list[str]:
    """Generate chained near-duplicates, many variants near the threshold, and texts sharing only boilerplate."""
    rng = random.Random(0)
    chain = [random_text(rng, 100)]
    original = random_text(rng, 90)
    boilerplate = random_text(rng, 60)
    for _ in range(12):
        chain.append(perturb_text(rng, chain[-1], 1))
    near_threshold = [
        perturb_text(rng, original, rng.randint(2, 3)) for _ in range(120)
    ]
    with_boilerplate = [
        f"{boilerplate} {random_text(rng, rng.randint(3, 25))}" for _ in range(80)
    ]
    texts = [*chain, *near_threshold, *with_boilerplate, *[chain[3]] * 30]
    return rng.sample(texts, len(texts))


class SingleBucketLSH(CirculantMinHash):
    """LSH stub that puts every document in one bucket, making every pair a candidate.

    All documents share the same hub, so nearly all edges must be found by exact comparison.
    """

    def sign(self, texts: pa.Array) -> list[pa.Array]:
        return [super().sign(texts)[0], pa.array([[0]] * len(texts))]


def test_clusters_match_brute_force(spark):
    numbered_text = " ".join(f"n{i}" for i in range(104))
    at_threshold = [
        numbered_text,
        numbered_text[: numbered_text.index(" n89")],
        numbered_text[numbered_text.index("n16") :],
    ]
    normalization_cases = ["Two words", "two\tWORDS\n", "É b", "é b", "a\xa0b", "a b"]
    texts = [
        *make_adversarial_texts(),
        *at_threshold,
        *normalization_cases,
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT + " more",
        *EDGE_CASE_TEXTS[:4],
    ]
    assert_rows(
        find_near_duplicates(
            make_documents_df(spark, enumerate(texts)), CirculantMinHash(0.85)
        ),
        brute_force_near_duplicates(texts),
    )


def test_skewed_bucket_matches_brute_force_with_tiling_and_salting(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "TILE_ROWS", 50)
    monkeypatch.setattr(joins, "HOT_ROWS", 8)
    monkeypatch.setattr(joins, "BROADCAST_KEYS", -1)
    texts = make_adversarial_texts()
    assert_rows(
        find_near_duplicates(
            make_documents_df(spark, enumerate(texts)), SingleBucketLSH(0.85)
        ),
        brute_force_near_duplicates(texts),
    )


def test_deduplication_handles_null_and_duplicate_ids(spark):
    input_rows = [
        (None, "a"),
        (5, "A"),
        (5, "A"),
        (5, "a"),
        (5, "b"),
        (3, "b"),
        (None, "c"),
        (None, "C"),
    ]
    input_rows += [(8, ""), (8, None)]
    docs = make_documents_df(spark, [*input_rows, (9, "")])
    clusters_df = duplicates.find_duplicate_clusters(docs, CirculantMinHash())
    component_ids = [5, 5, 5, 5, 3, 3, None, None, 8, 8]
    expected = [
        (doc_id, component_id, doc_id == component_id)
        for (doc_id, _), component_id in zip(input_rows, component_ids)
    ]
    assert_rows(
        clusters_df.select("doc_id", "component_id", "kept"), [*expected, (9, 9, True)]
    )
    deduplicated_df = duplicates.deduplicate_by_cluster(docs, clusters_df)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(
        deduplicated_df.selectExpr("doc_id", "lower(nvl(text, ''))"),
        [(5, "a"), (3, "b"), (None, "c"), (8, ""), (9, "")],
    )


def test_corpus_clusters_match_reference_sql(spark, small_data):
    expected = run_sql(queries_sql.JACCARD_CLASSES, small_data, "documents")
    assert_rows(queries.near_duplicate_classes(spark, small_data), rows(expected))


def test_signatures_are_minima_under_circular_shifts_and_estimate_jaccard():
    minhash = CirculantMinHash()
    hashes = np.random.default_rng(0).integers(1 << 63, size=4_000, dtype=np.uint64)
    signature_a, signature_b = minhash.signatures([hashes[:3_000], hashes[1_000:]])
    initial_perm, circulant_perm = minhash.permutations
    for shift in (0, 1, len(signature_a) - 1):
        assert (
            signature_a[shift]
            == np.roll(circulant_perm, -shift)[
                initial_perm[hashes[:3_000] % UNIVERSE_SIZE]
            ].min()
        )
    assert (signature_a == signature_b).mean() == pytest.approx(0.5, abs=0.12)
    assert (1 - 0.8**5) ** minhash.bands <= 1e-6 < (1 - 0.8**5) ** (minhash.bands - 1)


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(0).sample(range(60), 60)
    chains = [nodes[:40], nodes[40:]]
    edges_df = create_small_df(
        spark,
        [(7, 7), *(pair for chain in chains for pair in zip(chain, chain[1:]))],
        "a int, b int",
    )
    with ScratchDir(spark) as scratch:
        assert_rows(
            connected_components(edges_df, scratch),
            [(node, min(chain)) for chain in chains for node in chain],
        )


def test_skew_join_spreads_hot_key_across_partitions(spark, many_slices):
    skewed_df = spark.range(9_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    counts_df = aggregate(skewed_df, ["key"], members="count(*)").hint("merge")
    joined_df = joins.skew_join(skewed_df.hint("merge"), counts_df, "key").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    result_pdf = joined_df.toPandas()
    assert (
        sorted(result_pdf.id) == list(range(9_000))
        and result_pdf.task[result_pdf.key == 0].nunique() > 2
    )
