"""Cluster near duplicates from LSH buckets without an all-pairs comparison within each bucket.

1. Identical texts are deduplicated into a single node.
2. Each node is compared with the hub of each of its buckets, the member with the most bucket collisions. This
   takes linear work and links almost all near duplicates.
3. Buckets that still span multiple clusters are resolved exactly. A node is pruned if too few of its shingles
   occur in other clusters, as happens when collisions are caused only by boilerplate. The remaining nodes are
   joined to members of other clusters in bounded-size tiles, where parity sketches prune pairs that cannot match.

The resulting clusters are the same as those from comparing every pair in every bucket.
"""

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from ringlift.llm.batches import to_list_array, map_column, matrix_to_list_array
from ringlift.llm.components import connected_components
from ringlift.llm.expressions import content_hash
from ringlift.llm.joins import broadcast_if_small, skew_join
from ringlift.llm.shingles import (
    SKETCH_WORDS,
    compute_parity_sketches,
    compute_shingle_sets,
)
from ringlift.llm.tables import ScratchDir, store, select_texts
from ringlift.operators.frames import aggregate, with_columns, project
from ringlift.operators.ordering import top_k_per_group

TILE_ROWS = 1_024

_ROW_KEY = (
    "named_struct('id', bigint(doc_id), 'text', xxhash64(coalesce(string(text), '')))"
)


class Similarity(Protocol):
    """Strategy for generating and verifying candidate pairs of texts.

    Its SQL expressions operate on items: structs with a text's `shingles`, the shingle count `size` and, if
    `needs_text` is set, the `text`. `chars` is the text length when `needs_text` is set, and 0 otherwise.
    """

    shingle_words: int
    needs_text: bool

    def sign(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's size and list of LSH buckets. A text with no buckets never matches."""

    def most_lost(self, size: str, chars: str) -> str:
        """Return SQL for an upper bound on the number of a text's shingles missing from a matching text."""

    def most_different(self, size: str, other_size: str, chars: str) -> str:
        """Return SQL bounding the symmetric difference of matching texts' shingles. `chars` is the greater length."""

    def confirms(self, item: str, other_item: str) -> str:
        """Return a SQL predicate for whether two texts match based on their shingles alone."""


class TextSimilarity(Similarity, Protocol):
    """A similarity with `needs_text` set. Joining full texts is expensive, so histograms prune most pairs first."""

    def tallies(self, texts: pa.Array) -> np.ndarray:
        """Return a compact histogram for each text."""

    def allows(
        self, chars: str, histogram: str, other_chars: str, other_histogram: str
    ) -> str:
        """Return a SQL predicate that is false only if texts with these lengths and histograms cannot match."""

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return columns `a` and `b` of the pairs whose `a_item` and `b_item` texts match."""


def _load_node_items(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute each node's `item` and `sketch` from one of the rows containing its text."""

    def compute_features(column: pa.Array) -> list[pa.Array]:
        sets = compute_shingle_sets(column, similarity.shingle_words)
        sketches = compute_parity_sketches(sets)
        if similarity.needs_text:
            sketches = np.hstack([sketches, similarity.tallies(column)])
        return [
            to_list_array(np.concatenate(sets).view(np.int64), list(map(len, sets))),
            matrix_to_list_array(sketches),
        ]

    row_hashes = broadcast_if_small(project(nodes, row_hash="xxhash64(row_key)"))
    matched = with_columns(texts, row_hash=f"xxhash64({_ROW_KEY})").join(
        row_hashes, "row_hash", "semi"
    )
    text_expr = "text" if similarity.needs_text else "''"
    hashed = project(matched, "text", content=content_hash("text"), whole=text_expr)
    features = map_column(
        hashed, "text", compute_features, "shingles array<bigint>, sketch array<bigint>"
    )
    node_features = features.dropDuplicates(["content"]).join(
        nodes.select("content", "node"), "content"
    )
    return project(
        node_features,
        "node",
        "sketch",
        item="struct(size(shingles) AS size, shingles, whole AS text)",
    )


def _join_pair_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    joined = pairs
    for side in ("b", "a"):
        side_items = project(items, **{side: "node", f"{side}_item": "item"})
        joined = skew_join(
            joined, side_items, side, sizes=aggregate(pairs, [side], members="count(*)")
        )
    return joined


def _confirmed(pairs: DataFrame, items: DataFrame, similarity: Similarity) -> DataFrame:
    """Filter materialized node pairs (`a`, `b`) to verified matches."""
    confirmed = _join_pair_items(pairs, items).filter(
        similarity.confirms("a_item", "b_item")
    )
    return (
        similarity.verified(confirmed)
        if similarity.needs_text
        else confirmed.select("a", "b")
    )


def _passes_histogram_filter(similarity: TextSimilarity, a: str, b: str) -> str:
    """Build the prefilter predicate for two structs with `chars` and `sketch`. Each sketch ends with the histogram."""
    hist_a, hist_b = (
        f"slice({side}.sketch, {SKETCH_WORDS + 1}, size({side}.sketch))"
        for side in (a, b)
    )
    return similarity.allows(f"{a}.chars", hist_a, f"{b}.chars", hist_b)


def _prefilter_pairs(
    pairs: DataFrame, items: DataFrame, similarity: TextSimilarity
) -> DataFrame:
    """Filter materialized node pairs (`a`, `b`) to those whose lengths and histograms allow a match."""
    joined = _join_pair_items(
        pairs, project(items, "node", item="struct(length(item.text) AS chars, sketch)")
    )
    return joined.filter(
        _passes_histogram_filter(similarity, "a_item", "b_item")
    ).select("a", "b")


def _explode_buckets(nodes: DataFrame, *kept: str) -> DataFrame:
    return project(nodes, "node", *kept, bucket="explode(buckets)")


def _build_star_pairs(candidate_nodes: DataFrame) -> DataFrame:
    members = _explode_buckets(candidate_nodes, "mates")
    hubs = aggregate(
        members, ["bucket"], hub="max(struct(mates, node)).node", members="count(*)"
    )
    spokes = skew_join(members.drop("mates"), hubs, "bucket").filter("node != hub")
    return project(spokes, a="hub", b="node").distinct()


def _find_unresolved_nodes(
    nodes: DataFrame, items: DataFrame, similarity: Similarity, scratch: ScratchDir
) -> DataFrame:
    """Return the nodes that could still match a node in another cluster, with their candidate buckets."""

    def filter_cross_cluster(df: DataFrame, key: str, min_members: int) -> DataFrame:
        groups = aggregate(
            df, [key], members="count(*)", mixed="min(component) < max(component)"
        )
        cross_cluster_groups = groups.filter(
            f"mixed AND members >= {min_members}"
        ).drop("mixed")
        return skew_join(df, scratch.store(cross_cluster_groups), key)

    # A two-node bucket has already been checked, since one of its nodes is the hub.
    members = filter_cross_cluster(_explode_buckets(nodes, "component"), "bucket", 3)
    candidate_nodes = scratch.store(
        aggregate(members, ["node", "component"], buckets="collect_list(bucket)")
    )
    with_items = items.join(broadcast_if_small(candidate_nodes.drop("buckets")), "node")
    shingles = project(
        with_items, "node", "component", shingle="explode(item.shingles)"
    )
    shared_counts = aggregate(
        filter_cross_cluster(shingles, "shingle", 2), ["node"], shared="count(*)"
    )
    features = project(
        items, "node", "sketch", size="item.size", chars="length(item.text)"
    )
    node_stats = candidate_nodes.join(features, "node").join(
        shared_counts, "node", "left"
    )
    return node_stats.filter(
        f"size - coalesce(shared, 0) <= {similarity.most_lost('size', 'chars')}"
    ).drop("shared")


def _find_cross_cluster_pairs(
    unresolved: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs that share a bucket, belong to different clusters and pass the sketch filter."""
    members = _explode_buckets(unresolved, "component", "size", "chars", "sketch")
    buckets = aggregate(
        aggregate(members, ["bucket", "component"], nodes="count(*)"),
        ["bucket"],
        largest="max(struct(nodes, component)).component",
        members="sum(nodes)",
        tile_rows=f"ceil((sum(nodes) - max(nodes)) / {TILE_ROWS})",
        tile_columns=f"ceil(sum(nodes) / {TILE_ROWS})",
    )
    tiled = skew_join(members, buckets.filter("tile_rows > 0"), "bucket")
    member_expr = "struct(node, component, size, chars, sketch, component = largest AS in_largest)"
    minority_members = project(
        tiled.filter("component != largest"),
        "bucket",
        a=member_expr,
        tile_row="pmod(xxhash64(node), tile_rows)",
        tile_column="explode(sequence(0, tile_columns - 1))",
    )
    all_members = project(
        tiled,
        "bucket",
        b=member_expr,
        tile_row="explode(sequence(0, tile_rows - 1))",
        tile_column="pmod(xxhash64(node), tile_columns)",
    )
    hamming_distance = " + ".join(
        f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    max_difference = similarity.most_different(
        "a.size", "b.size", "greatest(a.chars, b.chars)"
    )
    sketch_filter = (
        f"greatest({hamming_distance}, abs(a.size - b.size)) <= {max_difference}"
    )
    if similarity.needs_text:
        sketch_filter += f" AND {_passes_histogram_filter(similarity, 'a', 'b')}"
    joined = minority_members.join(all_members, ["bucket", "tile_row", "tile_column"])
    candidates = joined.filter(
        f"a.component != b.component AND (b.in_largest OR a.node < b.node) AND {sketch_filter}"
    )
    return project(
        candidates, a="least(a.node, b.node)", b="greatest(a.node, b.node)"
    ).distinct()


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return with_columns(
        nodes.join(components, "node", "left"), component="coalesce(component, node)"
    )


def _cluster_nodes(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity, scratch: ScratchDir
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one match."""
    members = _explode_buckets(nodes)
    shared_buckets = scratch.store(
        aggregate(members, ["bucket"], members="count(*)").filter("members > 1")
    )
    colliding_members = skew_join(members, shared_buckets, "bucket")
    collisions = aggregate(
        colliding_members,
        ["node"],
        buckets="collect_list(bucket)",
        mates="sum(members - 1)",
    )
    candidates = scratch.store(
        collisions.join(nodes.select("node", "content", "row_key"), "node")
    )
    items = scratch.store(_load_node_items(texts, candidates, similarity))

    star_pairs = scratch.store(_build_star_pairs(candidates))
    filtered = (
        scratch.store(_prefilter_pairs(star_pairs, items, similarity))
        if similarity.needs_text
        else star_pairs
    )
    components = connected_components(
        scratch.store(_confirmed(filtered, items, similarity)), scratch
    )

    unresolved = scratch.store(
        _find_unresolved_nodes(
            _with_components(candidates, components), items, similarity, scratch
        )
    )
    checked = project(star_pairs, a="least(a, b)", b="greatest(a, b)")
    unchecked = scratch.store(
        _find_cross_cluster_pairs(unresolved, similarity).join(
            checked, ["a", "b"], "anti"
        )
    )
    if (
        unchecked.isEmpty()
        or (
            new_edges := scratch.store(_confirmed(unchecked, items, similarity))
        ).isEmpty()
    ):
        return components
    return connected_components(
        new_edges.union(components.select("node", "component")), scratch
    )


def find_duplicate_clusters(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's `doc_id`, `size`, `component_id`, `kept`, `row_key` and `leads`.

    `component_id` is the smallest id in the connected component, and the document with that id is marked `kept`.
    Null ids sort last. Rows with duplicate ids are each clustered by their own text. `row_key` and `leads` are
    used by `deduplicate_by_cluster`.
    """
    texts = select_texts(docs)
    with ScratchDir(docs.sparkSession) as scratch:
        hashed = with_columns(texts, content=content_hash("text"), row_key=_ROW_KEY)
        signatures = scratch.store(
            map_column(
                hashed, "text", similarity.sign, "size bigint, buckets array<bigint>"
            )
        )
        distinct_texts = aggregate(
            signatures.filter("size(buckets) > 0"),
            ["content"],
            members="count(*)",
            least_id="min(doc_id)",
            row_key="min(row_key)",
            buckets="first(buckets)",
        )
        nodes = scratch.store(
            with_columns(distinct_texts, node="monotonically_increasing_id()")
        )

        clustered = nodes.join(
            _cluster_nodes(texts, nodes, similarity, scratch), "node", "left"
        )
        duplicate_nodes = clustered.filter("members > 1 OR component IS NOT NULL")
        assignments = scratch.store(
            project(
                duplicate_nodes,
                "content",
                "members",
                "least_id",
                component="coalesce(component, node)",
            )
        )
        leader_expr = "min(struct(least_id IS NULL AS unnamed, least_id, content))"
        clusters = aggregate(
            assignments, ["component"], leader=leader_expr, members="count(*)"
        )
        leaders = skew_join(
            assignments.select("content", "component"), clusters, "component"
        ).select("content", "leader")
        joined = skew_join(
            signatures.drop("buckets"), leaders, "content", "left", sizes=assignments
        )
        labeled = with_columns(
            joined, component_id="IF(leader IS NULL, doc_id, leader.least_id)"
        )
        is_kept = "doc_id <=> component_id"
        is_leader = f"{is_kept} AND coalesce(content = leader.content, TRUE)"
        return store(
            project(
                labeled,
                "doc_id",
                "size",
                "component_id",
                "row_key",
                kept=is_kept,
                leads=is_leader,
            )
        )


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one `kept` row, with all its columns, for each cluster from `find_duplicate_clusters`.

    Rows with the same id and text count as one cluster, even if the text is empty.
    """
    key_stats = aggregate(
        clusters, ["row_key"], leads="bool_or(leads)", copies="count(*)"
    )
    duplicate_keys = store(key_stats.filter("NOT leads OR copies > 1"))
    rows = project(docs, row_key=_ROW_KEY, doc="struct(*)")
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys.select("row_key")), "row_key", "anti"
    )
    if not (leader_keys := duplicate_keys.filter("leads").select("row_key")).isEmpty():
        copies = rows.join(
            broadcast_if_small(leader_keys), "row_key", "semi"
        ).withColumn("spelling", to_json("doc"))
        deduplicated = deduplicated.union(
            top_k_per_group(copies, ["row_key"], ["spelling"], 1).select(
                "row_key", "doc"
            )
        )
    return deduplicated.select("doc.*")
