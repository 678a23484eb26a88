"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and a path of n nodes converges in about log n steps.
"""

from pyspark.sql import DataFrame

from ringlift.llm.joins import skew_join
from ringlift.llm.tables import ScratchDir
from ringlift.operators.frames import aggregate, project
from ringlift.session import core_count

# The session's partition count is tuned for text rows; edge rows are much smaller.
_EDGES_PER_FILE = 1_000_000


def connected_components(pairs_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each `node` with the smallest node id in its connected component, as `component`.

    `pairs_df` is a materialised edge list with columns `a` and `b`. Self-loops are ignored.
    """
    num_partitions = max(
        core_count(pairs_df.sparkSession), pairs_df.count() // _EDGES_PER_FILE
    )

    def materialise(df: DataFrame) -> DataFrame:
        return scratch.store(df.coalesce(num_partitions))

    edges_df = project(
        pairs_df.filter("a != b"), node="greatest(a, b)", other="least(a, b)"
    )
    while True:
        endpoints_df = edges_df.selectExpr(
            "explode(array(node, other)) AS node", "other"
        )
        neighbourhoods_df = materialise(
            aggregate(endpoints_df, ["node"], lowest="min(other)", members="count(*)")
        )
        if neighbourhoods_df.filter("lowest < node AND members > 1").isEmpty():
            return project(neighbourhoods_df, "node", component="lowest")

        # Large-star: connect each node's larger neighbours to the minimum node in its neighbourhood.
        reversed_edges_df = skew_join(
            project(edges_df, larger="node", node="other"), neighbourhoods_df, "node"
        )
        large_star_df = materialise(
            project(reversed_edges_df, node="larger", other="lowest").distinct()
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbours_df = aggregate(
            large_star_df, ["node"], lowest="min(other)", members="count(*)"
        )
        small_star_df = project(
            skew_join(large_star_df, min_neighbours_df, "node"),
            node="IF(other = lowest, node, other)",
            other="lowest",
        )
        edges_df = materialise(small_star_df.distinct())
