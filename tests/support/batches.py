"""Helpers for inspecting the Arrow batches Spark passes to Python when scanning packed rows."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ringlift.operators.frames import project

NOISE = {f"x{i}": f"pmod(xxhash64(id, {i}), 200)" for i in range(6)}


def make_noisy_df(spark: SparkSession, num_rows: int) -> DataFrame:
    """Create a labelled, single-partition DataFrame whose `NOISE` columns compress poorly."""
    return project(
        spark.range(num_rows, numPartitions=1), **NOISE, label="int(x0 > 150)"
    )


def packs_per_batch(packed_df: DataFrame) -> list[int]:
    """Return the row count of each Arrow batch when a single task reads all of `packed_df`."""
    sizes_df = packed_df.coalesce(1).mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches), "n long"
    )
    return [row.n for row in sizes_df.collect()]
