"""Checkpointing and caching of training data for iterative fits."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame

from ringlift.session import checkpoint, core_count, with_settings

# Spark's default Arrow batch size assumes small rows and would send most of a task's packs to Python at once.
_BATCH_BYTES = 1 << 18
_CORES_PER_SUM = 4


def stored_packs(packs: DataFrame) -> DataFrame:
    """Checkpoint packed rows, with settings for streaming them through Python into a small single-job aggregation."""
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(
            max(2, core_count(packs.sparkSession) // _CORES_PER_SUM)
        ),
    }
    return with_settings(checkpoint(packs), settings)


class CachedRows:
    """Holds a cached DataFrame in `frame`. After executor loss, partitions are reloaded from the output of `store`."""

    def __init__(
        self, df: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpoint
    ):
        self._store = store
        self.frame = self._cache(df)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def _cache(self, df: DataFrame) -> DataFrame:
        stored_df = self._store(df)
        # coalesce(1) tells the planner there is a single partition, so it can aggregate without a shuffle.
        return (
            stored_df.coalesce(1)
            if stored_df.rdd.getNumPartitions() == 1
            else stored_df
        ).persist()

    def replace(self, df: DataFrame) -> None:
        """Replace the cached DataFrame with one derived from it."""
        updated_df = self._cache(df)
        self.release()
        self.frame = updated_df

    def release(self) -> None:
        """Unpersist the cached DataFrame. DataFrames derived from it remain valid."""
        self.frame.unpersist()
