"""Exactly-once sinks for update-mode streams, publishing one release per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ringlift.functions.sql import quote_all
from ringlift.operators.frames import aggregate, with_columns
from ringlift.sources.releases import (
    Release,
    find_release,
    latest_release_number,
    new_release,
)

# Number of micro-batches between full snapshots of an upsert table. Bounds how many releases a read opens.
SNAPSHOT_EVERY = 20


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that resumes from `checkpoint_dir`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, stopping it if the wait is interrupted."""
    try:
        while not query.awaitTermination(timeout=1):
            continue
    finally:
        query.stop()


def start_publishing(
    updates: DataFrame,
    output_dir: str,
    write_batch: Callable[[Release, DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that publishes one release per batch ID via `write_batch`, skipping those already published."""

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        if find_release(batch_df.sparkSession, output_dir, batch_id):
            # The query stopped after publishing but before committing. Replay the batch only to update the state.
            batch_df.write.format("noop").mode("append").save()
            return
        with new_release(batch_df.sparkSession, output_dir, batch_id) as release:
            write_batch(release, batch_df, batch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(publish_once)
    return start(writer, f"{output_dir}/_checkpoint", interval)


class KeyedTable:
    """A stored table into which each micro-batch upserts rows by key."""

    def __init__(self, output_dir: str, keys: Sequence[str], schema: StructType | str):
        self._output_dir = str(output_dir)
        self._keys = keys
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def follow(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that upserts a streaming aggregate into this table."""

        def write_batch(release: Release, batch_df: DataFrame, batch_id: int) -> None:
            rows = with_columns(batch_df, _batch=f"{batch_id}L")
            if batch_id and batch_id % SNAPSHOT_EVERY == 0:
                rows = self._newest(
                    self._versions(batch_df.sparkSession, batch_id - 1).unionByName(
                        rows
                    )
                )
            release.save("rows", rows)

        return start_publishing(updates, self._output_dir, write_batch, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        versions = self._versions(spark, latest_release_number(spark, self._output_dir))
        return self._newest(versions).select(*self._schema.names)

    def _versions(self, spark: SparkSession, last: int | None) -> DataFrame:
        batch_ids = (
            () if last is None else range(last - last % SNAPSHOT_EVERY, last + 1)
        )
        paths = [
            find_release(spark, self._output_dir, batch_id).table_location("rows")
            for batch_id in batch_ids
        ]
        return spark.read.schema(f"{self._schema.toDDL()}, _batch bigint").parquet(
            *paths
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_columns_sql = quote_all(
            column for column in versions.columns if column not in self._keys
        )
        return aggregate(
            versions, self._keys, row=f"max_by(struct({value_columns_sql}), _batch)"
        ).select(*self._keys, "row.*")
