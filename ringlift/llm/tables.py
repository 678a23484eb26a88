"""Read corpus tables and materialize intermediate tables in the shared directory."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ringlift.operators.frames import project
from ringlift.session import core_count, get_shared_dir
from ringlift.sources.folders import Folder


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for expensive per-row work, repartitioning if there are fewer partitions than cores."""
    docs = read_corpus(spark, data_dir, "documents")
    num_cores = core_count(spark)
    return (
        docs.repartition(num_cores) if docs.rdd.getNumPartitions() < num_cores else docs
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return project(docs, doc_id="bigint(doc_id)", text="coalesce(string(text), '')")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory. Unlike a checkpoint, the result is columnar and has a known size."""
    return _write_and_read(
        df, f"{get_shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    )


class ScratchDir:
    """A subdirectory of the shared directory for temporary tables, removed when the `with` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = f"scratch-{uuid.uuid4().hex}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        Folder(self._spark, get_shared_dir(self._spark)).remove(self._name)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary table that survives executor loss."""
        return _write_and_read(
            df, f"{get_shared_dir(self._spark)}/{self._name}/{uuid.uuid4().hex}"
        )
