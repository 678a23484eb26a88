"""Atomic, versioned job output.

A run writes its tables to a hidden staging directory and, once all are complete, renames it to the next
numbered release in the output directory. Readers use the latest release. An interrupted run therefore exposes
no partial output, a rerun never appends to earlier tables, and earlier releases are never modified or deleted.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from textwrap import wrap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringlift.session import get_shared_dir, run_concurrently
from ringlift.sources.folders import Folder

# Directory renames are not atomic on object stores, so a release is committed only once it has a marker in this
# index. Markers are nested by digit pairs of the release number, so finding a specific or the latest release takes
# a few small listings regardless of how many releases exist.
_INDEX = "_releases"
_DIGITS = 10


class Release:
    """The output tables of one run, laid out like a data directory so that other jobs can use it as input."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schemas: dict[str, StructType] = {}

    def location(self, name: str) -> str:
        """Return the path of a subdirectory of this release, such as one for CSV files."""
        return f"{self.path}/{name}"

    def table_location(self, table: str) -> str:
        """Return the path of a Parquet table."""
        return self.location(f"{table}.parquet")

    def save(self, table: str, df: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Write a table as Parquet and read it back. The result is valid only until the release is published."""
        df = df() if callable(df) else df
        df.write.parquet(self.table_location(table))
        self._schemas[table] = df.schema
        return self.read(table)

    def save_all(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        """Write tables concurrently. Pass a callable for any table whose construction triggers Spark jobs."""
        run_concurrently(
            self.spark, *(partial(self.save, table, df) for table, df in tables.items())
        )

    def read(self, table: str) -> DataFrame:
        """Read a Parquet table from this release."""
        reader = self.spark.read
        if table in self._schemas:
            reader = reader.schema(self._schemas[table])
        return reader.parquet(self.table_location(table))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a unique path in the application's shared directory."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    )


def _index_folder(digits: str) -> str:
    return "/".join([_INDEX, *wrap(digits, 2)])


def find_release(spark: SparkSession, output_dir: str, number: int) -> Release | None:
    """Return the committed release with the given number, or None if it does not exist."""
    names = Folder(spark, str(output_dir)).entries(
        _index_folder(f"{number:0{_DIGITS}d}")
    )
    return Release(spark, f"{output_dir}/{names[-1]}") if names else None


def latest_release_number(spark: SparkSession, output_dir: str) -> int | None:
    """Return the highest committed release number, or None if there are no releases."""
    folder = Folder(spark, str(output_dir))

    def iter_numbers_descending(prefix: str) -> Iterator[int]:
        for name in reversed(folder.entries(_index_folder(prefix))):
            yield from (
                iter_numbers_descending(prefix + name)
                if len(prefix) < _DIGITS
                else [int(prefix)]
            )

    return next(iter_numbers_descending(""), None)


def latest_release(spark: SparkSession, output_dir: str) -> Release:
    """Return the latest committed release."""
    if (number := latest_release_number(spark, output_dir)) is None:
        raise FileNotFoundError(f"No complete release in {output_dir}.")
    return find_release(spark, output_dir, number)


@contextmanager
def new_release(
    spark: SparkSession, output_dir: str | None, number: int | None = None
) -> Iterator[Release]:
    """Stage a run's tables and publish them atomically if the block exits without an error."""
    output_dir = resolve_output_dir(spark, output_dir)
    folder = Folder(spark, output_dir)
    run_id = uuid.uuid4().hex[:12]
    staging_dir = f"_staging-{run_id}"
    folder.create(f"{staging_dir}/tables")
    release = Release(spark, f"{output_dir}/{staging_dir}/tables")
    try:
        yield release
        if number is None:
            number = (latest_release_number(spark, output_dir) or 0) + 1
        name = f"release-{number:06d}-{run_id}"
        folder.rename(f"{staging_dir}/tables", name)
        folder.touch(f"{_index_folder(f'{number:0{_DIGITS}d}')}/{name}")
        release.path = f"{output_dir}/{name}"
    finally:
        folder.remove(staging_dir)


def publish(
    spark: SparkSession,
    output_dir: str | None,
    **tables: DataFrame | Callable[[], DataFrame],
) -> Release:
    """Publish independent tables as one release."""
    with new_release(spark, output_dir) as release:
        release.save_all(**tables)
    return release
