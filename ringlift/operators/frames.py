"""DataFrame helpers for SQL expression strings and size-checked collection to the driver."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringlift.errors import SizeLimitExceededError
from ringlift.functions.sql import quote, quote_all


def aggregate(df: DataFrame, by: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Return one row per group with the named aggregate expressions."""
    aliased_exprs = [
        F.expr(f"{expr} AS {quote(name)}") for name, expr in agg_exprs.items()
    ]
    return df.groupBy(*map(quote, by)).agg(*aliased_exprs)


def project(df: DataFrame, /, *kept: str, **derived_exprs: str) -> DataFrame:
    """Select the `kept` columns, followed by the named expressions."""
    aliased_exprs = [f"{expr} AS {quote(name)}" for name, expr in derived_exprs.items()]
    return df.selectExpr(*map(quote, kept), *aliased_exprs)


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace the named columns. All expressions are evaluated against the input columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def with_scalar_columns(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery that is evaluated once."""
    return (
        df.withColumn("_single", single_row_df.selectExpr("struct(*)").scalar())
        .select("*", "_single.*")
        .drop("_single")
    )


def with_group_aggregate(
    summary_df: DataFrame, by: Sequence[str], output_col: str, agg_expr: str
) -> DataFrame:
    """Add a group-level aggregate to every row. Intended for summaries with few rows per group."""
    if by:
        return with_columns(
            summary_df,
            **{output_col: f"{agg_expr} OVER (PARTITION BY {quote_all(by)})"},
        )
    return summary_df.withColumn(output_col, summary_df.selectExpr(agg_expr).scalar())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise an error instead of truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitExceededError(f"Found more than {limit:,} {description}.")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or model parameters whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def reindex_by_key(
    summary_df: DataFrame, key: str, key_values: Sequence[str]
) -> DataFrame:
    """Return one row per listed value of `key`, the unique key of `summary_df`, with nulls for unmatched values."""
    keys_df = create_small_df(
        summary_df.sparkSession,
        [(value,) for value in key_values],
        f"{quote(key)} string",
    )
    return keys_df.join(broadcast(summary_df), key, "left")
