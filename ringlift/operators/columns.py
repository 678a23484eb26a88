"""Column role inference, missing value handling and unpivoting to long format."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.types import DoubleType, FloatType, NumericType

from ringlift.functions.sql import case_when, literal, quote
from ringlift.functions.values import is_finite
from ringlift.operators.frames import aggregate, project, union_all

# The two metadata columns added by `compute_value_counts`.
TALLIED, COPIES = "_tallied", "_tallied_rows"


class ColumnRoles(NamedTuple):
    """Column names split into categorical and numeric features."""

    categories: tuple[str, ...]
    numerics: tuple[str, ...]


def infer_column_roles(df: DataFrame, columns: Sequence[str]) -> ColumnRoles:
    """Classify columns as numeric or categorical by data type, preserving their order."""
    schema = df.schema
    numeric_cols = tuple(
        column for column in columns if isinstance(schema[column].dataType, NumericType)
    )
    return ColumnRoles(
        tuple(column for column in columns if column not in numeric_cols), numeric_cols
    )


def select_features(df: DataFrame, without: Iterable[str]) -> tuple[str, ...]:
    """Return all columns except the label and the keys, outcomes and leakage columns listed in `without`."""
    excluded = {"label", *without}
    return tuple(column for column in df.columns if column not in excluded)


def has_value(df: DataFrame, column: str) -> str:
    """Build a predicate that is true where the column is not null, NaN or infinite."""
    if isinstance(df.schema[column].dataType, DoubleType | FloatType):
        return f"({quote(column)} IS NOT NULL AND {is_finite(quote(column))})"
    return f"({quote(column)} IS NOT NULL)"


def is_complete(df: DataFrame, columns: Sequence[str]) -> str:
    """Build a predicate that is true where none of `columns` has a missing value."""
    return "(" + " AND ".join(has_value(df, column) for column in columns) + ")"


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of `columns`."""
    return df.filter(is_complete(df, columns))


def compute_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count each column's values per `by` group in a single scan.

    Each row holds a value in the column named by `TALLIED` and represents `COPIES` input rows. Operators that process
    one column at a time and count with `count_cells` and `count_rows` accept this result in place of the full table.
    """
    grouping_sets = [[*by, column] for column in columns]
    column_name_expr = case_when(
        (f"grouping({quote(column)}) = 0", literal(column)) for column in columns
    )
    return df.groupingSets([by, *grouping_sets], *by, *columns).agg(
        expr(column_name_expr).alias(TALLIED), count("*").alias(COPIES)
    )


def get_value_count_columns(df: DataFrame) -> list[str]:
    """Return the metadata columns that a projection must preserve if `df` comes from `compute_value_counts`."""
    return [column for column in (TALLIED, COPIES) if column in df.columns]


def count_cells(df: DataFrame, condition: str = "TRUE") -> str:
    """Build an aggregate that counts rows matching `condition`, among those with a value in a single column."""
    return (
        f"nvl(sum({COPIES}) FILTER (WHERE {condition}), 0)"
        if get_value_count_columns(df)
        else f"count_if({condition})"
    )


def count_rows(df: DataFrame, condition: str = "TRUE", column: str = "") -> str:
    """Build an aggregate that counts all rows matching `condition`, which may require a value in one `column`."""
    grouping_set_filter = (
        f"nvl({TALLIED} = {literal(column)}, TRUE)"
        if get_value_count_columns(df)
        else "TRUE"
    )
    return count_cells(df, f"{grouping_set_filter} AND {condition}")


def unpivot_numerics(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to one `(*keep, feature, value)` row per non-missing value, cast to double."""
    keep = [*keep, *get_value_count_columns(df)]
    typed_df = project(
        df, *keep, **{column: f"double({quote(column)})" for column in columns}
    )
    long_df = typed_df.unpivot(
        list(map(quote, keep)), list(map(quote, columns)), "feature", "value"
    )
    return long_df.filter(is_finite("value"))


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **agg_exprs: str
) -> DataFrame:
    """Count each non-missing value of each column, returning `(*by, feature, total, *agg_exprs, value, number)`.

    `value` is cast to string and `number` is the same value as a double, or null for categorical columns. Each
    column is read once, and counts are partially aggregated before the shuffle, so frequent values cause no skew.
    """
    columns_by_type = defaultdict(list)
    for column in columns:
        columns_by_type[df.schema[column].dataType].append(column)
    id_cols = [
        quote(column)
        for column in dict.fromkeys([*by, "label", COPIES])
        if column in df.columns
    ]
    count_dfs, count_expr = [], count_cells(df)
    for data_type, value_cols in columns_by_type.items():
        long_df = df.unpivot(id_cols, list(map(quote, value_cols)), "feature", "value")
        counts_df = aggregate(
            drop_incomplete_rows(long_df, ["value"]),
            [*by, "feature", "value"],
            total=count_expr,
            **agg_exprs,
        )
        number_expr = (
            "double(value)" if isinstance(data_type, NumericType) else "double(NULL)"
        )
        count_dfs.append(
            project(
                counts_df,
                *by,
                "feature",
                "total",
                *agg_exprs,
                value="string(value)",
                number=number_expr,
            )
        )
    return union_all(count_dfs)
