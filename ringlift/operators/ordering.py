"""Ranks, running totals and top-k over groups of any size.

A window function processes each group in a single task, and a skewed group can cover most of a table. Rows
are therefore range-partitioned into slices of similar size first. Windows run within each slice, and the few
groups that span a slice boundary are offset by the totals from their other slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, broadcast, col, desc

from ringlift.functions.sql import group_key, quote, quote_all
from ringlift.operators.frames import aggregate, with_columns, project
from ringlift.session import checkpoint

_CUMULATIVE_WINDOW_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def _sort_columns(order: Sequence[str]) -> list[Column]:
    return [
        desc(quote(key[1:])) if key.startswith("-") else asc(quote(key))
        for key in order
    ]


def _order_by(order: Sequence[str]) -> str:
    return "ORDER BY " + ", ".join(
        f"{quote(key[1:])} DESC" if key.startswith("-") else quote(key) for key in order
    )


def top_k(df: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """Return the first `k` rows sorted by the `order` columns. Prefix a name with '-' to sort descending."""
    return df.orderBy(*_sort_columns(order)).limit(k)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with their 1-based `position`.

    Spark applies the group limit in every task before the shuffle, so a skewed group stays small.
    """
    ranked_df = with_columns(
        df,
        position=f"row_number() OVER (PARTITION BY {quote_all(by)} {_order_by(order)})",
    )
    return ranked_df.filter(f"position <= {k}")


def flag_top_row(
    df: DataFrame, key: str, order: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking the first row in `order`. Ties are broken by the lowest `key`."""
    top_key = top_k(df, [*order, key], 1).select(key).scalar()
    return df.withColumn(flag_col, col(key) == top_key)


def assign_range_slices(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition the rows on `by` and then `order`, and add the partition ID as `_slice`.

    Partition boundaries are sampled, so checkpoint the result before reading it more than once.
    """
    return with_columns(
        df.repartitionByRange(*_sort_columns([*by, *order])),
        _slice="spark_partition_id()",
    )


def running_totals(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = (), **sum_exprs: str
) -> DataFrame:
    """For each named expression, add its inclusive running total `NAME_through` and its group total `NAME_all`.

    Sums are computed per group, and `order` should be unique within each group.
    """
    sliced_df = checkpoint(
        with_columns(assign_range_slices(df, order, by), _group=group_key(by))
    )
    subtotals_df = aggregate(
        sliced_df,
        ["_group", "_slice"],
        **{name: f"sum({expr})" for name, expr in sum_exprs.items()},
    )

    offset_exprs, total_exprs = {}, {}
    for name, expr in sum_exprs.items():
        offset_exprs[f"_{name}_before"] = (
            f"sum({name}) OVER (PARTITION BY _group ORDER BY _slice) - {name}"
        )
        offset_exprs[f"_{name}_all"] = f"sum({name}) OVER (PARTITION BY _group)"
        slice_sum_prefix = f"sum({expr}) OVER (PARTITION BY _slice, _group"
        total_exprs[f"{name}_through"] = (
            f"coalesce(_{name}_before, 0) + {slice_sum_prefix} {_order_by(order)} {_CUMULATIVE_WINDOW_FRAME})"
        )
        total_exprs[f"{name}_all"] = f"coalesce(_{name}_all, {slice_sum_prefix}))"

    # Only a slice's first and last groups can span other slices, so at most two rows per slice are broadcast.
    offsets_df = project(
        subtotals_df,
        "_group",
        "_slice",
        _pieces="count(*) OVER (PARTITION BY _group)",
        **offset_exprs,
    )
    joined_df = sliced_df.join(
        broadcast(offsets_df.filter("_pieces > 1")), ["_group", "_slice"], "left"
    )
    return project(joined_df, *df.columns, **total_exprs)


def with_row_number(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number within each group of a report."""
    numbered_df = running_totals(df, order, by, rows="1")
    return project(numbered_df, *df.columns, position="int(rows_through)")
