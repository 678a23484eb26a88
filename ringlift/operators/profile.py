"""Data profiling: missing values, distributions and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ringlift.functions.sql import array_literal, literal, quote, struct_of
from ringlift.functions.values import finite_or_null, safe_divide
from ringlift.operators.columns import (
    infer_column_roles,
    count_cells,
    count_rows,
    has_value,
    unpivot_numerics,
    value_counts,
)
from ringlift.operators.frames import (
    aggregate,
    with_columns,
    reindex_by_key,
    project,
    create_small_df,
    with_group_aggregate,
)
from ringlift.operators.ordering import running_totals
from ringlift.operators.quantiles import quantile

# Spark's quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def _size(frame: DataFrame) -> dict[str, str]:
    total = count_rows(frame)
    positives = count_rows(frame, "label = 1")
    return {
        "total": total,
        "positives": positives,
        "base_rate": safe_divide(positives, total),
    }


def table_overview(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the table's size, column list and positive rate."""
    return with_columns(
        aggregate(frame, [], **_size(frame)),
        column_count=literal(len(columns)),
        columns=array_literal(columns),
    )


def column_overview(
    frame: DataFrame, columns: Sequence[str], roles: Mapping[str, str]
) -> DataFrame:
    """Return each column's kind, role, and missing and unknown counts. Columns not in `roles` are features."""
    categorical_cols = infer_column_roles(frame, columns).categories
    column_structs = (
        struct_of(
            column_name=literal(column),
            position=literal(position),
            kind=literal("categorical" if column in categorical_cols else "numeric"),
            role=literal(roles.get(column, "feature")),
            missing_count=f"{count_rows(frame)} - {count_rows(frame, has_value(frame, column), column)}",
            unknown_count=(
                count_rows(frame, f"string({quote(column)}) = 'unknown'", column)
                if column in categorical_cols
                else "0L"
            ),
        )
        for position, column in enumerate(columns, start=1)
    )
    summary_df = aggregate(
        frame, [], described=f"array({', '.join(column_structs)})", **_size(frame)
    )
    return summary_df.selectExpr("inline(described)", "total", "base_rate")


def class_distribution(
    frame: DataFrame, outcome_col: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null outcome. `pct` is relative to all rows in the group, including null outcomes."""
    counts_df = aggregate(frame, [*by, outcome_col], total=count_rows(frame))
    counts_df = with_group_aggregate(counts_df, by, "group_total", "sum(total)")
    return project(
        counts_df, *by, outcome_col, "total", pct="100 * total / group_total"
    ).dropna(subset=[outcome_col])


def cumulative_value_counts(
    frame: DataFrame, columns: Sequence[str], **sum_exprs: str
) -> DataFrame:
    """Return value counts for each numeric column, with running totals in value order."""
    counts_df = aggregate(
        unpivot_numerics(frame, columns), ["feature", "value"], total=count_cells(frame)
    )
    return running_totals(counts_df, ["value"], ["feature"], rows="total", **sum_exprs)


def numeric_summary(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles in one scan."""
    sum_of_squares = "sum(total * power(value - mass_all / rows_all, 2))"
    summary_df = aggregate(
        cumulative_value_counts(frame, columns, mass="total * value"),
        ["feature"],
        n="sum(total)",
        mean="max(mass_all / rows_all)",
        std=f"sqrt({safe_divide(f'IF(count(*) = 1, 0D, {sum_of_squares})', 'sum(total) - 1')})",
        min_value="min(value)",
        p25=quantile(0.25, "value", "rows"),
        p50=quantile(0.50, "value", "rows"),
        p75=quantile(0.75, "value", "rows"),
        max_value="max(value)",
    )
    reindexed_df = with_columns(
        reindex_by_key(summary_df, "feature", columns), n="coalesce(n, 0)"
    )
    return reindexed_df.withColumnRenamed("feature", "column_name")


def typical_ranges(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the median, exact 1st and 99th percentiles and maximum of each non-empty numeric column."""
    return aggregate(
        cumulative_value_counts(frame, columns),
        ["feature"],
        default_number=quantile(0.50, "value", "rows"),
        typical_low=quantile(0.01, "value", "rows"),
        typical_high=quantile(0.99, "value", "rows"),
        max_value="max(value)",
    )


def category_domains(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each categorical column's mode (the smallest value on ties) and sorted distinct values."""
    return aggregate(
        value_counts(frame, columns),
        ["feature"],
        default_text="min(struct(-total, value)).value",
        options="sort_array(collect_list(value))",
    )


def feature_defaults(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's kind, default, options and typical range, for imputing and validating new input."""
    categorical_cols, numeric_cols = infer_column_roles(frame, features)
    defaults_df = create_small_df(
        frame.sparkSession,
        [],
        "feature string, kind string, default_text string, options array<string>, default_number double, "
        "typical_low double, typical_high double, max_value double",
    )
    for kind, columns, profile_fn in (
        "categorical",
        categorical_cols,
        category_domains,
    ), ("numeric", numeric_cols, typical_ranges):
        if columns:
            profile_df = with_columns(
                reindex_by_key(profile_fn(frame, columns), "feature", columns),
                kind=literal(kind),
            )
            defaults_df = defaults_df.unionByName(profile_df, allowMissingColumns=True)
    return with_columns(defaults_df, options="coalesce(options, array())")


def approx_percentiles(
    frame: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles with one mergeable sketch per column, using a single scan and no sort."""
    probabilities = array_literal(percentile / 100 for percentile in percentiles)
    sketches = []
    for column in columns:
        value_expr = finite_or_null(quote(column))
        estimates = (
            f"percentile_approx({value_expr}, {probabilities}, {SKETCH_ACCURACY})"
        )
        sketches.append(
            struct_of(
                column_name=literal(column),
                n=f"count({value_expr})",
                estimates=estimates,
            )
        )
    per_column_df = aggregate(
        frame, [], sketches=f"array({', '.join(sketches)})"
    ).selectExpr("inline(sketches)")
    exploded_df = per_column_df.selectExpr(
        "*", f"posexplode({array_literal(percentiles)}) AS (place, pct)"
    )
    return project(exploded_df, "column_name", "pct", "n", estimate="estimates[place]")


def histogram(frame: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum. The last bin includes its upper edge."""
    values_df = unpivot_numerics(frame, [column])
    low, high = values_df.selectExpr("min(value)", "max(value)").first()
    schema = "bin int, lower_edge double, upper_edge double"
    if low is None:
        return create_small_df(frame.sparkSession, [], f"{schema}, total bigint")
    if low == high:
        low, high = low - 0.5, high + 0.5
    span = high - low
    # Multiply before dividing so that integers on a bin edge are assigned to the correct bin.
    bin_expr = f"least(int((value - {literal(low)}) * {num_bins} / {literal(span)}), {num_bins - 1})"
    counts_df = aggregate(
        with_columns(values_df, bin=bin_expr), ["bin"], total=count_cells(frame)
    )
    edges = [
        (index, low + index * span / num_bins, low + (index + 1) * span / num_bins)
        for index in range(num_bins)
    ]
    return (
        create_small_df(frame.sparkSession, edges, schema)
        .join(broadcast(counts_df), "bin", "left")
        .fillna(0, ["total"])
    )


def outcome_density(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by unbinned value and label for each numeric column."""
    return aggregate(
        unpivot_numerics(frame, columns, keep=["label"]),
        ["feature", "value", "label"],
        total="count(*)",
    )
