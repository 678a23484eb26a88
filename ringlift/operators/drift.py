"""Drift of raw string batches from a typed baseline table, measured by the population stability index (PSI).

To avoid cross joining batches with all bins of a feature, each batch starts from the PSI it would have if every
bin were empty, which is the same for all batches. That value is then adjusted for the batch's non-empty bins.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Row

from ringlift.functions.cells import parse_double, null_if_missing, trim_whitespace
from ringlift.functions.sql import (
    group_key,
    literal,
    lookup,
    is_in,
    quote,
    explode_structs,
    struct_of,
)
from ringlift.operators.columns import infer_column_roles, value_counts
from ringlift.operators.frames import (
    aggregate,
    with_columns,
    project,
    create_small_df,
    union_all,
)
from ringlift.operators.joins import join_lookup, join_group_aggregates
from ringlift.operators.profile import cumulative_value_counts
from ringlift.operators.quantiles import quantile
from ringlift.session import checkpoint, run_concurrently

NUMERIC_BINS = 10
# Lower bound on bin proportions, so that an empty bin's PSI contribution is finite.
MIN_BIN_PROPORTION = 1e-4

_BIN_KEY = group_key(["feature", "bin"])


def _psi_contribution(observed: str, expected: str) -> str:
    """Build one bin's PSI term from its batch and baseline proportions. A null proportion is treated as zero."""
    observed, expected = (
        f"greatest({proportion}, {literal(MIN_BIN_PROPORTION)})"
        for proportion in (observed, expected)
    )
    return f"(({observed} - {expected}) * ln({observed} / {expected}))"


def _compute_numeric_bins(
    baseline_df: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, Row]:
    """Compute decile `edges`, cumulative bin counts (`reached`) and the 1%-99% range per non-empty numeric column."""
    if not numeric_cols:
        return {}

    def build_decile_exprs(column: str) -> str:
        conditions = (
            f"rows_through * {NUMERIC_BINS} >= rows_all * {decile}"
            for decile in range(1, NUMERIC_BINS)
        )
        return ", ".join(
            f"min(IF({condition}, {column}, NULL))" for condition in conditions
        )

    bin_stats_df = aggregate(
        cumulative_value_counts(baseline_df, numeric_cols),
        ["feature"],
        edges=f"array({build_decile_exprs('value')})",
        reached=f"array({build_decile_exprs('rows_through')}, max(rows_all))",
        low=quantile(0.01, "value", "rows"),
        high=quantile(0.99, "value", "rows"),
    )
    return {row.feature: row for row in bin_stats_df.collect()}


class DriftBaseline:
    """Baseline feature distributions, with one bin per categorical value and decile bins for numeric features."""

    def __init__(self, baseline_df: DataFrame, features: Sequence[str]):
        self._categories, self._numerics = infer_column_roles(baseline_df, features)

        def count_categories() -> list[DataFrame]:
            if not self._categories:
                return []
            return [
                checkpoint(
                    project(
                        value_counts(baseline_df, self._categories),
                        "feature",
                        "total",
                        bin="value",
                    )
                )
            ]

        count_dfs, self._ranges = run_concurrently(
            baseline_df.sparkSession,
            count_categories,
            lambda: _compute_numeric_bins(baseline_df, self._numerics),
        )
        decile_rows = [
            (feature, end - start, str(bin_index))
            for feature, bin_stats in self._ranges.items()
            for bin_index, (start, end) in enumerate(pairwise([0, *bin_stats.reached]))
        ]
        count_dfs.append(
            create_small_df(
                baseline_df.sparkSession,
                decile_rows,
                "feature string, total bigint, bin string",
            )
        )
        bins_df = union_all(count_dfs)
        feature_totals = dict(
            aggregate(bins_df, ["feature"], size="sum(total)").collect()
        )
        self._shares = project(
            bins_df,
            "feature",
            _bin=_BIN_KEY,
            expected=f"total / {lookup('feature', feature_totals)}",
        )
        empty_batch_psi_df = aggregate(
            self._shares, ["feature"], psi=f"sum({_psi_contribution('0D', 'expected')})"
        )
        self._psi_if_vacant = dict(empty_batch_psi_df.collect())

    def drift(self, raw_df: DataFrame, batch_col: str) -> DataFrame:
        """Compute `psi` and the counts of `total` rows and `usable` and `atypical` values per batch and feature.

        A value is usable if it isn't missing and, for a numeric feature, parses as a number. It is atypical if, once
        trimmed, it is a category absent from the baseline or a number outside the baseline's 1% and 99% quantiles. All
        unseen categories share one bin. `psi` and `atypical` are null if there are no usable or no baseline values.
        """
        group_cols = [batch_col, "feature"]
        counts_df = with_columns(self._count_cells(raw_df, batch_col), _bin=_BIN_KEY)
        joined_df = join_lookup(counts_df, self._shares.drop("feature"), "_bin", "left")
        is_unseen = f"{is_in('feature', self._categories)} AND expected IS NULL"
        rebinned_df = with_columns(
            joined_df,
            bin=f"IF({is_unseen}, NULL, bin)",
            outside=f"IF({is_unseen}, filled, outside)",
        )
        sum_exprs = {name: f"sum({name})" for name in ("cells", "filled", "outside")}
        bins_df = checkpoint(
            aggregate(
                rebinned_df, [*group_cols, "bin"], expected="max(expected)", **sum_exprs
            )
        )

        empty_batch_psi = f"double({lookup('feature', self._psi_if_vacant)})"
        psi_delta = f"{_psi_contribution('try_divide(filled, usable)', 'expected')} - {_psi_contribution('0D', 'expected')}"
        is_comparable = f"sum(filled) > 0 AND {is_in('feature', self._psi_if_vacant)}"
        return aggregate(
            join_group_aggregates(bins_df, group_cols, usable="sum(filled)"),
            group_cols,
            total="sum(cells)",
            usable="sum(filled)",
            psi=f"IF({is_comparable}, greatest({empty_batch_psi} + sum({psi_delta}), 0D), NULL)",
            atypical=f"IF({is_comparable}, sum(outside), NULL)",
        )

    def _count_cells(self, raw_df: DataFrame, batch_col: str) -> DataFrame:
        """Count values by batch, feature and `bin`, aggregating before the shuffle. Unusable values get a null bin."""
        categorical_exprs = {
            feature: trim_whitespace(null_if_missing(quote(feature)))
            for feature in self._categories
        }
        numeric_exprs = {
            feature: parse_double(quote(feature)) for feature in self._numerics
        }
        typed_df = project(raw_df, batch_col, **categorical_exprs, **numeric_exprs)
        long_df = typed_df.selectExpr(
            quote(batch_col),
            explode_structs(map(self._placed, [*categorical_exprs, *numeric_exprs])),
        )
        return aggregate(
            long_df,
            [batch_col, "feature", "bin"],
            cells="count(*)",
            filled="count(bin)",
            outside="count_if(is_outside)",
        )

    def _placed(self, feature: str) -> str:
        column = quote(feature)
        bin_expr = (
            column if feature in self._categories else f"IF({column} IS NULL, NULL, 0)"
        )
        is_outlier = "FALSE"
        if bin_stats := self._ranges.get(feature):
            bin_expr = " + ".join(
                f"int({literal(edge)} < {column})" for edge in bin_stats.edges
            )
            is_outlier = f"{column} < {literal(bin_stats.low)} OR {column} > {literal(bin_stats.high)}"
        return struct_of(
            feature=literal(feature), bin=f"string({bin_expr})", is_outside=is_outlier
        )
