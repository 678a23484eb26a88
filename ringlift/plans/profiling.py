"""Exploratory analysis of the contacts table: column profiles and subscription rates by segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ringlift.functions.values import encode_label, is_not_sentinel, encode_label_strict
from ringlift.layout import (
    AGE_BANDS,
    CALL_BANDS,
    CALL_COUNT_COLUMN,
    CATEGORICAL_FEATURES,
    CREDIT_FLAGS,
    ECONOMIC_INDICATORS,
    FEATURES,
    LEAKAGE_COLUMN,
    LEGACY_NEVER_CONTACTED,
    NUMERIC_COLUMNS,
    NEVER_CONTACTED,
    TARGET_COLUMN,
    SOURCE_COLUMNS,
)
from ringlift.operators import correlation, frequency, profile, segments
from ringlift.operators.columns import (
    infer_column_roles,
    select_features,
    compute_value_counts,
)
from ringlift.operators.frames import with_columns
from ringlift.operators.ordering import with_row_number
from ringlift.plans.call_counts import NUM_TOP_POINTS
from ringlift.session import checkpoint
from ringlift.sources.releases import publish
from ringlift.sources.tables import read_labelled

AGE_BINS = 30
# Minimum segment size for reporting lift; rates from smaller segments are too noisy.
MIN_SEGMENT = 80

_ROLES = {TARGET_COLUMN: "outcome", LEAKAGE_COLUMN: "leak"}


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact and subscriber counts, the base rate and the list of source columns."""
    return profile.table_overview(read_labelled(spark, data_dir), list(SOURCE_COLUMNS))


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's kind, role and missing-value counts, with the table's row count and base rate."""
    return profile.column_overview(
        read_labelled(spark, data_dir), list(SOURCE_COLUMNS), _ROLES
    )


def _class_counts(contacts: DataFrame) -> DataFrame:
    counts = profile.class_distribution(contacts, TARGET_COLUMN)
    return with_columns(
        counts,
        label=encode_label(TARGET_COLUMN),
        strict_label=encode_label_strict(TARGET_COLUMN),
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target value's count and encoded labels, to expose class imbalance and inconsistent spellings."""
    return _class_counts(read_labelled(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profile.numeric_summary(read_labelled(spark, data_dir), NUMERIC_COLUMNS)


def approx_typical_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles (1, 25, 50, 75, 99) of each numeric column in a single scan."""
    return profile.approx_percentiles(
        read_labelled(spark, data_dir), NUMERIC_COLUMNS, [1, 25, 50, 75, 99]
    )


def feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's kind, default, options and typical range, for use by forms and scoring jobs."""
    return profile.feature_defaults(read_labelled(spark, data_dir), FEATURES)


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients in each of 30 equal-width age bins."""
    return profile.histogram(read_labelled(spark, data_dir), "age", AGE_BINS)


def outcome_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts by label for each value of call duration and of three economic indicators."""
    return profile.outcome_density(
        read_labelled(spark, data_dir),
        [LEAKAGE_COLUMN, "emp_var_rate", "euribor3m", "nr_employed"],
    )


def target_correlation(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute the correlation of each numeric column with the subscription label."""
    correlations = correlation.target_correlation(
        read_labelled(spark, data_dir), columns
    )
    return correlations.withColumnRenamed("feature", "column_name")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns to detect collinearity."""
    return correlation.correlation_matrix(
        read_labelled(spark, data_dir), NUMERIC_COLUMNS
    )


def conversion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of each categorical feature by subscription rate."""
    return segments.conversion_by_value(
        read_labelled(spark, data_dir), CATEGORICAL_FEATURES
    )


def outcome_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate credit default, housing loan and personal loan against the target, with marginal totals."""
    return segments.crosstab_margins(
        read_labelled(spark, data_dir), CREDIT_FLAGS, TARGET_COLUMN
    )


def rate_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription rate of each contact type with a 95% bootstrap confidence interval."""
    return segments.bootstrap_rate_interval(read_labelled(spark, data_dir), "contact")


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift of each feature value with at least `MIN_SEGMENT` contacts, ranked by descending rate."""
    lifts = segments.segment_lift(
        read_labelled(spark, data_dir), FEATURES, MIN_SEGMENT
    ).drop("yes_count")
    return with_row_number(lifts, ["-conversion", "feature", "value"])


def pair_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift of each pair of categorical values with at least `MIN_SEGMENT` contacts."""
    return segments.pair_segment_lift(
        read_labelled(spark, data_dir), CATEGORICAL_FEATURES, MIN_SEGMENT
    ).drop("yes_count")


def legacy_segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment sizes and rates for the legacy table, inferring categorical columns from its schema."""
    contacts = read_labelled(spark, data_dir, "legacy_contacts")
    dimensions = {
        name: name
        for name in infer_column_roles(
            contacts, select_features(contacts, [TARGET_COLUMN])
        ).categories
    }
    dimensions["contacted_before"] = is_not_sentinel("pdays", LEGACY_NEVER_CONTACTED)
    return segments.segment_summary(contacts, dimensions)


def _client_segments(contacts: DataFrame) -> DataFrame:
    dimensions = {
        name: name
        for name in ("job", "marital", "education", "contact", "contacted_before")
    }
    age_band_segments = [("age_band", name) for name in AGE_BANDS.names]
    return segments.segment_summary(
        contacts,
        dimensions | {"age_band": AGE_BANDS.name_of("age")},
        always=age_band_segments,
    )


def campaign_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full profiling report and return the size and subscription rate of each client segment.

    The two correlation tables each scan the contacts once. All other tables share one checkpoint of value counts.
    """
    contacts = with_columns(
        read_labelled(spark, data_dir),
        contacted_before=is_not_sentinel("pdays", NEVER_CONTACTED),
    )
    counts = checkpoint(
        compute_value_counts(
            contacts,
            [*FEATURES, LEAKAGE_COLUMN, "contacted_before"],
            by=[TARGET_COLUMN, "label"],
        )
    )
    release = publish(
        spark,
        output_dir,
        correlation_matrix=lambda: correlation_matrix(spark, data_dir),
        indicator_correlations=lambda: target_correlation(
            spark, data_dir, ECONOMIC_INDICATORS
        ),
        segments=lambda: _client_segments(counts),
        overview=lambda: profile.table_overview(counts, list(SOURCE_COLUMNS)),
        columns=lambda: profile.column_overview(counts, list(SOURCE_COLUMNS), _ROLES),
        class_counts=lambda: _class_counts(counts),
        numeric_summary=lambda: profile.numeric_summary(counts, NUMERIC_COLUMNS),
        age_histogram=lambda: profile.histogram(counts, "age", AGE_BINS),
        rates_by_category=lambda: segments.conversion_by_value(
            counts, CATEGORICAL_FEATURES
        ),
        outcome_crosstabs=lambda: segments.crosstab_margins(
            counts, CREDIT_FLAGS, TARGET_COLUMN
        ),
        rates_by_call_count=lambda: frequency.rank_top_points(
            frequency.conversion_curve(counts, CALL_COUNT_COLUMN), NUM_TOP_POINTS
        ),
        rates_by_call_band=lambda: segments.band_summary(
            counts, CALL_COUNT_COLUMN, CALL_BANDS
        ),
    )
    return release.read("segments")
