"""Conversion analysis by call count: the optimal number of calls and when to stop calling."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ringlift.functions.cells import parse_double
from ringlift.functions.sql import literal
from ringlift.layout import CALL_BANDS, CALL_COUNT_COLUMN
from ringlift.models.blend import BLEND_MODELS
from ringlift.models.logistic import BALANCED, fit_logit
from ringlift.models.scorecard import Scorecard
from ringlift.operators import frequency
from ringlift.operators.decisions import (
    binary_metrics,
    classification_report,
    confusion_counts,
)
from ringlift.operators.frames import (
    aggregate,
    with_columns,
    project,
    create_small_df,
    union_all,
    with_scalar_columns,
)
from ringlift.operators.profile import class_distribution
from ringlift.operators.ranking import roc_auc
from ringlift.operators.segments import band_summary
from ringlift.operators.splits import (
    holdout_rows,
    random_split,
    stratified_split,
    training_rows,
)
from ringlift.plans.inputs import CONTACT_KEY, read_complete_contacts, stored_scorecards
from ringlift.session import checkpoint, run_concurrently
from ringlift.sources.releases import publish
from ringlift.sources.tables import read_labelled, read_table, require_column

NUM_TOP_POINTS = 10
LISTED_CALLS = range(1, 21)
EXAMPLE_CALLS = (1, 3, 5, 10)
MAX_ADVISED_CALLS = 100

_BALANCED_CALLS_MODEL = replace(BLEND_MODELS["calls"], positive_weight=BALANCED)


def _load_conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion curve over all contacts and checkpoint it, since it is read several times."""
    return checkpoint(
        frequency.conversion_curve(read_labelled(spark, data_dir), CALL_COUNT_COLUMN)
    )


def conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate per call count, with the top ten points ranked from the peak down."""
    return frequency.rank_top_points(
        _load_conversion_curve(spark, data_dir), NUM_TOP_POINTS
    )


def call_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact count and conversion rate for each of the seven call-count bands."""
    return band_summary(read_labelled(spark, data_dir), CALL_COUNT_COLUMN, CALL_BANDS)


def call_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak, the stop points, subscribers' call-count statistics and the rates before and after the peak."""
    return frequency.curve_summary(_load_conversion_curve(spark, data_dir))


def before_after_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare contact counts and conversion rates for call counts up to the peak and beyond it."""
    return frequency.compare_before_after_peak(_load_conversion_curve(spark, data_dir))


def reduction_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call counts at which the conversion rate has fallen 5, 15, 29 and 36 percent below its peak."""
    return frequency.reduction_thresholds(_load_conversion_curve(spark, data_dir))


def cubic_call_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cubic to the conversion curve up to 20 calls, and return the fitted values and R-squared."""
    return frequency.polynomial_trend(_load_conversion_curve(spark, data_dir))


def stop_rules_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal call count and the stop points for each call list."""
    require_column(spark, data_dir, "list_id")
    contacts = read_labelled(spark, data_dir).filter("list_id IS NOT NULL")
    return frequency.stop_rules(
        frequency.conversion_curve(contacts, CALL_COUNT_COLUMN, by=["list_id"]),
        by=["list_id"],
    )


def stop_rule_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that each candidate call limit would have saved and the subscribers it would have retained."""
    return frequency.stop_rule_savings(
        frequency.conversion_curve(read_labelled(spark, data_dir), CALL_COUNT_COLUMN)
    )


def _build_call_advice(
    clients: DataFrame, curve: DataFrame, card: Scorecard
) -> DataFrame:
    return frequency.with_call_advice(
        with_columns(
            clients, model_prob=card.probability(**{CALL_COUNT_COLUMN: "calls"})
        ),
        curve,
    )


def call_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend whether to keep calling each prospect, based on the observed conversion rate at their call count."""
    curve, scorecards = run_concurrently(
        spark,
        lambda: _load_conversion_curve(spark, data_dir),
        lambda: stored_scorecards(spark, data_dir),
    )
    prospects = project(
        read_table(spark, data_dir, "prospects"),
        "prospect_id",
        calls=parse_double(CALL_COUNT_COLUMN),
    )
    valid_prospects = with_columns(
        prospects.filter(f"calls BETWEEN 0 AND {MAX_ADVISED_CALLS}"),
        calls="try_cast(calls AS INT)",
    )
    advice = _build_call_advice(valid_prospects, curve, scorecards["calls"])
    return advice.select("prospect_id", *advice.drop("prospect_id").columns)


def _probability_curve(
    spark: SparkSession, weighting: str, card: Scorecard
) -> DataFrame:
    slope = card.slopes[CALL_COUNT_COLUMN].coefficient if card.slopes else None
    return project(
        create_small_df(
            spark,
            [(weighting, calls) for calls in LISTED_CALLS],
            "weighting string, calls int",
        ),
        "weighting",
        "calls",
        intercept=f"double({literal(card.intercept)})",
        slope=f"double({literal(slope)})",
        probability=card.probability(**{CALL_COUNT_COLUMN: "calls"}),
    )


def call_probability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted conversion probability for 1 to 20 calls, with and without balanced class weights."""
    contacts = read_complete_contacts(spark, data_dir, [CALL_COUNT_COLUMN])
    balanced, unweighted = run_concurrently(
        spark,
        lambda: fit_logit(
            training_rows(random_split(contacts, CONTACT_KEY)), _BALANCED_CALLS_MODEL
        ),
        lambda: fit_logit(
            training_rows(stratified_split(contacts, CONTACT_KEY)),
            BLEND_MODELS["calls"],
        ),
    )
    return union_all(
        [
            _probability_curve(spark, "balanced", balanced),
            _probability_curve(spark, "none", unweighted),
        ]
    )


def contact_frequency_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the call-count study, and return its findings as one row.

    The row contains the curve's peak and stop points, plus the test AUC of a model trained on call count alone.
    """
    contacts = read_complete_contacts(spark, data_dir, [CALL_COUNT_COLUMN])
    curve, split_contacts = run_concurrently(
        spark,
        lambda: _load_conversion_curve(spark, data_dir),
        lambda: random_split(contacts, CONTACT_KEY),
    )
    card = fit_logit(training_rows(split_contacts), _BALANCED_CALLS_MODEL)
    scored = project(split_contacts, "split", "label", score=card.probability())
    class_counts, confusion = run_concurrently(
        spark,
        lambda: checkpoint(class_distribution(split_contacts, by=["split"])),
        lambda: checkpoint(confusion_counts(scored, by=["split"], strict=True)),
    )

    def build_findings() -> DataFrame:
        test_size = aggregate(
            holdout_rows(class_counts), [], test_rows="coalesce(sum(total), 0)"
        )
        test_auc = project(roc_auc(holdout_rows(scored)), test_auc="auc")
        return with_scalar_columns(
            with_scalar_columns(frequency.curve_summary(curve), test_size), test_auc
        )

    ranked_curve = frequency.rank_top_points(curve, NUM_TOP_POINTS)
    examples = create_small_df(
        spark, [(calls,) for calls in EXAMPLE_CALLS], "calls int"
    )
    release = publish(
        spark,
        output_dir,
        findings=build_findings,
        conversion_curve=ranked_curve,
        best_points=ranked_curve.filter("top_position IS NOT NULL"),
        class_counts=class_counts,
        split_measures=binary_metrics(confusion),
        test_report=classification_report(holdout_rows(confusion)),
        probabilities=_probability_curve(spark, "balanced", card),
        cubic_trend=lambda: frequency.polynomial_trend(curve),
        advice=lambda: _build_call_advice(examples, curve, card),
        peak_sides=frequency.compare_before_after_peak(curve),
        stop_points=frequency.reduction_thresholds(curve),
    )
    return release.read("findings")
