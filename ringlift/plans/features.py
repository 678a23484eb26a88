"""Feature importance and feature selection jobs for predicting subscriptions."""

from pyspark.sql import DataFrame, SparkSession

from ringlift.functions.sql import lookup
from ringlift.layout import FEATURES, MANUAL5_FEATURES, NUMERIC_FEATURES, TOP7_FEATURES
from ringlift.models import deep_trees, permutation, selection
from ringlift.models.boosting import fit_boosting
from ringlift.models.logistic import BALANCED, LogitSpec, fit_logit, fit_logits
from ringlift.operators import segments
from ringlift.operators.correlation import target_correlation
from ringlift.operators.decisions import classification_report, confusion_counts
from ringlift.operators.frames import aggregate, with_columns, project, create_small_df
from ringlift.operators.ordering import with_row_number
from ringlift.operators.ranking import roc_curve
from ringlift.operators.splits import holdout_rows, training_rows
from ringlift.plans.inputs import (
    CONTACT_KEY,
    read_complete_contacts,
    read_split_contacts,
    stored_scorecards,
)
from ringlift.plans.profiling import MIN_SEGMENT
from ringlift.session import checkpoint, run_concurrently
from ringlift.sources.releases import publish
from ringlift.sources.tables import read_labelled

FEATURE_SETS = {"top7": TOP7_FEATURES, "all19": FEATURES, "manual5": MANUAL5_FEATURES}
NUM_LIFT_FEATURES = 6
SHORTLIST_SIZE = 7
# Boosting-based selection picks SELECTED_FEATURES columns from the top SELECTED_SLOTS feature vector slots.
SELECTED_FEATURES, SELECTED_SLOTS = 10, 60


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each feature value by its mutual information with the label."""
    information_df = segments.mutual_information(
        read_complete_contacts(spark, data_dir), FEATURES
    )
    return with_row_number(information_df, ["-information", "feature", "value"])


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the encoded features by random forest importance (200 trees, max depth 30)."""
    return deep_trees.forest_importance(
        training_rows(read_split_contacts(spark, data_dir)), FEATURES
    )


def boosting_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the encoded features by gradient boosting importance (100 trees)."""
    return fit_boosting(
        training_rows(read_split_contacts(spark, data_dir)), FEATURES
    ).importance(spark)


def recursive_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recursive feature elimination with logistic regression.

    Returns each indicator's elimination round and the coefficients of the remaining five.
    """
    return selection.recursive_feature_elimination(
        read_complete_contacts(spark, data_dir), FEATURES
    )


def permutation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance (accuracy drop) for the stored all-feature scorecard."""
    scorecard = stored_scorecards(spark, data_dir)["all19"]
    return permutation.permutation_accuracy(
        read_complete_contacts(spark, data_dir), CONTACT_KEY, scorecard, FEATURES
    )


def permutation_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance (AUC drop) for the stored all-feature scorecard."""
    scorecard = stored_scorecards(spark, data_dir)["all19"]
    return permutation.permutation_auc(
        read_complete_contacts(spark, data_dir), CONTACT_KEY, scorecard, FEATURES
    )


def lift_of_important_features(
    contacts: DataFrame, accuracy_drops: DataFrame
) -> DataFrame:
    """Compute segment lift for the features with the highest permutation importance by accuracy."""
    top_features = selection.importance_rollup(
        accuracy_drops, "mean_drop", NUM_LIFT_FEATURES
    )
    # If no feature is important, use a placeholder so the empty result still has the expected schema.
    lift_df = segments.segment_lift(
        contacts, list(top_features) or FEATURES[:1], MIN_SEGMENT
    )
    top_lift_df = with_columns(
        lift_df, importance=f"double({lookup('feature', top_features)})"
    ).filter("importance IS NOT NULL")
    return top_lift_df.select(
        "feature", "value", "importance", "total", "conversion", "lift"
    )


def important_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment lift for the six most important features of a class-balanced response model."""
    contacts_df = read_split_contacts(spark, data_dir)
    scorecard = fit_logit(
        training_rows(contacts_df), LogitSpec(FEATURES, positive_weight=BALANCED)
    )
    accuracy_drops_df = permutation.permutation_accuracy(
        holdout_rows(contacts_df), CONTACT_KEY, scorecard, FEATURES
    )
    return lift_of_important_features(read_labelled(spark, data_dir), accuracy_drops_df)


def compare_feature_sets(rows: DataFrame) -> DataFrame:
    """Compute the test AUC of an unweighted logistic regression on each of the `FEATURE_SETS`."""
    scorecards = fit_logits(
        training_rows(rows),
        {name: LogitSpec(features) for name, features in FEATURE_SETS.items()},
    )
    scores_df = selection.score_variants(holdout_rows(rows), "feature_set", scorecards)
    count_expr = lookup(
        "feature_set", {name: len(features) for name, features in FEATURE_SETS.items()}
    )
    metrics_df = with_columns(
        selection.compute_holdout_metrics(scores_df, by=["feature_set"]),
        feature_count=count_expr,
    )
    return metrics_df.select(
        "feature_set", "feature_count", "test_rows", "test_positives", "test_auc"
    )


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top seven features against all features and against five manually selected ones."""
    return compare_feature_sets(read_split_contacts(spark, data_dir))


def evaluate_top_boosting_features(
    rows: DataFrame, importance: DataFrame
) -> dict[str, DataFrame]:
    """Fit a logistic regression on the source columns of the top-ranked boosting slots.

    Returns the selected features, the test classification report and the test ROC curve.
    """
    selected = selection.features_by_best_slot(
        importance, SELECTED_SLOTS, SELECTED_FEATURES, fallback=["poutcome"]
    )
    scorecard = fit_logit(training_rows(rows), LogitSpec(list(selected)))
    scores_df = checkpoint(
        project(holdout_rows(rows), "label", score=scorecard.probability())
    )
    metrics_df = selection.compute_holdout_metrics(scores_df).select(
        "test_rows", "test_positives", "test_auc"
    )
    metrics = metrics_df.first()
    feature_rows = [
        (position, *entry, *metrics)
        for position, entry in enumerate(selected.items(), start=1)
    ]
    schema = (
        f"position int, feature string, best_slot_rank int, {metrics_df.schema.toDDL()}"
    )
    return {
        "selected_features": create_small_df(rows.sparkSession, feature_rows, schema),
        "selected_report": classification_report(
            confusion_counts(scores_df, strict=True)
        ),
        "selected_roc": roc_curve(scores_df),
    }


def importance_selected_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the top ten features by boosting importance and evaluate a logistic regression on them."""
    contacts_df = read_split_contacts(spark, data_dir)
    importance_df = fit_boosting(training_rows(contacts_df), FEATURES).importance(spark)
    return publish(
        spark, output_dir, **evaluate_top_boosting_features(contacts_df, importance_df)
    ).read("selected_features")


class FeatureSelectionResults:
    """Results of five feature selection methods on split contacts. The ensembles are fit on training rows only."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        train_df = training_rows(rows)
        (
            self.boosting,
            self.elimination,
            self.forest,
            self.information,
            self.correlation,
        ) = run_concurrently(
            spark,
            lambda: fit_boosting(train_df, FEATURES).importance(spark),
            lambda: selection.recursive_feature_elimination(rows, FEATURES),
            lambda: deep_trees.forest_importance(train_df, FEATURES),
            lambda: checkpoint(segments.mutual_information(rows, FEATURES)),
            lambda: checkpoint(target_correlation(rows, NUMERIC_FEATURES)),
        )

    def by_feature(self) -> DataFrame:
        """Aggregate to one row per feature. `survived_until` is the last elimination round that included it."""
        combined_df = self.correlation.select("feature", "correlation")
        for method_df in (
            self.information.select("feature", "information"),
            project(self.forest, "feature", forest="importance"),
            project(self.boosting, "feature", boosting="importance"),
            project(
                self.elimination,
                "feature",
                left_in="nvl(dropped_in_round, double('inf'))",
            ),
        ):
            combined_df = combined_df.unionByName(method_df, allowMissingColumns=True)
        return aggregate(
            combined_df,
            ["feature"],
            correlation="max(correlation)",
            best_information="max(information)",
            forest_share="sum(forest)",
            boosting_share="sum(boosting)",
            kept_indicators="int(count_if(left_in = double('inf')))",
            survived_until="max(left_in)",
        )


def consensus_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order all features by mean rank across five selection methods; the top seven are `shortlisted`."""
    methods = {
        "correlation": "abs(correlation)",
        "information": "best_information",
        "forest": "forest_share",
        "boosting": "boosting_share",
        "elimination": "survived_until",
    }
    results = FeatureSelectionResults(read_split_contacts(spark, data_dir))
    return selection.consensus_ranking(results.by_feature(), methods, SHORTLIST_SIZE)
