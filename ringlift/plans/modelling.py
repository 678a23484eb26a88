"""Jobs that train response models on the contacts and evaluate them on holdout data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ringlift.functions.sql import lookup
from ringlift.functions.values import format_quarter, to_quarter_index
from ringlift.layout import (
    FEATURES,
    LEAKAGE_COLUMN,
    NUMERIC_FEATURES,
    TARGET_COLUMN,
    TOP7_FEATURES,
    TOP12_FEATURES,
)
from ringlift.models import pca, selection
from ringlift.models.bayes import gaussian_bayes_probability
from ringlift.models.blend import BLEND_MODELS
from ringlift.models.boosting import fit_boosting
from ringlift.models.deep_trees import deep_tree_scores
from ringlift.models.logistic import (
    BALANCED,
    LogitSpec,
    LogitTrainer,
    fit_logit,
    fit_logits,
)
from ringlift.models.neighbours import nearest_neighbours, neighbour_votes
from ringlift.models.scorecard import probability_by_part
from ringlift.models.shallow_tree import ShallowTree, fit_shallow_tree
from ringlift.operators.columns import select_features
from ringlift.operators.decisions import classification_report, confusion_counts
from ringlift.operators.frames import aggregate, with_columns, project
from ringlift.operators.ranking import roc_auc
from ringlift.operators.splits import (
    holdout_rows,
    stratified_split,
    time_split,
    training_rows,
)
from ringlift.plans.inputs import (
    CONTACT_KEY,
    read_complete_contacts,
    read_split_contacts,
)
from ringlift.session import run_concurrently
from ringlift.sources.releases import new_release
from ringlift.sources.tables import read_labelled, require_column

RESPONSE_MODEL = BLEND_MODELS["all19"]
# Fraction of the exact search range covered by the approximate search. Gives about 97% neighbour recall.
ANN_SEARCH_EFFORT = 0.8

SPLIT_COLUMNS = (CONTACT_KEY, "label", "split")


def _publish_with_auc(scores: DataFrame, output_dir: str | None) -> DataFrame:
    """Publish scores with their training and test AUC. A gap between the two indicates overfitting."""
    with new_release(scores.sparkSession, output_dir) as release:
        release.save("auc", roc_auc(release.save("scores", scores), by=["split"]))
    return release.read("scores")


def _logit_scores(
    rows: DataFrame, spec: LogitSpec, key: str = CONTACT_KEY
) -> DataFrame:
    return project(
        rows,
        key,
        "label",
        "split",
        score=fit_logit(training_rows(rows), spec).probability(),
    )


def logit_all_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score contacts with the main response model, a class-balanced logistic regression on all features."""
    return _publish_with_auc(
        _logit_scores(read_split_contacts(spark, data_dir), RESPONSE_MODEL), output_dir
    )


def logit_feature_subset(
    spark: SparkSession, data_dir: str, features: Sequence[str] = TOP12_FEATURES
) -> DataFrame:
    """Score contacts with a class-balanced logistic regression on `features`, standardizing the numeric ones."""
    return _logit_scores(
        read_split_contacts(spark, data_dir),
        LogitSpec(features, positive_weight=BALANCED),
    )


def legacy_logit_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score legacy contacts with a class-balanced logistic regression, inferring the features from the schema."""
    contacts_df = read_labelled(spark, data_dir, "legacy_contacts")
    spec = LogitSpec(
        select_features(
            contacts_df, without=["legacy_id", LEAKAGE_COLUMN, TARGET_COLUMN]
        ),
        positive_weight=BALANCED,
    )
    return _publish_with_auc(
        _logit_scores(stratified_split(contacts_df, "legacy_id"), spec, "legacy_id"),
        output_dir,
    )


def gradient_boosting_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score contacts with gradient-boosted trees, which also capture feature interactions."""
    contacts_df = read_split_contacts(spark, data_dir)
    return _publish_with_auc(
        fit_boosting(training_rows(contacts_df), FEATURES).score(
            contacts_df, *SPLIT_COLUMNS
        ),
        output_dir,
    )


def gaussian_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score contacts with a Gaussian naive Bayes baseline on the top seven features."""
    contacts_df = read_split_contacts(spark, data_dir)
    return project(
        contacts_df,
        *SPLIT_COLUMNS,
        score=gaussian_bayes_probability(training_rows(contacts_df), TOP7_FEATURES),
    )


def fit_interpretable_tree(train_df: DataFrame) -> ShallowTree:
    """Fit an unweighted decision tree on the top seven features (max depth 6, at least 50 rows per leaf)."""
    return fit_shallow_tree(train_df, TOP7_FEATURES, max_depth=6, min_leaf=50)


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's leaf and that leaf's subscription rate from a shallow tree on the top seven features."""
    contacts_df = read_split_contacts(spark, data_dir)
    tree = fit_interpretable_tree(training_rows(contacts_df))
    return project(
        contacts_df, *SPLIT_COLUMNS, score=tree.probability(), leaf=tree.leaf()
    )


def balanced_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout contacts with a class-balanced decision tree on all features (max depth 30)."""
    contacts_df = read_split_contacts(spark, data_dir)
    scores_df = deep_tree_scores(
        training_rows(contacts_df), holdout_rows(contacts_df), CONTACT_KEY, FEATURES
    )
    return contacts_df.select(*SPLIT_COLUMNS).join(scores_df, CONTACT_KEY, "left")


def shallow_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract up to eight targeting rules of at most three conditions, each with its conversion rate and lift."""
    contacts_df = read_complete_contacts(spark, data_dir)
    return fit_shallow_tree(contacts_df, FEATURES, max_depth=3).rules(contacts_df)


def holdout_knn_votes(
    rows: DataFrame, features: Sequence[str], effort: float = 1.0
) -> DataFrame:
    """Compute the k-NN vote for each holdout contact from its ten nearest training contacts."""
    neighbours_df = nearest_neighbours(
        training_rows(rows), holdout_rows(rows), CONTACT_KEY, features, effort=effort
    )
    return neighbour_votes(neighbours_df, CONTACT_KEY)


def knn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout contacts with exact k-NN (k=10) on the top seven features."""
    contacts_df = read_split_contacts(spark, data_dir)
    scored_df = contacts_df.join(
        holdout_knn_votes(contacts_df, TOP7_FEATURES), CONTACT_KEY, "left"
    )
    return project(scored_df, *SPLIT_COLUMNS, "score", tenth_distance="farthest")


def approx_nearest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout contact's training neighbours and score from approximate k-NN (k=10) on all features."""
    contacts_df = read_split_contacts(spark, data_dir)
    scored_df = contacts_df.join(
        holdout_knn_votes(contacts_df, FEATURES, ANN_SEARCH_EFFORT), CONTACT_KEY, "left"
    )
    return scored_df.select(*SPLIT_COLUMNS, "neighbour_ids", "score")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the numeric features onto their first two principal components to inspect class separation."""
    projected_df = pca.pca_projection(
        read_complete_contacts(spark, data_dir, NUMERIC_FEATURES), NUMERIC_FEATURES
    )
    return projected_df.select(
        CONTACT_KEY, "label", "pc1", "pc2", "pc1_share", "pc2_share"
    )


def top7_model_scores(rows: DataFrame) -> DataFrame:
    """Return `(label, model, score)` for the holdout rows from four unweighted models on the top seven features."""
    train_df = training_rows(rows)
    test_df = holdout_rows(rows)
    votes_df, logistic_expr, tree_expr, bayes_expr = run_concurrently(
        rows.sparkSession,
        lambda: holdout_knn_votes(rows, TOP7_FEATURES),
        lambda: fit_logit(train_df, LogitSpec(TOP7_FEATURES)).probability(),
        lambda: fit_interpretable_tree(train_df).probability(),
        lambda: gaussian_bayes_probability(train_df, TOP7_FEATURES),
    )
    scores_df = project(
        test_df.join(votes_df, CONTACT_KEY, "left"),
        "label",
        logistic=logistic_expr,
        knn="score",
        tree=tree_expr,
        bayes=bayes_expr,
    )
    return scores_df.unpivot("label", None, "model", "score")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, k-NN, decision tree and naive Bayes on the same features and holdout set."""
    scores_df = top7_model_scores(read_split_contacts(spark, data_dir))
    return selection.compute_holdout_metrics(scores_df, by=["model"]).drop(
        "test_positives"
    )


def class_weight_sweep(
    spark: SparkSession, data_dir: str, features: Sequence[str] = TOP12_FEATURES
) -> DataFrame:
    """Measure recall at a fixed threshold for positive class weights from 1 to 5 and recommend a weight."""
    contacts_df = read_split_contacts(spark, data_dir)
    with LogitTrainer(training_rows(contacts_df), features) as trainer:
        return selection.class_weight_sweep(
            trainer, holdout_rows(contacts_df), features
        )


def cross_validated_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the main model's out-of-fold scores for the training contacts and publish the pooled metrics."""
    contacts_df = read_split_contacts(spark, data_dir)
    out_of_fold_df = selection.cross_val_scores(
        training_rows(contacts_df), CONTACT_KEY, RESPONSE_MODEL
    )
    with new_release(spark, output_dir) as release:
        scores_df = release.save(
            "scores", out_of_fold_df.select(*SPLIT_COLUMNS, "fold", "score")
        )
        release.save_all(
            auc=roc_auc(scores_df),
            report=classification_report(confusion_counts(scores_df)),
        )
    return release.read("scores").unionByName(
        holdout_rows(contacts_df).select(*SPLIT_COLUMNS), allowMissingColumns=True
    )


def duration_leak_benchmark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score contacts with and without call duration and publish how much the target leakage inflates test AUC."""
    contacts_df = read_split_contacts(spark, data_dir, [*FEATURES, LEAKAGE_COLUMN])
    specs = {
        "honest_score": LogitSpec(FEATURES),
        "leaky_score": LogitSpec([*FEATURES, LEAKAGE_COLUMN]),
    }
    scorecards = fit_logits(training_rows(contacts_df), specs)
    baseline_auc, leaky_auc = (
        f"max(auc) FILTER (WHERE model = '{name}')" for name in scorecards
    )
    with new_release(spark, output_dir) as release:
        scores_df = release.save(
            "scores",
            project(
                contacts_df,
                *SPLIT_COLUMNS,
                **{
                    name: scorecard.probability()
                    for name, scorecard in scorecards.items()
                },
            ),
        )
        auc_df = roc_auc(
            holdout_rows(scores_df).unpivot(
                "label", list(scorecards), "model", "score"
            ),
            by=["model"],
        )
        release.save(
            "auc",
            aggregate(
                auc_df,
                [],
                honest_auc=baseline_auc,
                leaky_auc=leaky_auc,
                gap=f"{leaky_auc} - {baseline_auc}",
            ),
        )
    return release.read("scores")


def time_split_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run out-of-time validation: train on earlier months and score the latest ones, as in production."""
    require_column(spark, data_dir, "called_at")
    contacts_df = time_split(read_complete_contacts(spark, data_dir), "called_at")
    scorecard = fit_logit(
        training_rows(contacts_df), LogitSpec(FEATURES, positive_weight=BALANCED)
    )
    month_expr = "date_format(called_at, 'yyyy-MM')"
    predictions_df = project(
        holdout_rows(contacts_df),
        CONTACT_KEY,
        call_month=month_expr,
        label="label",
        score=scorecard.probability(),
    )
    with new_release(spark, output_dir) as release:
        scores_df = release.save("scores", predictions_df)
        release.save_all(
            summary=roc_auc(scores_df).withColumn(
                "first_test_month", scores_df.selectExpr("min(call_month)").scalar()
            ),
            report=classification_report(confusion_counts(scores_df)),
        )
    return release.read("scores")


def quarterly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's AUC with a model trained on all prior quarters (expanding window).

    All quarterly models are trained in the same passes over the data.
    """
    require_column(spark, data_dir, "called_at")
    contacts_df = with_columns(
        read_complete_contacts(spark, data_dir), period=to_quarter_index("called_at")
    )
    with LogitTrainer(contacts_df, TOP7_FEATURES, part="period") as trainer:
        train_periods = {
            period: trainer.parts[:index] for index, period in enumerate(trainer.parts)
        }
        train_periods = {
            period: parts
            for period, parts in train_periods.items()
            if all(trainer.class_sizes(parts))
        }
        scorecards = trainer.fit(
            {
                period: LogitSpec(TOP7_FEATURES, positive_weight=BALANCED, parts=parts)
                for period, parts in train_periods.items()
            }
        )
    train_count_expr = lookup(
        "period",
        {
            period: sum(trainer.class_sizes(parts))
            for period, parts in train_periods.items()
        },
    )
    return project(
        roc_auc(
            with_columns(contacts_df, score=probability_by_part("period", scorecards)),
            by=["period"],
        ),
        quarter=format_quarter("period"),
        train_rows=f"bigint({train_count_expr})",
        test_rows="positives + negatives",
        test_positives="positives",
        test_auc="auc",
    )
