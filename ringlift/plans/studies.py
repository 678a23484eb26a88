"""Modelling studies. Each fits all its models on the same dataset and publishes its tables as one release."""

from pyspark.sql import DataFrame, SparkSession

from ringlift.functions.sql import literal
from ringlift.functions.values import apply_threshold, format_month, to_month_index
from ringlift.layout import ECONOMIC_INDICATORS, FEATURES
from ringlift.models import selection
from ringlift.models.bayes import gaussian_bayes_probability
from ringlift.models.boosting import fit_boosting
from ringlift.models.deep_trees import deep_tree_scores
from ringlift.models.logistic import LogitSpec, LogitTrainer, fit_logit
from ringlift.models.permutation import permutation_accuracy
from ringlift.models.scorecard import build_term_table
from ringlift.operators.decisions import (
    classification_report,
    confusion_counts,
    confusion_matrix,
    threshold_sweep,
)
from ringlift.operators.frames import (
    aggregate,
    with_columns,
    project,
    with_group_aggregate,
)
from ringlift.operators.ordering import top_k
from ringlift.operators.profile import class_distribution
from ringlift.operators.ranking import (
    CALL_CAPACITY,
    capacity_cutoff,
    decile_lift,
    roc_auc,
    roc_curve,
)
from ringlift.operators.splits import holdout_rows, training_rows
from ringlift.plans import features, modelling
from ringlift.plans.evaluation import SWEPT_THRESHOLDS_PCT
from ringlift.plans.inputs import (
    CONTACT_KEY,
    read_complete_contacts,
    read_split_contacts,
)
from ringlift.plans.profiling import feature_defaults
from ringlift.session import checkpoint, run_concurrently
from ringlift.sources.releases import Release, new_release, publish
from ringlift.sources.tables import read_labelled, require_column

_TARGETING_MODELS = ("logistic", "knn", "tree", "bayes")


def _save_model_reports(
    release: Release, scores: DataFrame, threshold: float = 0.5, strict: bool = False
) -> None:
    """Save the AUC, classification report and confusion matrix for each `model` in the holdout scores."""
    counts = checkpoint(confusion_counts(scores, ["model"], threshold, strict))
    release.save_all(
        model_auc=roc_auc(scores, by=["model"]),
        model_reports=classification_report(counts),
        model_confusion=confusion_matrix(counts),
    )


def _targeting_scores(rows: DataFrame) -> DataFrame:
    """Return the holdout contacts with a `<model>_score` column for each of the four models trained on all features."""
    train = training_rows(rows)
    test = holdout_rows(rows)
    knn_scores, tree_scores, logistic_expr, bayes_expr = run_concurrently(
        rows.sparkSession,
        lambda: checkpoint(
            project(
                modelling.holdout_knn_votes(rows, FEATURES),
                CONTACT_KEY,
                knn_score="score",
            )
        ),
        lambda: project(
            deep_tree_scores(train, test, CONTACT_KEY, FEATURES),
            CONTACT_KEY,
            tree_score="score",
        ),
        lambda: fit_logit(train, modelling.RESPONSE_MODEL).probability(),
        lambda: gaussian_bayes_probability(train, FEATURES),
    )
    scored = project(
        test,
        *modelling.SPLIT_COLUMNS,
        logistic_score=logistic_expr,
        bayes_score=bayes_expr,
    )
    joined = scored.join(knn_scores, CONTACT_KEY, "left").join(
        tree_scores, CONTACT_KEY, "left"
    )
    return checkpoint(
        joined.select(
            *modelling.SPLIT_COLUMNS, *(f"{model}_score" for model in _TARGETING_MODELS)
        )
    )


def response_targeting_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capacity: float = CALL_CAPACITY,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify holdout contacts as high or low response with four models, and select the contacts to call.

    Both flags use the logistic score: `high_response` if above the threshold, and `called` if within capacity.
    """
    contacts = read_split_contacts(spark, data_dir)

    def save_holdout() -> None:
        scores = _targeting_scores(contacts)
        scores_by_model = project(
            scores, "label", **{model: f"{model}_score" for model in _TARGETING_MODELS}
        )
        logistic_scores = project(scores, "label", score="logistic_score")
        cutoff = (
            release.save(
                "capacity", capacity_cutoff(logistic_scores, capacity=capacity)
            )
            .first()
            .cutoff
        )
        predictions = with_columns(
            scores,
            high_response=apply_threshold("logistic_score", threshold, strict=True),
            called=f"logistic_score >= {literal(cutoff)}",
        )
        all_contacts = predictions.unionByName(
            training_rows(contacts).select(*modelling.SPLIT_COLUMNS),
            allowMissingColumns=True,
        )
        release.save_all(
            scores=all_contacts, decile_lift=lambda: decile_lift(logistic_scores)
        )
        _save_model_reports(
            release,
            scores_by_model.unpivot("label", None, "model", "score"),
            threshold,
            strict=True,
        )

    def save_cross_validation() -> None:
        scored = selection.cross_val_scores(
            training_rows(contacts), CONTACT_KEY, modelling.RESPONSE_MODEL
        )
        scores = checkpoint(scored.select("label", "score"))
        release.save_all(
            class_counts=class_distribution(contacts, by=["split"]),
            cross_validation_auc=roc_auc(scores),
            cross_validation_report=classification_report(confusion_counts(scores)),
        )

    with new_release(spark, output_dir) as release:
        run_concurrently(spark, save_holdout, save_cross_validation)
    return release.read("scores")


def feature_selection_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate features by correlation, mutual information, two tree ensembles and recursive feature elimination.

    The release also reports model performance on the resulting feature subsets.
    """
    contacts = read_split_contacts(spark, data_dir)

    def save_rankings() -> None:
        results = features.FeatureSelectionResults(contacts)
        release.save_all(
            features=results.by_feature().drop("survived_until"),
            best_by_information=top_k(
                results.information, ["-information", "feature", "value"], 10
            ),
            best_by_forest=top_k(results.forest, ["position"], 10),
            best_by_boosting=top_k(results.boosting, ["position"], 10),
            kept_indicators=results.elimination.filter("dropped_in_round IS NULL"),
            **features.evaluate_top_boosting_features(contacts, results.boosting),
        )

    def save_subset_evaluations() -> None:
        scores = checkpoint(modelling.top7_model_scores(contacts))
        _save_model_reports(release, scores)
        release.save_all(
            model_thresholds=threshold_sweep(
                scores, SWEPT_THRESHOLDS_PCT, by=["model"]
            ),
            model_roc=lambda: roc_curve(scores, by=["model"]),
            feature_sets=lambda: features.compare_feature_sets(contacts),
            principal_components=lambda: modelling.pca_projection(spark, data_dir),
        )

    with new_release(spark, output_dir) as release:
        run_concurrently(spark, save_rankings, save_subset_evaluations)
    return release.read("features")


def compact_model_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank features by permutation importance, evaluate a top-k model for several k, and select the best.

    The selected model is published with the feature defaults for use by `scoring.score_with_selected_model`.
    """
    contacts = read_split_contacts(spark, data_dir)
    train = training_rows(contacts)
    test = holdout_rows(contacts)

    def save_logistic_models() -> None:
        with LogitTrainer(train, FEATURES) as trainer:
            compact_model = selection.top_k_sweep(trainer, test, CONTACT_KEY, FEATURES)
            accuracy_drops = permutation_accuracy(
                test, CONTACT_KEY, compact_model.full_card, FEATURES
            )
            release.save_all(
                sweep=compact_model.sweep,
                logistic_auc=roc_auc(
                    with_columns(contacts, score=compact_model.full_card.probability()),
                    by=["split"],
                ),
                permutation_auc=compact_model.ranking,
                permutation_accuracy=accuracy_drops,
                segment_lift=lambda: features.lift_of_important_features(
                    read_labelled(spark, data_dir), accuracy_drops
                ),
                terms=build_term_table(spark, {"selected": compact_model.card}),
                features=lambda: feature_defaults(spark, data_dir),
                test_report=classification_report(
                    confusion_counts(
                        with_columns(test, score=compact_model.card.probability())
                    )
                ),
                weight_sweep=lambda: selection.class_weight_sweep(
                    trainer, test, compact_model.features
                ),
            )

    def save_boosted_model() -> None:
        boosted_model = fit_boosting(train, FEATURES)
        release.save_all(
            boosting_auc=roc_auc(
                boosted_model.score(contacts, "split", "label"), by=["split"]
            ),
            boosting_importance=top_k(
                boosted_model.importance(spark), ["position"], 20
            ),
        )

    with new_release(spark, output_dir) as release:
        run_concurrently(spark, save_logistic_models, save_boosted_model)
    return release.read("sweep")


def campaign_timing_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate subscriptions and economic indicators by month, and flag favourable months from the indicators alone.

    A month is `favourable` if an unweighted logistic model on the five indicators predicts a rate above the base
    rate. Contacts with a missing indicator are excluded. Publishes `months` and the model's `coefficients`.
    """
    require_column(spark, data_dir, "called_at")
    contacts = read_complete_contacts(spark, data_dir, ECONOMIC_INDICATORS)
    scorecard = fit_logit(contacts, LogitSpec(ECONOMIC_INDICATORS))
    agg_exprs = {
        "total": "count(*)",
        "yes_count": "count_if(label = 1)",
        "conversion_rate": "count_if(label = 1) / count(*)",
        **{
            f"mean_{indicator}": f"avg({indicator})"
            for indicator in ECONOMIC_INDICATORS
        },
        "expected_rate": f"avg({scorecard.probability()})",
    }
    monthly_stats = checkpoint(
        aggregate(
            with_columns(contacts, period=to_month_index("called_at")),
            ["period"],
            **agg_exprs,
        )
    )
    stats_with_base_rate = with_group_aggregate(
        monthly_stats, [], "base_rate", "sum(yes_count) / sum(total)"
    )
    flagged_months = with_columns(
        stats_with_base_rate,
        call_month=format_month("period"),
        favourable="expected_rate > base_rate",
    )
    return publish(
        spark,
        output_dir,
        months=flagged_months.select("call_month", *agg_exprs, "favourable"),
        coefficients=build_term_table(spark, {"economy": scorecard}).drop(
            "model", "category"
        ),
    ).read("months")
