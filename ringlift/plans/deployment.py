"""Production model jobs: call sheet delivery, retraining, A/B testing and input drift monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ringlift.functions.sql import literal
from ringlift.functions.values import (
    apply_threshold,
    encode_label,
    is_finite,
    format_month,
    to_month_index,
    to_yes_no,
)
from ringlift.layout import FEATURES, TARGET_COLUMN, TOP7_FEATURES
from ringlift.models.blend import BLEND_MODELS
from ringlift.models.logistic import fit_logits
from ringlift.models.promotion import (
    ChampionChallenger,
    decide_promotions,
    score_model_pairs,
)
from ringlift.models.scorecard import (
    NEUTRAL_SCORECARD,
    build_term_table,
    build_weight_table,
)
from ringlift.operators.columns import drop_incomplete_rows
from ringlift.operators.defaults import FeatureDefaults
from ringlift.operators.drift import DriftBaseline
from ringlift.operators.experiments import (
    CONTROL,
    assign_arms,
    select_top_priority_calls,
    compare_arms,
)
from ringlift.operators.frames import aggregate, with_columns, project, create_small_df
from ringlift.operators.joins import join_lookup
from ringlift.operators.profile import feature_defaults
from ringlift.operators.ranking import CALL_CAPACITY, with_call_order
from ringlift.operators.splits import SEED
from ringlift.plans import inputs
from ringlift.plans.inputs import CONTACT_KEY
from ringlift.plans.intake import load_accepted_uploads
from ringlift.plans.modelling import fit_interpretable_tree
from ringlift.session import checkpoint, run_concurrently
from ringlift.sources.contact_store import upsert_reports
from ringlift.sources.releases import new_release, publish
from ringlift.sources.scored_csv import with_sheet_names, write_call_sheets
from ringlift.sources.tables import read_table, require_column

# The tree isn't class-balanced, so the threshold is about twice the base conversion rate.
CALL_SHEET_THRESHOLD = 0.2

_DECISION_SCHEMA = (
    "model string, test_month string, training_rows bigint, test_rows bigint, "
    "stored_auc double, new_auc double, promoted boolean"
)


def deliver_call_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
    threshold: float = CALL_SHEET_THRESHOLD,
    capacity: float = CALL_CAPACITY,
) -> DataFrame:
    """Score uploaded files with the interpretable decision tree, and write each accepted one as a ranked call sheet.

    A call is recommended if its score reaches `threshold` and ranks in the top `capacity` fraction of its file. The
    release contains the CSV files under `sheets`, each file's validation status, and the first 50 invalid cells of
    each invalid file. Returns the sheet, recommendation, score and call order of each delivered line.
    """
    with new_release(spark, output_dir) as release:
        accepted, tree, defaults = run_concurrently(
            spark,
            lambda: load_accepted_uploads(spark, data_dir, files, release),
            lambda: fit_interpretable_tree(
                inputs.read_complete_contacts(spark, data_dir)
            ),
            lambda: FeatureDefaults.fit(
                read_table(spark, data_dir, "contacts"), TOP7_FEATURES
            ),
        )
        imputed = with_columns(
            accepted.filter("is_data"),
            **{feature: defaults.filled_cell(feature) for feature in TOP7_FEATURES},
        )
        scored = project(
            imputed, "file_id", "line_no", "full_line", score=tree.probability()
        )
        ranked = with_call_order(scored, ["-score", "line_no"], ["file_id"], capacity)
        is_recommended = (
            f"within_capacity AND nvl({apply_threshold('score', threshold)}, FALSE)"
        )
        calls = checkpoint(
            with_sheet_names(
                with_columns(ranked, recommended=to_yes_no(is_recommended))
            )
        )
        recommendations = calls.select(
            "file_id", "line_no", "sheet", "recommended", "score", "call_order"
        )
        run_concurrently(
            spark,
            lambda: release.save("calls", recommendations),
            lambda: write_call_sheets(
                calls, accepted.filter("line_no = 1"), release.location("sheets")
            ),
        )
    return release.read("calls")


def refresh_scoring_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Retrain the scoring models with the new call reports, and promote those with a better AUC on the latest month.

    Champion models are loaded from `models_dir`, which may be this job's own output directory, or else from the data
    directory's `scorecards`. The release contains the `decisions` and the selected models as a new `scorecards` table,
    so scoring jobs can use it as their `models_dir`. Returns the champion and challenger scores per model for each
    contact in that month.
    """
    require_column(spark, data_dir, "called_at")
    merged = upsert_reports(
        read_table(spark, data_dir, "contacts"),
        read_table(spark, data_dir, "contact_feed"),
    )
    labelled = project(
        merged,
        CONTACT_KEY,
        *FEATURES,
        label=encode_label(TARGET_COLUMN),
        period=to_month_index("called_at"),
    )
    contacts, champions = run_concurrently(
        spark,
        lambda: checkpoint(labelled),
        lambda: inputs.stored_scorecards(spark, data_dir, models_dir),
    )
    complete_contacts = drop_incomplete_rows(contacts, FEATURES)
    latest_period, *split_summary = aggregate(
        aggregate(complete_contacts, ["period"], total="count(*)"),
        [],
        latest="max(period)",
        test_month=format_month("max(period)"),
        training_rows="nvl(sum(total) - max_by(total, period), 0)",
        test_rows="nvl(max_by(total, period), 0)",
    ).first()

    challengers = fit_logits(
        complete_contacts.filter(f"period < {literal(latest_period)}"), BLEND_MODELS
    )
    model_pairs = {
        name: ChampionChallenger(
            champions.get(name, NEUTRAL_SCORECARD), card.on_raw_values()
        )
        for name, card in challengers.items()
    }
    scores = checkpoint(
        score_model_pairs(
            complete_contacts.filter(f"period = {literal(latest_period)}"),
            CONTACT_KEY,
            model_pairs,
        )
    )
    decisions_by_model = decide_promotions(scores, model_pairs)
    selected_models = champions | {
        name: pair.new if decisions_by_model[name].promoted else pair.stored
        for name, pair in model_pairs.items()
    }
    decision_rows = [
        (name, *split_summary, *decision, decision.promoted)
        for name, decision in decisions_by_model.items()
    ]
    decisions = create_small_df(spark, decision_rows, _DECISION_SCHEMA)
    return publish(
        spark,
        output_dir,
        scores=scores.join(
            broadcast(decisions.select("model", "stored_auc", "new_auc", "promoted")),
            "model",
        ),
        decisions=decisions,
        scorecards=build_weight_table(spark, selected_models),
        terms=build_term_table(spark, selected_models),
        features=lambda: feature_defaults(contacts, FEATURES),
    ).read("scores")


def targeting_ab_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    capacity: float = CALL_CAPACITY,
    seed: int = SEED,
) -> DataFrame:
    """Run an offline A/B test of the all-features model against each dialer's own scores.

    The complete contacts that a dialer scored are randomly split in half. Control is ranked by the dialer and
    treatment by the model, and each arm calls its top `capacity` fraction. The release contains one row per dialer
    in `experiments`. Returns every contact's arm and whether it was called, with its experiment's uplift and z-score.
    """
    card = inputs.stored_scorecards(spark, data_dir, models_dir).get(
        "all19", NEUTRAL_SCORECARD
    )
    contacts = project(
        inputs.read_complete_contacts(spark, data_dir),
        CONTACT_KEY,
        "label",
        modelled=card.probability(),
    )
    dialer_scores = read_table(spark, data_dir, "dialer_scores").filter(
        is_finite("score")
    )
    assignments = assign_arms(
        checkpoint(dialer_scores.join(contacts, CONTACT_KEY)),
        CONTACT_KEY,
        ["model"],
        seed,
    )
    candidates = project(
        assignments,
        "model",
        CONTACT_KEY,
        "label",
        "arm",
        priority=f"IF(arm = {literal(CONTROL)}, score, modelled)",
    )
    calls = checkpoint(
        select_top_priority_calls(candidates, CONTACT_KEY, ["model"], capacity, seed)
    )
    with new_release(spark, output_dir) as release:
        experiments = release.save("experiments", compare_arms(calls, ["model"]))
        release.save(
            "calls",
            join_lookup(
                calls, experiments.select("model", "uplift", "z_score"), "model"
            ),
        )
    return release.read("calls")


def batch_drift_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report feature drift for each prospect batch against the contacts baseline, without needing its labels.

    As a rule of thumb, a population stability index (`psi`) below 0.1 is stable and one above 0.25 indicates
    significant drift. Sampling noise inflates it for small batches.
    """
    baseline = DriftBaseline(read_table(spark, data_dir, "contacts"), FEATURES)
    drift = baseline.drift(read_table(spark, data_dir, "prospects"), "batch_id")
    return publish(spark, output_dir, drift=drift).read("drift")
