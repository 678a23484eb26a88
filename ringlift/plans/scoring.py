"""Score prospects, uploaded files and what-if scenarios, and publish call recommendations."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ringlift.functions.sql import literal
from ringlift.functions.values import apply_threshold, truncate, to_yes_no
from ringlift.layout import (
    CALL_COUNT_COLUMN,
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
)
from ringlift.models.blend import (
    BLEND_MODELS,
    DECISIONS,
    SCORES,
    TOP7_PRESET,
    TOP12_PRESET,
    Preset,
)
from ringlift.models.logistic import LogitTrainer, fit_logits
from ringlift.models.scorecard import load_scorecards, build_term_table
from ringlift.models.selection import CompactModel, top_k_sweep
from ringlift.operators import frequency
from ringlift.operators.defaults import FeatureDefaults
from ringlift.operators.frames import with_columns, project
from ringlift.operators.joins import join_lookup
from ringlift.operators.ranking import CALL_CAPACITY, with_call_order
from ringlift.operators.splits import holdout_rows, training_rows
from ringlift.operators.validation import validate_batches
from ringlift.plans import inputs
from ringlift.plans.intake import load_accepted_uploads
from ringlift.plans.profiling import feature_defaults
from ringlift.session import checkpoint, run_concurrently
from ringlift.sources.releases import latest_release, new_release, publish
from ringlift.sources.scored_csv import (
    read_scored_csv,
    write_scored_csv,
    write_scored_files,
)
from ringlift.sources.tables import read_labelled, read_table, with_sheet_row

# Decision threshold for the standalone compact model, set low to favour recall.
SELECTED_MODEL_THRESHOLD = 0.2


def train_blend_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the models of both presets and publish their terms with each feature's kind, default and options.

    Scoring jobs that use this output directory as `models_dir` do not need the training table.
    """

    def fit_model_terms() -> DataFrame:
        return build_term_table(
            spark,
            fit_logits(
                training_rows(inputs.read_split_contacts(spark, data_dir)), BLEND_MODELS
            ),
        )

    return publish(
        spark,
        output_dir,
        terms=fit_model_terms,
        features=lambda: feature_defaults(spark, data_dir),
    ).read("terms")


def score_upload_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
    models_dir: str | None = None,
    threshold: float = TOP7_PRESET.full_threshold,
) -> DataFrame:
    """Validate uploaded files and write each accepted file with scores and a call recommendation.

    A call is recommended when the combined score is at least `threshold`. The release contains the CSV files
    under `scored_files`, each file's validation result, and the first 50 invalid cells of each invalid file.
    Returns the scores by file and line.
    """
    with new_release(spark, output_dir) as release:
        accepted_lines, blender = run_concurrently(
            spark,
            lambda: load_accepted_uploads(spark, data_dir, files, release),
            lambda: inputs.load_or_train_blender(
                spark, data_dir, TOP7_PRESET, models_dir
            ),
        )
        preset = replace(TOP7_PRESET, full_threshold=threshold)
        scored = with_columns(
            blender.score_cells(accepted_lines.filter("is_data"), [preset]),
            recommended=to_yes_no("recommended"),
        )
        scored = checkpoint(
            scored.select("file_id", "line_no", "recommended", *SCORES, "full_line")
        )
        run_concurrently(
            spark,
            lambda: release.save("scores", scored.drop("full_line")),
            lambda: write_scored_files(
                scored,
                accepted_lines.filter("line_no = 1"),
                SCORES,
                release.location("scored_files"),
            ),
        )
    return release.read("scores")


def _run_what_if(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    models_dir: str | None,
    preset: Preset,
) -> DataFrame:
    scenarios = read_table(spark, data_dir, "scenarios").filter(
        f"form = {literal(preset.name)}"
    )
    scored = inputs.load_or_train_blender(
        spark, data_dir, preset, models_dir
    ).score_scenarios(scenarios, "scenario_id", preset)
    return publish(spark, output_dir, scenarios=scored).read("scenarios")


def what_if_top7(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score scenarios with a call count and seven numeric features. Invalid rows get an error without failing the job."""
    return _run_what_if(spark, data_dir, output_dir, models_dir, TOP7_PRESET)


def what_if_top12(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score scenarios with a call count and twelve mixed-type features, using the `TOP12_PRESET` thresholds."""
    return _run_what_if(spark, data_dir, output_dir, models_dir, TOP12_PRESET)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's typed model inputs, imputing missing values with the contacts' medians and modes."""
    defaults = inputs.compute_contact_defaults(spark, data_dir)
    impute_exprs = {feature: defaults.filled_cell(feature) for feature in FEATURES}
    imputed = project(
        read_table(spark, data_dir, "prospects"), "prospect_id", **impute_exprs
    )
    call_count_expr = f"IF({CALL_COUNT_COLUMN} < {literal(2.0**63)}, {defaults.whole_count(CALL_COUNT_COLUMN, CALL_COUNT_COLUMN)}, {truncate(defaults.value(CALL_COUNT_COLUMN))})"
    return with_columns(imputed, call_count=f"bigint({call_count_expr})")


def blend_scorecards(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return each prospect's scores and decisions under both presets, using stored models."""
    blender = inputs.load_blender(spark, data_dir, models_dir)
    scored = blender.score_cells(
        read_table(spark, data_dir, "prospects"), [TOP7_PRESET, TOP12_PRESET]
    )
    return scored.select("prospect_id", "preset", *SCORES, *DECISIONS)


def _score_valid_batches(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the scored prospects of batches with no invalid cells, and the validation results of rejected batches."""
    prospects = read_table(spark, data_dir, "prospects")

    def validate() -> tuple[DataFrame, DataFrame]:
        rules = inputs.input_rules(spark, data_dir)
        validation_results = checkpoint(
            validate_batches(with_sheet_row(prospects), rules, "batch_id", "sheet_row")
        )
        return (
            join_lookup(
                prospects,
                validation_results.filter("accepted").select("batch_id"),
                "batch_id",
            ),
            validation_results,
        )

    (valid_prospects, validation_results), blender = run_concurrently(
        spark, validate, lambda: inputs.load_blender(spark, data_dir, models_dir)
    )
    return blender.score_cells(valid_prospects), validation_results.filter(
        "NOT accepted"
    ).drop("accepted")


def write_scored_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Write each valid batch as CSV with its scores and unmodified input values, and return the written rows."""
    scored, rejected = _score_valid_batches(spark, data_dir, models_dir)
    input_columns = read_table(spark, data_dir, "prospects").columns
    output = with_columns(scored, recommended=to_yes_no("recommended")).select(
        "recommended", *input_columns, *SCORES
    )
    with new_release(spark, output_dir) as release:
        run_concurrently(
            spark,
            lambda: write_scored_csv(
                output, release.location("batches"), "batch_id", "row_pos"
            ),
            lambda: release.save("rejected_batches", rejected),
        )
    return read_scored_csv(spark, release.location("batches"), output.schema)


def ranked_call_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    capacity: float = CALL_CAPACITY,
) -> DataFrame:
    """Rank the prospects of valid batches in call order and flag those within capacity.

    Excludes prospects who have reached the call count at which the conversion rate falls to half its peak.
    """
    curve = frequency.conversion_curve(
        read_labelled(spark, data_dir), CALL_COUNT_COLUMN
    )
    (scored, rejected), stop_rules = run_concurrently(
        spark,
        lambda: _score_valid_batches(spark, data_dir, models_dir),
        frequency.stop_rules(curve).first,
    )
    if stop_rules.half_peak_calls is not None:
        scored = scored.filter(f"call_count < {literal(stop_rules.half_peak_calls)}")
    # Round so that ties are broken by prospect ID rather than by floating-point error.
    prioritized = project(
        scored,
        "prospect_id",
        "combined_score",
        "call_count",
        priority="round(combined_score, 9)",
    )
    ranked = with_call_order(
        checkpoint(prioritized), ["-priority", "prospect_id"], capacity=capacity
    )
    ranked_with_calls = with_columns(ranked, calls="try_cast(call_count AS INT)")
    call_list = ranked_with_calls.select(
        "prospect_id", "calls", "combined_score", "call_order", "within_capacity"
    )
    return publish(
        spark, output_dir, call_list=call_list, rejected_batches=rejected
    ).read("call_list")


def score_with_selected_model(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    threshold: float = SELECTED_MODEL_THRESHOLD,
) -> DataFrame:
    """Score each prospect with only the best compact model, predicting yes at or above `threshold`.

    `models_dir` is an output directory of `studies.compact_model_study`. If omitted, model selection runs first.
    """

    def select_model() -> CompactModel:
        contacts = inputs.read_split_contacts(spark, data_dir)
        with LogitTrainer(training_rows(contacts), FEATURES) as trainer:
            return top_k_sweep(
                trainer, holdout_rows(contacts), inputs.CONTACT_KEY, FEATURES
            )

    if models_dir:
        study = latest_release(spark, models_dir)
        selected_features = study.read("sweep").filter("is_best").first().features
        scorecard = load_scorecards(
            study.read("terms"), CATEGORICAL_FEATURES, NUMERIC_FEATURES
        )["selected"]
        defaults = FeatureDefaults.load(study.read("features"))
    else:
        compact_model, defaults = run_concurrently(
            spark,
            select_model,
            lambda: inputs.compute_contact_defaults(spark, data_dir),
        )
        selected_features, scorecard = compact_model.features, compact_model.card
    impute_exprs = {
        feature: defaults.filled_cell(feature) for feature in selected_features
    }
    prospects = read_table(spark, data_dir, "prospects")
    scored = project(
        prospects,
        "prospect_id",
        features=literal(",".join(selected_features)),
        probability=scorecard.probability(**impute_exprs),
    )
    return with_columns(
        scored, decision=to_yes_no(apply_threshold("probability", threshold))
    )
