"""Loaders for shared job inputs: the train/test modelling table, validation rules and scoring models."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ringlift.functions.sql import is_in
from ringlift.layout import (
    ALLOWED_RANGES,
    ALLOWED_VALUES,
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
)
from ringlift.models.blend import Blender, Preset
from ringlift.models.logistic import fit_logits
from ringlift.models.scorecard import Scorecard, load_scorecards
from ringlift.operators.columns import drop_incomplete_rows
from ringlift.operators.defaults import FeatureDefaults
from ringlift.operators.frames import aggregate, with_columns
from ringlift.operators.splits import stratified_split, training_rows
from ringlift.operators.validation import CategoryRule, NumberRule, Rules, load_rules
from ringlift.session import run_concurrently
from ringlift.sources.releases import latest_release
from ringlift.sources.tables import has_table, read_labelled, read_table

CONTACT_KEY = "contact_id"


def read_complete_contacts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Read the labelled contacts, dropping rows with a missing value in any of `columns`."""
    return drop_incomplete_rows(read_labelled(spark, data_dir), columns)


def read_split_contacts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Read the complete contacts and add the stratified 80/20 `split` column shared by all models."""
    return stratified_split(
        read_complete_contacts(spark, data_dir, columns), CONTACT_KEY
    )


def input_rules(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> Rules:
    """Load validation rules for scoring input from the `input_rules` table, or use the defaults if it is absent."""
    if has_table(spark, data_dir, "input_rules"):
        rules = load_rules(
            read_table(spark, data_dir, "input_rules"),
            CATEGORICAL_FEATURES,
            NUMERIC_FEATURES,
        )
    else:
        rule_order = count(1)
        rules = [
            CategoryRule(feature, next(rule_order), values)
            for feature, values in ALLOWED_VALUES.items()
        ]
        rules += [
            NumberRule(feature, next(rule_order), *bounds)
            for feature, bounds in ALLOWED_RANGES.items()
        ]
    return [rule for rule in rules if rule.feature in features]


def compute_contact_defaults(spark: SparkSession, data_dir: str) -> FeatureDefaults:
    """Compute imputation defaults (medians and modes) over all contacts."""
    return FeatureDefaults.fit(read_table(spark, data_dir, "contacts"), FEATURES)


def stored_scorecards(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> dict[str, Scorecard]:
    """Load saved models from `models_dir` if given, otherwise the manually defined ones in the `scorecards` table."""
    if models_dir:
        return load_scorecards(
            latest_release(spark, models_dir).read("terms"),
            CATEGORICAL_FEATURES,
            NUMERIC_FEATURES,
        )
    category_expr = f"IF({is_in('feature', CATEGORICAL_FEATURES)}, category, '')"
    terms_df = with_columns(
        read_table(spark, data_dir, "scorecards"), category=category_expr
    )
    terms_df = aggregate(
        terms_df,
        ["model", "feature", "category"],
        center="0D",
        spread="1D",
        coefficient="sum(weight)",
    )
    return load_scorecards(terms_df, CATEGORICAL_FEATURES, NUMERIC_FEATURES)


def load_published_blender(spark: SparkSession, models_dir: str) -> Blender:
    """Build a blender from the latest models published by a training or refresh job."""
    release = latest_release(spark, models_dir)
    scorecards = load_scorecards(
        release.read("terms"), CATEGORICAL_FEATURES, NUMERIC_FEATURES
    )
    return Blender(scorecards, FeatureDefaults.load(release.read("features")))


def load_blender(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> Blender:
    """Build a blender from the models in `models_dir` if given, otherwise from the manually defined scorecards."""
    if models_dir:
        return load_published_blender(spark, models_dir)
    scorecards, defaults = run_concurrently(
        spark,
        lambda: stored_scorecards(spark, data_dir),
        lambda: compute_contact_defaults(spark, data_dir),
    )
    return Blender(scorecards, defaults)


def load_or_train_blender(
    spark: SparkSession, data_dir: str, preset: Preset, models_dir: str | None = None
) -> Blender:
    """Build a blender from the models in `models_dir` if given, otherwise by training the preset's models."""
    if models_dir:
        return load_published_blender(spark, models_dir)
    scorecards, defaults = run_concurrently(
        spark,
        lambda: fit_logits(
            training_rows(read_split_contacts(spark, data_dir)), preset.models
        ),
        lambda: compute_contact_defaults(spark, data_dir),
    )
    return Blender(scorecards, defaults)
