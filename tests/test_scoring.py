import csv
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from ringlift.functions.cells import MISSING_TOKENS
from ringlift.layout import CATEGORICAL_FEATURES, FEATURES
from ringlift.operators.frames import project
from ringlift.plans import inputs, scoring
from ringlift.sources.releases import latest_release
from ringlift.sources.tables import read_table
from tests.support import brute_force, tables
from tests.support.brute_force import to_pandas_by_id, logit_scores, split_train_test
from tests.support.compare import assert_rows, get_physical_plan, rows


@pytest.fixture(scope="module")
def defaults(spark, awkward_data):
    contacts = to_pandas_by_id(read_table(spark, awkward_data, "contacts")).replace(
        [np.inf, -np.inf], np.nan
    )
    return {
        name: (
            contacts[name].mode()[0]
            if name in CATEGORICAL_FEATURES
            else contacts[name].median()
        )
        for name in FEATURES
    }


@pytest.fixture(scope="module")
def models_dir(spark, awkward_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("models")
    scoring.train_blend_models(spark, awkward_data, output_dir)
    return output_dir


def fill_missing_values(raw_pdf: pd.DataFrame, defaults: dict) -> pd.DataFrame:
    parsers = {
        name: str.strip if name in CATEGORICAL_FEATURES else brute_force.number
        for name in FEATURES
    }
    parsed_pdf = raw_pdf.reindex(columns=list(FEATURES)).apply(
        lambda col: col.map(parsers[col.name], na_action="ignore")
    )
    return parsed_pdf.apply(
        lambda col: pd.Series(
            [defaults[col.name] if pd.isna(v) else v for v in col], col.index
        )
    )


def compute_expected_scores(train, features_pdf, call_counts, preset) -> pd.DataFrame:
    integer_calls_pdf = features_pdf.assign(campaign=np.trunc(call_counts))
    scores = pd.DataFrame(index=features_pdf.index)
    scores["call_prob"] = logit_scores(train, integer_calls_pdf, ["campaign"], False)
    scores["full_prob"] = logit_scores(
        train, features_pdf, preset.features, True, "balanced"
    )
    scores["q2_prob"] = logit_scores(
        train, integer_calls_pdf, FEATURES, False, "balanced"
    )
    return scores.assign(combined_score=scores @ [0.15, 0.50, 0.35])


def read_csv_output(output_dir: str) -> list[list[str]]:
    (part_file,) = Path(urlparse(output_dir).path).rglob("part-*")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_saved_models_score_csv_files_without_training_data(
    spark, awkward_data, empty_data, models_dir, tmp_path
):
    (tmp_path / "leads.csv").write_text(
        "\n".join(tables.make_upload_files()[1]), encoding="utf-8"
    )
    session = spark.newSession()
    actual = scoring.score_upload_files(
        session, empty_data, tmp_path / "out", tmp_path / "leads.csv", models_dir
    )
    expected = scoring.score_upload_files(spark, awkward_data).where("file_id = 2")
    assert_rows(actual.drop("file_id"), rows(expected.drop("file_id")))
    assert (
        latest_release(spark, tmp_path / "out")
        .read("files")
        .first()
        .file_path.endswith("leads.csv")
    )


def test_selected_model_scores_every_prospect(
    spark, awkward_data, awkward_split, defaults
):
    actual = to_pandas_by_id(
        scoring.score_with_selected_model(spark, awkward_data), "prospect_id"
    )
    (selected_features,) = actual.features.unique()
    assert len(selected_features.split(",")) in (5, 8, 12, 15, 19)
    raw_pdf = to_pandas_by_id(
        read_table(spark, awkward_data, "prospects"), "prospect_id"
    )
    imputed_pdf = fill_missing_values(
        raw_pdf.mask(raw_pdf.isin(MISSING_TOKENS)), defaults
    )
    expected = logit_scores(
        split_train_test(awkward_split)[0],
        imputed_pdf,
        selected_features.split(","),
        True,
        "balanced",
    )
    assert_allclose(actual.probability, expected, atol=1e-6)
    assert ((actual.decision == "yes") == (actual.probability >= 0.2)).all()


def test_default_input_rules_match_campaign_tables(spark, small_data, tmp_path):
    default_rules, stored_rules = (
        inputs.input_rules(spark, data_dir) for data_dir in (tmp_path, small_data)
    )
    assert default_rules == stored_rules


def test_scoring_is_a_jvm_only_projection(spark, awkward_data):
    scored_df = inputs.load_blender(spark, awkward_data).score_cells(
        read_table(spark, awkward_data, "prospects")
    )
    plan = get_physical_plan(project(scored_df, "prospect_id", "combined_score"))
    assert not any(
        keyword in plan for keyword in ("Exchange", "Python", "Join", "note")
    )
