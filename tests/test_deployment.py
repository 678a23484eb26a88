import csv
import math
import random
from datetime import datetime
from fractions import Fraction
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from ringlift import cli
from ringlift.layout import (
    CATEGORICAL_FEATURES,
    ECONOMIC_INDICATORS,
    FEATURES,
    SOURCE_HEADERS,
    TOP7_FEATURES,
    TOP12_FEATURES,
)
from ringlift.operators.drift import DriftBaseline
from ringlift.operators.experiments import compare_arms
from ringlift.plans import deployment, intake, scoring, studies
from ringlift.sources.releases import latest_release
from ringlift.sources.scored_csv import with_sheet_names, write_call_sheets
from tests.support import brute_force, tables
from tests.support.brute_force import to_pandas_by_id
from tests.support.compare import assert_rows


def read(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def get_usable_contacts(contacts: pd.DataFrame, columns=FEATURES) -> pd.DataFrame:
    labelled = contacts.assign(label=(contacts.y == "yes").astype(int)).dropna(
        subset=list(columns)
    )
    return labelled.set_index("contact_id").sort_index()


def compute_scorecard_probability(
    scorecards: pd.DataFrame, model: str, df: pd.DataFrame
) -> np.ndarray:
    log_odds = np.zeros(len(df))
    for _, feature, category, weight in scorecards[
        scorecards.model == model
    ].itertuples(index=False):
        value = 1 if feature == "intercept" else df[feature].to_numpy()
        log_odds += weight * (
            (value == category) if feature in CATEGORICAL_FEATURES else value
        )
    return brute_force.sigmoid(log_odds)


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(newline="") as csv_file:
        return list(csv.reader(csv_file))


def test_call_sheets_match_reference_tree_ranking(spark, medium_data, tmp_path):
    calls = deployment.deliver_call_sheets(spark, medium_data, tmp_path).toPandas()
    release = latest_release(spark, tmp_path)
    contacts = read(medium_data, "contacts")
    verdicts = to_pandas_by_id(
        intake.upload_file_verdicts(spark, medium_data), "file_id"
    )
    assert (
        to_pandas_by_id(release.read("verdicts"), "file_id").equals(verdicts)
        and release.read("bad_cells").count() > 0
    )
    assert (
        calls.groupby("file_id").size().to_dict()
        == verdicts.data_lines[verdicts.status == "accepted"].to_dict()
    )

    sheets_dir = Path(release.location("sheets"))
    medians = contacts[list(TOP7_FEATURES)].median()
    feature_rows = []
    assert {path.name for path in sheets_dir.glob("[!.]*")} == set(calls.sheet)
    calls = calls.sort_values(["sheet", "call_order"])
    for name, sheet in calls.groupby("sheet"):
        header, *lines = read_csv_rows(sheets_dir / name)
        assert [header[0], *header[-3:]] == [
            "recommended",
            "line_no",
            "score",
            "call_order",
        ]
        written_rows = [
            (line[0], int(line[-3]), float(line[-2]), int(line[-1])) for line in lines
        ]
        assert written_rows == list(
            sheet[["recommended", "line_no", "score", "call_order"]].itertuples(
                index=False
            )
        )
        ranked = sheet.sort_values(["score", "line_no"], ascending=[False, True])
        assert list(ranked.call_order) == list(range(1, len(sheet) + 1))
        should_recommend = (sheet.score >= 0.2) & (
            sheet.call_order <= math.ceil(Fraction(len(sheet), 5))
        )
        assert ((sheet.recommended == "yes") == should_recommend).all()
        for line in lines:
            record = dict(reversed(list(zip(header, line, strict=True))))
            feature_rows.append(
                {
                    feature: brute_force.number(record.get(SOURCE_HEADERS[feature], ""))
                    for feature in TOP7_FEATURES
                }
            )

    train = get_usable_contacts(contacts)
    feature_matrix = pd.concat(
        [
            train[list(TOP7_FEATURES)],
            pd.DataFrame(feature_rows, dtype=float).fillna(medians),
        ]
    ).to_numpy(float)
    leaves, _ = brute_force.greedy_tree(
        feature_matrix, train.label, depth=6, min_leaf=50
    )
    leaf_rates = train.label.groupby(leaves[: len(train)]).mean()
    assert set(calls.score.round(12)) <= set(leaf_rates.round(12))
    # A value between two training values may fall on either side of a split threshold.
    assert np.isclose(calls.score, leaf_rates[leaves[len(train) :]]).mean() > 0.9


def test_call_sheet_preserves_input_cells_and_applies_cli_options(
    spark, tmp_path, monkeypatch
):
    outcomes = (
        [(20, "yes")] * 30 + [(20, "no")] * 20 + [(60, "yes")] * 15 + [(60, "no")] * 45
    )
    contacts = [
        tables.make_contact(n, random.Random(0), age=age, y=y)
        for n, (age, y) in enumerate(outcomes)
    ]
    upload = tables.to_line_records(
        ["\ufeffnote,age\r", '"a,b",70', '007," 21 "', "short", "", "007,21.5"]
    )
    data_dir = tables.write_tables(
        tmp_path / "data", contacts=contacts, upload_lines=upload
    )
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_job(*options: str) -> list[str]:
        cli.main(["deliver_call_sheets", data_dir, str(tmp_path / "out"), *options])
        sheets_dir = Path(latest_release(spark, tmp_path / "out").location("sheets"))
        return (
            (sheets_dir / f"calls-{upload[0]['file_id']}-0001.csv")
            .read_text()
            .splitlines()
        )

    assert run_job("--threshold", "0.6", "--capacity", "1") == [
        "recommended,note,age,line_no,score,call_order",
        'yes,007," 21 ",3,0.6,1',
        "yes,007,21.5,6,0.6,2",
        'no,"a,b",70,2,0.25,3',
        "no,short,,4,0.25,4",
    ]
    assert [line.split(",")[0] for line in run_job("--capacity", "0.75")[1:]] == [
        "yes",
        "yes",
        "yes",
        "no",
    ]


def test_long_call_sheet_is_split_into_part_files_with_headers(spark, tmp_path):
    schema = "file_id long, line_no long, full_line string, recommended string, score double, call_order long"
    calls = spark.createDataFrame(
        [(7, 9 - n, "x", "no", None, n) for n in (3, 1, 2)], schema
    )
    headers = spark.createDataFrame([(7, "note")], "file_id long, full_line string")
    write_call_sheets(
        with_sheet_names(calls, part_rows=2), headers, str(tmp_path / "sheets")
    )
    assert {
        path.name: path.read_text().splitlines()[1:]
        for path in (tmp_path / "sheets").glob("[!.]*")
    } == {
        "calls-7-0001.csv": ["no,x,8,,1", "no,x,7,,2"],
        "calls-7-0002.csv": ["no,x,6,,3"],
    }


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_refresh_promotes_only_models_with_higher_auc(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    result = to_pandas_by_id(
        deployment.refresh_scoring_models(spark, data_dir, tmp_path),
        ["model", "contact_id"],
    )
    records = pd.concat(
        [
            read(data_dir, "contacts"),
            read(data_dir, "contact_feed").sort_values("revision"),
        ]
    )
    contacts = get_usable_contacts(records.drop_duplicates("contact_id", keep="last"))
    months = contacts.called_at.dt.strftime("%Y-%m")
    train = contacts[months < months.max()]
    test = contacts[months == months.max()]
    release = latest_release(spark, tmp_path)
    stored_scorecards = read(data_dir, "scorecards")
    released_scorecards = read(release.path, "scorecards")
    assert (
        list(released_scorecards) == list(stored_scorecards)
        and not released_scorecards.duplicated(["model", "feature", "category"]).any()
    )

    expected_decisions = []
    for model, params in {
        "calls": (["campaign"], False, 1.0),
        "top7": (TOP7_FEATURES, True, "balanced"),
        "top12": (TOP12_FEATURES, True, "balanced"),
        "all19": (FEATURES, False, "balanced"),
    }.items():
        actual = result.loc[model]
        assert actual.label.to_dict() == test.label.to_dict()
        assert np.allclose(
            actual.stored_score,
            compute_scorecard_probability(stored_scorecards, model, test),
        )
        assert np.allclose(
            actual.new_score, brute_force.logit_scores(train, test, *params), atol=1e-4
        )
        stored_auc, new_auc = (
            brute_force.auc(actual.label, actual[score_col])
            for score_col in ("stored_score", "new_score")
        )
        promoted = bool(new_auc > stored_auc + 1e-9)
        assert np.allclose(
            actual[["stored_auc", "new_auc"]], [stored_auc, new_auc]
        ) and set(actual.promoted) == {promoted}
        champion_scores = actual.new_score if promoted else actual.stored_score
        assert np.allclose(
            compute_scorecard_probability(released_scorecards, model, test),
            champion_scores,
        )
        expected_decisions.append(
            (model, months.max(), len(train), len(test), stored_auc, new_auc, promoted)
        )
    assert_rows(release.read("decisions"), expected_decisions)


def test_refreshed_models_are_still_used_after_failed_run(
    spark, awkward_data, tmp_path, monkeypatch
):
    first_run = to_pandas_by_id(
        deployment.refresh_scoring_models(spark, awkward_data, tmp_path),
        ["model", "contact_id"],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(deployment, "feature_defaults", lambda *_: 1 / 0)
        deployment.refresh_scoring_models(spark, awkward_data, tmp_path)
    rerun = to_pandas_by_id(
        deployment.refresh_scoring_models(spark, awkward_data, tmp_path, tmp_path),
        ["model", "contact_id"],
    )
    assert first_run.promoted.any() and not rerun.promoted.any()
    assert np.allclose(
        rerun.stored_score,
        first_run.new_score.where(first_run.promoted, first_run.stored_score),
    )
    assert (
        scoring.blend_scorecards(spark, awkward_data, tmp_path)
        .where("combined_score IS NULL")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "data, capacity",
    [("medium_data", Fraction(1, 5)), ("awkward_data", Fraction(7, 100))],
)
def test_each_arm_calls_top_ranked_contacts_up_to_capacity(
    spark, request, many_slices, data, capacity, tmp_path
):
    data_dir = request.getfixturevalue(data)
    result = deployment.targeting_ab_test(
        spark, data_dir, tmp_path, capacity=float(capacity)
    ).toPandas()
    contacts = get_usable_contacts(read(data_dir, "contacts"))
    contacts["modelled"] = compute_scorecard_probability(
        read(data_dir, "scorecards"), "all19", contacts
    )
    dialer_scores = (
        read(data_dir, "dialer_scores")
        .dropna()
        .join(contacts[["label", "modelled"]], "contact_id", "inner")
    )
    matched = result.merge(dialer_scores, on=["model", "contact_id", "label"])
    assert len(matched) == len(result) == len(dialer_scores)
    assert np.allclose(
        matched.priority,
        matched.score.where(matched.arm == "control", matched.modelled),
    )

    experiments = to_pandas_by_id(
        latest_release(spark, tmp_path).read("experiments"), "model"
    )
    assert (experiments.control_size - experiments.treatment_size).isin([0, 1]).all()
    for (model, arm), group in result.groupby(["model", "arm"]):
        called, summary = group[group.called], experiments.loc[model]
        assert len(called) == math.ceil(len(group) * capacity)
        assert not (group.priority[~group.called] > called.priority.min()).any()
        metrics = [
            summary[f"{arm}_{name}"]
            for name in ("size", "calls", "subscribers", "rate")
        ]
        assert metrics == pytest.approx(
            [len(group), len(called), called.label.sum(), called.label.mean()]
        )
        assert np.allclose(
            group[["uplift", "z_score"]], summary[["uplift", "z_score"]], equal_nan=True
        )
    for strata in (result.label, result.contact_id % 2, result.contact_id // 500):
        balance = (
            (result.arm == "control")
            .groupby([result.model, strata])
            .agg(["mean", "size"])
        )
        assert (abs(balance["mean"] - 0.5) <= 2.5 / np.sqrt(balance["size"])).all()


def test_arm_assignment_and_tie_breaking_ignore_row_order_and_labels(spark, tmp_path):
    def run_ab_test(name: str, ids: range, outcome: str) -> pd.DataFrame:
        contacts = [
            tables.make_contact(contact_id, random.Random(0), y=outcome)
            for contact_id in ids
        ]
        scores = [
            {"contact_id": contact_id, "model": "flat", "score": 0.5}
            for contact_id in ids
        ]
        data_dir = tables.write_tables(
            tmp_path / name, contacts=contacts, dialer_scores=scores
        )
        return to_pandas_by_id(deployment.targeting_ab_test(spark, data_dir))

    first = run_ab_test("first", range(1_000), "yes")
    second = run_ab_test("second", range(999, -1, -1), "no")
    assert first[["arm", "called"]].equals(second[["arm", "called"]])
    assert 400 < np.mean(first.index[first.called]) < 600
    assert (first.uplift == 0).all() and first.z_score.isna().all()


def test_compare_arms_matches_hand_computed_z_score(spark):
    rows = [("both", "control", True, int(n < 1)) for n in range(4)] + [
        ("both", "control", False, 1)
    ]
    rows += [("both", "treatment", True, int(n < 3)) for n in range(4)] + [
        ("lone", "control", True, 1)
    ]
    calls = spark.createDataFrame(
        rows, "trial string, arm string, called boolean, label int"
    )
    expected = [
        ("both", 5, 4, 1, 0.25, 4, 4, 3, 0.75, 0.5, math.sqrt(2)),
        ("lone", 1, 1, 1, 1.0, 0, 0, 0, *[None] * 3),
    ]
    assert_rows(compare_arms(calls, ["trial"]), expected)


def test_drift_report_matches_hand_computed_psi(spark):
    baseline_rows = [("a" if n <= 5 else "b", n, None) for n in range(1, 11)]
    baseline = DriftBaseline(
        spark.createDataFrame(baseline_rows, "job string, age int, rate double"),
        ["job", "age", "rate"],
    )
    batch_rows = [
        (1, " a", "1", "2"),
        (1, "A", "1.5", "x"),
        (1, "c", "old", ""),
        (1, "a", "NA", ""),
        (2, "NA", None, None),
    ]
    batches = spark.createDataFrame(
        batch_rows, "batch int, job string, age string, rate string"
    )

    def compute_psi_term(observed: float, expected: float) -> float:
        return (observed - expected) * math.log(observed / expected)

    expected = [
        (1, "job", 4, 4, 2 * compute_psi_term(0.5, 1e-4), 2),
        (
            1,
            "age",
            4,
            2,
            2 * compute_psi_term(0.5, 0.1) + 8 * compute_psi_term(1e-4, 0.1),
            1,
        ),
        (1, "rate", 4, 1, None, None),
        *((2, feature, 1, 0, None, None) for feature in ("job", "age", "rate")),
    ]
    assert_rows(baseline.drift(batches, "batch"), expected)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_timing_study_matches_monthly_aggregates(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    result = to_pandas_by_id(
        studies.campaign_timing_study(spark, data_dir, tmp_path), "call_month"
    )
    contacts = get_usable_contacts(read(data_dir, "contacts"), ECONOMIC_INDICATORS)
    contacts["expected"] = brute_force.logit_scores(
        contacts, contacts, ECONOMIC_INDICATORS
    )
    by_month = contacts.groupby(contacts.called_at.dt.strftime("%Y-%m"))
    assert result.total.to_dict() == by_month.size().to_dict() and list(
        result.yes_count
    ) == list(by_month.label.sum())
    mean_cols = [
        "conversion_rate",
        *(f"mean_{name}" for name in ECONOMIC_INDICATORS),
        "expected_rate",
    ]
    assert np.allclose(
        result[mean_cols], by_month[["label", *ECONOMIC_INDICATORS, "expected"]].mean()
    )
    assert (
        result.favourable == (result.expected_rate > contacts.label.mean())
    ).all() and result.favourable.any()
    coefficients = latest_release(spark, tmp_path).read("coefficients")
    assert {row.feature for row in coefficients.collect()} == {
        "intercept",
        *ECONOMIC_INDICATORS,
    }


@pytest.mark.parametrize("size", [0, 60])
def test_jobs_handle_data_without_subscribers(spark, size, tmp_path):
    rng = random.Random(0)
    contacts = [
        tables.make_contact(n, rng, y="no", called_at=datetime(2023, 1 + n % 2, 1))
        for n in range(size)
    ]
    data_dir = tables.write_tables(
        tmp_path, contacts=contacts, upload_lines=tables.to_line_records(["age", "30"])
    )
    sheets = deployment.deliver_call_sheets(spark, data_dir)
    assert_rows(sheets.select("recommended", "score"), [("no", 0.0 if size else None)])
    refreshed = deployment.refresh_scoring_models(spark, data_dir, tmp_path / "models")
    assert_rows(
        refreshed.select("new_score", "stored_auc", "promoted"),
        [(None, None, False)] * (2 * size),
    )
    release = latest_release(spark, tmp_path / "models")
    assert_rows(
        release.read("scorecards"),
        [tuple(term.values()) for term in tables.make_scorecards()],
    )
    assert_rows(
        release.read("decisions").select("test_month").distinct(),
        [("2023-02" if size else None,)],
    )
    timing = studies.campaign_timing_study(spark, data_dir).select(
        "call_month", "expected_rate", "favourable"
    )
    assert_rows(
        timing, [("2023-01", None, None), ("2023-02", None, None)] if size else []
    )
    assert deployment.targeting_ab_test(spark, data_dir).isEmpty()
