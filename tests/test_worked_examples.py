"""Check deterministic jobs against hand-calculated results on small tables. All client data is synthetic."""

import math

import pytest

from ringlift.plans import call_counts, profiling, scoring
from tests.support import tables
from tests.support.compare import assert_rows, rows


def make_contacts(**columns) -> list[dict]:
    return [
        {"contact_id": i} | dict(zip(columns, row))
        for i, row in enumerate(zip(*columns.values()))
    ]


@pytest.fixture(scope="module")
def five_calls(tmp_path_factory) -> str:
    """Write two subscribers with scores 0.9 and 0.5, and three other contacts with scores 0.5, 0.2 and 0.1."""
    contacts = make_contacts(
        age=[20, 21, 22, 80, None],
        loan=["no", "no", "yes", None, "no"],
        y=["yes", "yes", "no", "no", None],
    )
    scores = [
        {"contact_id": i, "model": "m", "score": score}
        for i, score in enumerate([0.9, 0.5, 0.5, 0.2, 0.1, 1.0])
    ]
    return tables.write_tables(
        tmp_path_factory.mktemp("five"), contacts=contacts, dialer_scores=scores
    )


def test_age_histogram_has_two_year_bins_with_last_bin_closed(spark, five_calls):
    expected = [
        (bin, 20.0 + 2 * bin, 22.0 + 2 * bin, {0: 2, 1: 1, 29: 1}.get(bin, 0))
        for bin in range(30)
    ]
    assert_rows(profiling.age_histogram(spark, five_calls), expected)


def test_crosstab_includes_zero_counts_and_margins_and_excludes_nulls(
    spark, five_calls
):
    expected = [
        ("no", "yes", 2, 1.0),
        ("no", "no", 0, 0.0),
        ("no", None, 2, 1.0),
        ("yes", "yes", 0, 0.0),
        ("yes", "no", 1, 1.0),
        ("yes", None, 1, 1.0),
        (None, "yes", 2, 2 / 3),
        (None, "no", 1, 1 / 3),
        (None, None, 3, 1.0),
    ]
    assert_rows(
        profiling.outcome_crosstabs(spark, five_calls),
        [("loan", *cell) for cell in expected],
    )


def test_quartiles_are_interpolated(spark, five_calls):
    actual = profiling.numeric_summary(spark, five_calls).filter("n > 0")
    assert_rows(
        actual,
        [("age", 4, 35.75, math.sqrt(2612.75 / 3), 20.0, 20.75, 21.5, 36.5, 80.0)],
    )


def test_correlation_excludes_nulls_per_feature(spark, five_calls):
    assert_rows(
        profiling.target_correlation(spark, five_calls).filter("n > 0"),
        [("age", 4, -30.5 / 2612.75**0.5)],
    )


def test_call_list_ranks_by_score_then_id_and_applies_half_peak_cutoff(spark, tmp_path):
    contacts = make_contacts(
        campaign=[1] * 10 + [3] * 10,
        y=["yes"] * 6 + ["no"] * 12 + ["yes"] * 2,
        age=[40] * 20,
    )
    raw_rows = [
        (1, "30", "1"),
        (1, "50", "2.9"),
        (1, "50", "1"),
        (1, "90", "3"),
        (2, "95", "1"),
        (2, "old", "1"),
    ]
    prospects = [
        {
            "prospect_id": i,
            "batch_id": batch_id,
            "row_pos": i,
            "age": age,
            "campaign": calls,
        }
        for i, (batch_id, age, calls) in enumerate(raw_rows)
    ]
    terms = [
        ("calls", "intercept", 0.0),
        ("all19", "intercept", 0.0),
        ("top7", "age", 0.01),
    ]
    scorecards = [
        {"model": model, "feature": name, "category": "", "weight": weight}
        for model, name, weight in terms
    ]
    data_dir = tables.write_tables(
        tmp_path, contacts=contacts, prospects=prospects, scorecards=scorecards
    )
    assert call_counts.call_count_summary(spark, data_dir).first().half_peak_calls == 3

    score_age_50, score_age_30 = (
        0.25 + 0.5 / (1 + math.exp(-0.01 * age)) for age in (50, 30)
    )
    expected = [
        (1, 2, score_age_50, 1, True),
        (2, 1, score_age_50, 2, False),
        (0, 1, score_age_30, 3, False),
    ]
    assert_rows(scoring.ranked_call_list(spark, data_dir), expected)
