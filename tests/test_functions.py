import csv
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringlift.functions import cells, values
from ringlift.functions.delimited import split_cells
from ringlift.functions.sql import literal, lookup, quote
from ringlift.layout import AGE_BANDS, CALL_BANDS
from ringlift.operators.frames import create_small_df
from tests.support import brute_force
from tests.support.tables import EDGE_CASE_NUMBERS

HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def evaluate_expression(
    spark, expression: str, inputs: list, data_type: str = "string"
) -> list:
    """Evaluate a SQL expression for each input, with the inputs bound to column `x`."""
    df = create_small_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text() | st.floats(allow_nan=False) | st.integers(-(2**63), 2**63 - 1),
        max_size=30,
    )
)
def test_literals_round_trip(spark, samples):
    constants = [*samples, "${spark.master}", "\\u0041'; --", -0.0, 5e-324, True, None]
    assert (
        list(spark.range(1).selectExpr(*map(literal, constants)).first()) == constants
    )


def test_quote_escapes_special_characters_in_column_names(spark):
    assert (
        spark.range(1)
        .toDF("emp.var `rate`")
        .selectExpr(quote("emp.var `rate`"))
        .first()[0]
        == 0
    )


def test_lookup_falls_back_for_null_and_unknown_keys(spark):
    assert evaluate_expression(
        spark, lookup("x", {"": 1.5, "a": -2.0}, 0.0), ["", "a", "A", None]
    ) == [1.5, -2.0, 0.0, 0.0]


def test_label_encoding(spark):
    outcomes = ["yes", "no", "YES", "yes ", None]
    assert evaluate_expression(spark, values.encode_label("x"), outcomes) == [
        1,
        0,
        0,
        0,
        0,
    ]
    assert evaluate_expression(spark, values.encode_label_strict("x"), outcomes) == [
        1,
        0,
        None,
        None,
        None,
    ]


def test_bands_are_right_inclusive(spark):
    age_bands = evaluate_expression(
        spark, AGE_BANDS.name_of("x"), [17, 18, 25, 65, 99, 100, None], "int"
    )
    assert age_bands == [None, "18-25", "26-35", "66-75", "76+", None, None]
    assert evaluate_expression(
        spark, CALL_BANDS.index_of("x"), [0, 1, 5, 6, 20, 21], "int"
    ) == [None, 0, 3, 4, 5, 6]
    with pytest.raises(ValueError, match="rising edges"):
        values.Bands([1, 1], ["none"])


def test_thresholds_and_flags(spark):
    apply_threshold = values.apply_threshold
    assert evaluate_expression(
        spark, values.to_yes_no(apply_threshold("x", 0.4)), [0.39, 0.4, None], "double"
    ) == ["no", "yes", None]
    assert evaluate_expression(
        spark, apply_threshold("x", 0.4, strict=True), [0.4, 0.41], "double"
    ) == [False, True]
    assert evaluate_expression(
        spark, values.is_not_sentinel("x", 999), [999, 3, None], "int"
    ) == [False, True, True]
    assert evaluate_expression(
        spark, values.finite_or_null("x"), [1.0, math.nan, -math.inf], "double"
    ) == [1.0, None, None]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("019+-.eEdx \t\xa0", max_size=7), max_size=200))
def test_parse_double_accepts_only_plain_decimals(spark, samples):
    inputs = [*samples, *filter(None, EDGE_CASE_NUMBERS)]
    assert evaluate_expression(spark, cells.parse_double("x"), inputs) == list(
        map(brute_force.number, inputs)
    )


def test_missing_tokens_are_matched_before_trimming(spark):
    actual = evaluate_expression(
        spark,
        cells.trim_whitespace(cells.null_if_missing("x")),
        ["NA", " NA", "", "\xa0", "na", "\t a b\u3000"],
    )
    assert actual == [None, "NA", None, "", "na", "a b"]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('a;",\\ é\r', max_size=5), min_size=1, max_size=5),
        max_size=100,
    )
)
def test_split_cells_round_trips_quoted_csv(spark, records):
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO(newline="")
        csv.writer(
            buffer, delimiter=";", quoting=quoting, lineterminator="\n"
        ).writerows(records)
        assert (
            evaluate_expression(
                spark, split_cells("x", ";"), buffer.getvalue().split("\n")[:-1]
            )
            == records
        )


def test_split_cells_handles_malformed_and_very_long_lines(spark):
    assert (
        evaluate_expression(
            spark, split_cells("x", ","), ['"a', '"a"b', 'a,"b" ', '"""', '"a""']
        )
        == [None] * 5
    )
    lines = ['a"b, "c"', '"' + '""' * 50_000 + '"', '"a",' * 50_000]
    assert evaluate_expression(spark, split_cells("x", ","), lines) == [
        ['a"b', ' "c"'],
        ['"' * 50_000],
        ["a"] * 50_000 + [""],
    ]
