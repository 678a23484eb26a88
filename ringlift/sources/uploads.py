"""Parsing and validation of CSV files uploaded for scoring. Columns and their order may vary by file."""

from pyspark.sql import DataFrame

from ringlift.functions.cells import null_if_missing
from ringlift.functions.sql import case_when, literal
from ringlift.layout import FEATURES, SOURCE_HEADERS
from ringlift.operators.frames import aggregate, with_columns, project
from ringlift.operators.joins import join_lookup
from ringlift.operators.validation import Rules, invalid_cell_count
from ringlift.sources.lines import split_lines

SEPARATOR = ","


def scan_scoring_csv(lines: DataFrame) -> DataFrame:
    """Parse each line, mapping its cells to features using its file's header.

    A feature is null if its column or value is missing. For duplicate column names, the first is used.
    `extras` contains all remaining cells. `is_broken` flags lines that make their file unreadable:
    those that are malformed, have more cells than the header, or have no valid header.
    """
    split_df = split_lines(lines, SEPARATOR)
    index_exprs = (
        f"int(array_position(cells, {literal(SOURCE_HEADERS[feature])})) - 1"
        for feature in FEATURES
    )
    headers = split_df.filter("line_no = 1 AND cells IS NOT NULL")
    headers = project(
        headers,
        "file_id",
        width="size(cells)",
        places=f"array({', '.join(index_exprs)})",
    )
    headers = with_columns(
        headers, extra_places="array_except(sequence(0, width - 1), places)"
    )
    parsed = project(
        join_lookup(split_df, headers, "file_id", "left"),
        "file_id",
        "line_no",
        "is_data",
        is_broken="width IS NULL OR cells IS NULL OR size(cells) > width",
        features_present="width - size(extra_places)",
        full_line=f"concat(content, repeat({literal(SEPARATOR)}, width - size(cells)))",
        **{
            feature: f"IF(is_data, get(cells, places[{index}]), NULL)"
            for index, feature in enumerate(FEATURES)
        },
        extras="transform(extra_places, place -> nvl(get(cells, place), ''))",
    )
    return with_columns(
        parsed, **{feature: null_if_missing(feature) for feature in FEATURES}
    )


def validate_files(parsed_lines: DataFrame, rules: Rules = ()) -> DataFrame:
    """Return each file's `status`: the first of 'unreadable', 'empty' and 'invalid' that applies, else 'accepted'."""
    metrics = {
        "features_present": "max(features_present)",
        "bad_cells": "sum(faults)",
        "first_bad_line": "min(IF(faults > 0, line_no, NULL))",
    }
    status_cases = [
        ("any(is_broken)", "'unreadable'"),
        ("NOT any(is_data)", "'empty'"),
        ("sum(faults) > 0", "'invalid'"),
    ]
    return aggregate(
        with_columns(parsed_lines, faults=invalid_cell_count(rules)),
        ["file_id"],
        status=case_when(status_cases, otherwise="'accepted'"),
        data_lines="count_if(is_data)",
        **{name: f"IF(any(is_broken), NULL, {expr})" for name, expr in metrics.items()},
    )


def filter_lines_by_file_status(
    parsed_lines: DataFrame, file_statuses: DataFrame, status: str
) -> DataFrame:
    """Return the parsed lines of files with the given validation `status`."""
    return join_lookup(
        parsed_lines,
        file_statuses.filter(f"status = {literal(status)}").select("file_id"),
        "file_id",
    )
