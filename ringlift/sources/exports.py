"""Parsing of semicolon-separated training exports, which must contain exactly the source columns."""

from pyspark.sql import DataFrame

from ringlift.functions.cells import parse_double, null_if_missing, to_exact_int
from ringlift.functions.sql import array_literal, case_when, literal
from ringlift.layout import NUMERIC_COLUMNS, SOURCE_COLUMNS, SOURCE_HEADERS
from ringlift.operators.frames import with_columns, project
from ringlift.operators.joins import join_lookup
from ringlift.sources.lines import split_lines

SEPARATOR = ";"


def scan_contacts_csv(lines: DataFrame) -> DataFrame:
    """Parse each data line into a row with a `status` and, if the status is 'ok', the typed source columns.

    Cells are mapped to columns using each file's own header. The status is the first error that applies:
    'bad_header' if line 1 is not a permutation of the source headers, 'bad_shape' if the line is malformed or
    has the wrong number of cells, and 'bad_number' if a numeric cell cannot be parsed as its column's type.
    """
    split_df = split_lines(lines, SEPARATOR)
    headers = split_df.filter(
        f"line_no = 1 AND sort_array(cells) = {array_literal(sorted(SOURCE_HEADERS.values()))}"
    )
    indices_sql = ", ".join(
        f"int(array_position(cells, {literal(header)})) - 1"
        for header in SOURCE_HEADERS.values()
    )
    joined = join_lookup(
        split_df.filter("is_data"),
        project(headers, "file_id", places=f"array({indices_sql})"),
        "file_id",
        "left",
    )

    error_expr = case_when(
        [
            ("places IS NULL", "'bad_header'"),
            (f"NOT size(cells) <=> {len(SOURCE_COLUMNS)}", "'bad_shape'"),
        ]
    )
    cell_exprs = {
        column: f"get(cells, places[{index}])"
        for index, column in enumerate(SOURCE_COLUMNS)
    }
    raw = project(joined, *lines.columns, fault=error_expr, **cell_exprs)
    raw = with_columns(
        raw, **{column: null_if_missing(column) for column in SOURCE_COLUMNS}
    )
    parsed = with_columns(
        raw, **{f"_{column}": parse_double(column) for column in NUMERIC_COLUMNS}
    )

    typed_exprs = {
        column: {
            "string": column,
            "double": f"_{column}",
            "int": to_exact_int(f"_{column}"),
        }[data_type]
        for column, data_type in SOURCE_COLUMNS.items()
    }
    has_parse_error = " OR ".join(
        f"({column} IS NOT NULL AND {typed_exprs[column]} IS NULL)"
        for column in NUMERIC_COLUMNS
    )
    validated = with_columns(
        parsed, status=f"coalesce(fault, IF({has_parse_error}, 'bad_number', 'ok'))"
    )
    output_exprs = {
        column: f"IF(status = 'ok', {expr}, NULL)"
        for column, expr in typed_exprs.items()
    }
    return project(validated, *lines.columns, "status", **output_exprs)
