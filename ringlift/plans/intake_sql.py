"""DuckDB reference queries for the results of `intake`."""

from ringlift.layout import FEATURES, NUMERIC_COLUMNS, SOURCE_COLUMNS, SOURCE_HEADERS
from ringlift.plans.inputs_sql import (
    PROSPECT_VALIDATION_ERRORS,
    bad_cells,
    parse_number,
    null_if_missing,
    sql_string_list,
)


def _split_lines(table: str, separator: str) -> str:
    """Build CTEs ending in `lines`, which has each line's parsed `cells` (null if malformed) and its file's `header`."""
    field_pattern = f'("([^"]|"")*"|[^"{separator}][^{separator}]*|)'
    return rf"""
contents AS (
    SELECT file_id, line_no,
           regexp_replace(if(line_no = 1, regexp_replace(line, '^\x{{FEFF}}', ''), line), '\r$', '') AS content
    FROM {table}),
split AS (
    SELECT file_id, line_no, line_no > 1 AND content <> '' AS is_data,
           CASE WHEN regexp_full_match(content || '{separator}', '({field_pattern}{separator})*') THEN list_transform(
               regexp_extract_all(content || '{separator}', '{field_pattern}{separator}', 1),
               lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) END AS cells
    FROM contents),
lines AS (
    SELECT split.*, header FROM split
    LEFT JOIN (SELECT file_id, cells AS header FROM split WHERE line_no = 1) USING (file_id))"""


def _cell(column: str) -> str:
    return null_if_missing(f"cells[list_position(header, '{SOURCE_HEADERS[column]}')]")


def _cast_column(column: str) -> str:
    int_expr = f"(CASE WHEN {parse_number(column)} = trunc({parse_number(column)}) THEN TRY_CAST({parse_number(column)} AS INT) END)"
    return {"string": column, "double": parse_number(column), "int": int_expr}[
        SOURCE_COLUMNS[column]
    ]


_SORTED_HEADERS = sql_string_list(sorted(SOURCE_HEADERS.values()))
_FEATURE_HEADERS = sql_string_list(SOURCE_HEADERS[feature] for feature in FEATURES)

_UPLOADS = f"""{_split_lines('upload_lines', ',')},
files AS (
    SELECT file_id, bool_and(coalesce(len(cells) <= len(header), false)) AS readable,
           count(*) FILTER (is_data) AS data_lines, min(len(list_intersect(header, {_FEATURE_HEADERS}))) AS features
    FROM lines GROUP BY file_id),
uploads AS (
    SELECT file_id, line_no, {', '.join(f'{_cell(feature)} AS {feature}' for feature in FEATURES)},
           [coalesce(cells[i], '') FOR i IN range(1, len(header) + 1)
            IF NOT (list_contains({_FEATURE_HEADERS}, header[i]) AND list_position(header, header[i]) = i)] AS extras
    FROM lines JOIN files USING (file_id) WHERE readable AND is_data)"""

TYPED_CONTACT_LINES = f"""
WITH {_split_lines('contact_lines', ';')},
texts AS (SELECT *, {', '.join(f'{_cell(column)} AS {column}' for column in SOURCE_COLUMNS)} FROM lines WHERE is_data),
judged AS (
    SELECT *, CASE WHEN list_sort(header) IS DISTINCT FROM {_SORTED_HEADERS} THEN 'bad_header'
                   WHEN len(cells) IS DISTINCT FROM 21 THEN 'bad_shape'
                   WHEN {' OR '.join(f'({column} IS NOT NULL AND {_cast_column(column)} IS NULL)' for column in NUMERIC_COLUMNS)}
                   THEN 'bad_number' ELSE 'ok' END AS status
    FROM texts)
SELECT file_id, line_no, status,
       {', '.join(f"if(status = 'ok', {_cast_column(column)}, NULL) AS {column}" for column in SOURCE_COLUMNS)}
FROM judged"""

UPLOADED_CELLS = f"WITH {_UPLOADS} SELECT * FROM uploads"

UPLOAD_FILE_VERDICTS = f"""
WITH {_UPLOADS},
faults AS (
    SELECT file_id, count(*) AS found, min(line_no) AS first_bad_line
    FROM ({bad_cells('uploads', 'file_id, line_no')}) GROUP BY file_id)
SELECT file_id,
       CASE WHEN NOT readable THEN 'unreadable' WHEN data_lines = 0 THEN 'empty' WHEN found > 0 THEN 'invalid'
            ELSE 'accepted' END AS status,
       data_lines, if(readable, features, NULL)::INT AS features_present,
       if(readable, coalesce(found, 0), NULL) AS bad_cells, first_bad_line
FROM files LEFT JOIN faults USING (file_id)"""

BAD_CATEGORY_CELLS = f"""
WITH {PROSPECT_VALIDATION_ERRORS}
SELECT prospect_id, batch_id, feature, found FROM faults WHERE reason = 'not_allowed'"""

BAD_NUMERIC_CELLS = f"""
WITH {PROSPECT_VALIDATION_ERRORS}
SELECT prospect_id, batch_id, feature, reason, found FROM faults WHERE reason <> 'not_allowed'"""

VALIDATION_REPORT = f"""
WITH {PROSPECT_VALIDATION_ERRORS}
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY row_pos, rule_order, prospect_id)::INT AS position,
       row_pos + 2 AS sheet_row, feature, reason, found, count(*) OVER (PARTITION BY batch_id) > 50 AS has_more
FROM faults QUALIFY position <= 50"""
