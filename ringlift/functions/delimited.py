"""Split a line of delimited text into cells.

Spark's CSV reader applies one schema to all files and silently repairs malformed quoting. Here every file
has its own header and malformed lines must be reported, so lines are split with a regex instead.
"""

import re

from ringlift.functions.sql import case_when, literal

BYTE_ORDER_MARK = "\ufeff"
CARRIAGE_RETURN = "\r"


def clean_line(line: str, line_no: str) -> str:
    """Strip a trailing carriage return and, on line 1, a leading byte order mark."""
    bom_len = f"int({line_no} = 1 AND startswith({line}, {literal(BYTE_ORDER_MARK)}))"
    cr_len = f"int(endswith({line}, {literal(CARRIAGE_RETURN)}))"
    return f"IF({bom_len} + {cr_len} = 0, {line}, substr({line}, 1 + {bom_len}, length({line}) - {bom_len} - {cr_len}))"


def split_cells(line: str, separator: str) -> str:
    """Split a line into unquoted cells, returning null if a quoted field isn't closed right before its separator.

    A field that starts with a double quote extends to the closing quote, with `""` as an escaped quote.
    Elsewhere, quotes and backslashes are literal characters.
    """
    sep_pattern = re.escape(separator)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
    field_pattern = f'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^{sep_pattern}]*+)'
    line_pattern = literal(rf"\A{field_pattern}(?:{sep_pattern}{field_pattern})*+\z")
    next_field_pattern = literal(rf"\G({field_pattern}){sep_pattern}")
    fields = f"regexp_extract_all(concat({line}, {literal(separator)}), {next_field_pattern}, 1)"
    unquote = """f -> IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    return case_when(
        [
            (
                f"""NOT contains({line}, '"')""",
                f"split({line}, {literal(sep_pattern)})",
            ),
            (f"{line} RLIKE {line_pattern}", f"transform({fields}, {unquote})"),
        ]
    )
