"""Parse text cells from spreadsheets and forms: missing values, whitespace and numbers."""

from ringlift.functions.sql import case_when, literal, is_in
from ringlift.functions.values import finite_or_null

# Missing-value markers written by spreadsheets and data tools. Matched against the untrimmed cell.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A cast alone would also accept '1d', '0x1p3' and 'Infinity'.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_DECIMAL_PATTERN = rf"\A{_WHITESPACE_PATTERN}[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+{_WHITESPACE_PATTERN}\z"
# Fast path: most cells match this format, which needs no trimming and can't overflow.
_PLAIN_DECIMAL_PATTERN = r"\A-?+[0-9]{1,30}+(?:\.[0-9]++)?+\z"


def is_missing(cell: str) -> str:
    """Check whether the cell is null, empty or a missing-value marker."""
    return f"({cell} IS NULL OR {is_in(cell, MISSING_TOKENS)})"


def null_if_missing(cell: str) -> str:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return f"IF({is_in(cell, MISSING_TOKENS)}, NULL, {cell})"


def trim_whitespace(cell: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({cell}, {literal(WHITESPACE)})"


def trim_to_null(field: str) -> str:
    """Trim a form field, returning null if it is blank."""
    return f"nullif({trim_whitespace(field)}, '')"


def parse_double(cell: str) -> str:
    """Parse the trimmed cell as a double, returning null unless it is a finite decimal in ASCII digits."""
    return case_when(
        [
            (f"{cell} RLIKE {literal(_PLAIN_DECIMAL_PATTERN)}", f"double({cell})"),
            (
                f"{cell} RLIKE {literal(_DECIMAL_PATTERN)}",
                finite_or_null(trim_whitespace(cell)),
            ),
        ]
    )


def to_exact_int(value: str) -> str:
    """Cast a double to a 32-bit int, returning null if it has a fractional part or overflows."""
    return f"IF({value} % 1D = 0D, try_cast({value} AS INT), NULL)"
