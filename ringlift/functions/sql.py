"""Safely quote identifiers and render literals in SQL expression strings."""

import math
import re
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from numbers import Integral
from operator import itemgetter

from ringlift.errors import SizeLimitExceededError

Value = str | int | float | bool | None

# Quotes, backslashes, `$` (variable substitution) and everything outside printable ASCII.
_NEEDS_ESCAPE = re.compile(r"['\\$]|[^ -~]")

# Maximum SQL length of an inlined lookup table. Spark parses it and sends it to every executor.
MAX_TABLE_CHARS = 16 << 20
_ENTRIES_PER_MAP = 16


def quote(column: str) -> str:
    """Quote a column name with backticks, escaping any it contains."""
    return "`" + column.replace("`", "``") + "`"


def quote_all(columns: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(quote, columns))


def group_key(columns: Iterable[str]) -> str:
    """Build a struct key from zero or more grouping columns. Unlike the raw columns, it has null-safe equality."""
    return f"struct({', '.join(['0', *map(quote, columns)])})"


def literal(value: Value) -> str:
    """Render a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\U{ord(match[0]):08x}", value)
            + "'"
        )
    if isinstance(value, Integral):
        return f"({value})"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def array_literal(values: Iterable[Value]) -> str:
    """Build an array literal."""
    return f"array({', '.join(map(literal, values))})"


def map_of(table: Mapping[Value, Value]) -> str:
    """Build a map literal."""
    return f"map_from_arrays({array_literal(table)}, {array_literal(table.values())})"


def is_in(value: str, options: Iterable[Value]) -> str:
    """Build an IN predicate over the literals in `options`, or FALSE if there are none."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "FALSE"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def bucketed_lookup(
    key: str,
    tables: Sequence[Mapping[str, Value]],
    selector: Callable[[Sequence[str]], str],
) -> str:
    """Look up the string `key` in the inlined table whose expression `selector` picks, returning null if absent.

    Spark map lookups are linear scans, so the keys are hashed into small buckets.
    """
    num_buckets = max(map(len, tables)) // _ENTRIES_PER_MAP + 1
    table_exprs = []
    for table in tables:
        buckets = [{} for _ in range(num_buckets)]
        for entry_key, value in table.items():
            buckets[zlib.crc32(entry_key.encode()) % num_buckets][entry_key] = value
        table_exprs.append(f"array({', '.join(map(map_of, buckets))})")
    if sum(map(len, table_exprs)) > MAX_TABLE_CHARS:
        raise SizeLimitExceededError(
            f"The values of {key} take more than {MAX_TABLE_CHARS:,} characters."
        )
    return f"try_element_at({selector(table_exprs)}[{f'int(crc32({key}) % {num_buckets})' if num_buckets > 1 else 0}], {key})"


def lookup(key: str, table: Mapping[Value, Value], default: Value = None) -> str:
    """Look up `key` in an inlined `table`, falling back to `default`. Only string keys scale to large tables."""
    if not table:
        return literal(default)
    if all(isinstance(entry_key, str) for entry_key in table):
        return f"coalesce({bucketed_lookup(key, [table], itemgetter(0))}, {literal(default)})"
    return f"coalesce(try_element_at({map_of(table)}, {key}), {literal(default)})"


def struct_of(**fields: str) -> str:
    """Build a struct from the given field names and expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def explode_structs(structs: Iterable[str]) -> str:
    """Build a generator expression that explodes each input row into one row per struct."""
    return f"inline(array({', '.join(structs)}))"
