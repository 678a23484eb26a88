"""Exact quantiles computed without collecting a column's values into a single task.

Spark's `percentile` keeps every distinct value of a group in the memory of one task. These aggregate
expressions instead look up the two adjacent values in a table of cumulative value counts
(see `ordering.running_totals`). Quantile p is at zero-based position p*(n-1) of the sorted values.
"""

from fractions import Fraction

from ringlift.functions.values import to_exact_fraction


def _value_at(position: str, value_expr: str, count_prefix: str) -> str:
    return f"min(IF({count_prefix}_through > {position}, {value_expr}, NULL))"


def _quantile_position(
    probability: float | Fraction, count_prefix: str
) -> tuple[str, str, str]:
    """Build expressions for the floor, ceiling and fractional part of the position, using integer arithmetic."""
    numerator, denominator = to_exact_fraction(probability).as_integer_ratio()
    scaled_pos = f"({numerator} * ({count_prefix}_all - 1))"
    return (
        f"{scaled_pos} DIV {denominator}",
        f"({scaled_pos} + {denominator - 1}) DIV {denominator}",
        f"({scaled_pos} % {denominator}) / {denominator}",
    )


def quantile(probability: float | Fraction, value_expr: str, count_prefix: str) -> str:
    """Build an aggregate for the linearly interpolated quantile. Equal adjacent values yield exactly that value."""
    lower_pos, upper_pos, fraction = _quantile_position(probability, count_prefix)
    lower_value = _value_at(lower_pos, value_expr, count_prefix)
    upper_value = _value_at(upper_pos, value_expr, count_prefix)
    return f"({lower_value} + ({upper_value} - {lower_value}) * max({fraction}))"


def at_or_above_quantile(probability: float | Fraction, count_prefix: str) -> str:
    """Build a predicate that matches values at or above the quantile."""
    _, upper_pos, _ = _quantile_position(probability, count_prefix)
    return f"({count_prefix}_through > {upper_pos})"
