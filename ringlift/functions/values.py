"""Label encoding, flags, binning and arithmetic on typed values."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from ringlift.functions.sql import case_when, literal


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN, which Spark sorts above infinity. Nulls propagate."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Cast a value to double, returning null if it is NaN or infinite.

    Modulo infinity preserves finite values and turns the rest into NaN, so the input is evaluated only once.
    """
    return f"nanvl(double({value}) % double('inf'), NULL)"


def truncate(value: str) -> str:
    """Truncate a double toward zero. The result is still a double, so it can't overflow."""
    return f"({value} - {value} % 1D)"


def safe_divide(numerator: str, denominator: str, if_zero: float | None = None) -> str:
    """Return `numerator / denominator`, or `if_zero` if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), {literal(if_zero)})"


def sigmoid(log_odds: str) -> str:
    """Convert log odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def to_exact_fraction(ratio: float | Fraction) -> Fraction:
    """Convert a ratio to a fraction without floating-point error, so that 0.2 becomes exactly 1/5."""
    return Fraction(ratio).limit_denominator(10**6)


def encode_label(outcome: str, positive: str = "yes") -> str:
    """Encode an exact match of `positive` as 1 and anything else, including null, as 0."""
    return f"int({outcome} <=> {literal(positive)})"


def encode_label_strict(
    outcome: str, positive: str = "yes", negative: str = "no"
) -> str:
    """Encode `positive` as 1, `negative` as 0 and anything else as null."""
    return case_when(
        [
            (f"{outcome} = {literal(positive)}", "1"),
            (f"{outcome} = {literal(negative)}", "0"),
        ]
    )


def is_not_sentinel(value: str, sentinel: int) -> str:
    """Check that `value` differs from `sentinel`. Returns true for null."""
    return f"(NOT ({value} <=> {literal(sentinel)}))"


def apply_threshold(score: str, threshold: float, strict: bool = False) -> str:
    """Check whether `score >= threshold`, or `score > threshold` if `strict`."""
    return f"({score} {'>' if strict else '>='} {literal(float(threshold))})"


def to_yes_no(condition: str) -> str:
    """Convert a boolean to 'yes' or 'no'. Nulls propagate."""
    return f"elt(int({condition}) + 1, 'no', 'yes')"


def polynomial_features(value: str, degree: int) -> list[str]:
    """Return the powers of a value from 0 to `degree`, inclusive."""
    return [f"power({value}, {exponent})" for exponent in range(degree + 1)]


def to_month_index(timestamp: str) -> str:
    """Convert a timestamp to calendar months since year 0, so that months compare as integers."""
    return f"(year({timestamp}) * 12 + month({timestamp}) - 1)"


def format_month(index: str) -> str:
    """Format a `to_month_index` value, e.g. as 2023-04. Nulls propagate."""
    return f"IF({index} IS NULL, NULL, format_string('%04d-%02d', {index} DIV 12, {index} % 12 + 1))"


def to_quarter_index(timestamp: str) -> str:
    """Convert a timestamp to calendar quarters since year 0, so that quarters compare as integers."""
    return f"(year({timestamp}) * 4 + quarter({timestamp}) - 1)"


def format_quarter(index: str) -> str:
    """Format a `to_quarter_index` value, e.g. as 2022-Q3."""
    return f"format_string('%04d-Q%d', {index} DIV 4, {index} % 4 + 1)"


@dataclass(frozen=True)
class Bands:
    """Contiguous, named numeric bins. Each includes either its lower or its upper edge."""

    edges: Sequence[float]
    names: Sequence[str]
    includes_upper: bool = False

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.names) + 1 or any(
            a >= b for a, b in pairwise(self.edges)
        ):
            raise ValueError("Bands need rising edges, one more than they have names.")

    def index_of(self, value: str) -> str:
        """Return the zero-based index of the value's band, or null if it is out of range."""
        lower_op, upper_op = (">", "<=") if self.includes_upper else (">=", "<")
        return case_when(
            (
                f"{value} {lower_op} {literal(low)} AND {value} {upper_op} {literal(high)}",
                str(index),
            )
            for index, (low, high) in enumerate(pairwise(self.edges))
        )

    def name_of(self, value: str) -> str:
        """Return the name of the value's band, or null if it is out of range."""
        return f"elt({self.index_of(value)} + 1, {', '.join(map(literal, self.names))})"
