"""Column expressions for numbers typed into spreadsheets, and rounding.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whitespace removed from both ends of a typed value.
TRIM_CHARS = " \t\r\n"

# A numeral: optional sign, digits, optional fraction. No exponent, no comma,
# no units; "NaN" and "inf" are not numerals.
NUMERAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with spaces, tabs and line breaks removed from both ends."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def is_numeral(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal numeral; NULL stays NULL."""
    return trimmed(c).rlike(NUMERAL_PATTERN)


def numeral_value(c: Column | str) -> Column:
    """The numeral as DOUBLE, or NULL when the text is not a finite numeral.

    A numeral with hundreds of digits overflows to infinity; that is treated
    as not a number, like any other non-finite value.
    """
    text = trimmed(c)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMERAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def snap(x: Column | str) -> Column:
    """A mean snapped to 9 decimals before it is rounded or compared.

    Floating-point sums depend on the order rows arrive in, which Spark does
    not fix; the noise is far below 1e-9, so snapping makes a mean that is
    exactly on a rounding tie (8.875) or on a target (5.0) come out the same in
    every run and every engine.
    """
    return F.round(_col(x), 9)


def with_numeral(df: DataFrame, source: str, out: str) -> DataFrame:
    """Adds ``numeral_value(source)`` as ``out``, trimming and casting once per row."""
    t = f"__{out}_text"
    value = F.col(t).try_cast("double")
    finite = F.when(F.col(t).rlike(NUMERAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)
    return df.withColumn(t, trimmed(source)).withColumn(out, finite).drop(t)


def normalize_zero(x: Column) -> Column:
    """Replace negative zero with zero, leaving every other value unchanged."""
    return F.when(x == 0, F.lit(0.0)).otherwise(x)


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals as ``rint(x * 10^d) / 10^d``.

    This is binary floating-point round-half-to-even on the scaled value, the
    rounding NumPy applies; it differs from Spark's ``round`` (half up on the
    decimal expansion), e.g. 1.015 gives 1.01 here and 1.02 with ``round``.
    """
    scale = float(10 ** digits)
    return normalize_zero(F.rint(_col(x) * F.lit(scale)) / F.lit(scale))


def round2(x: Column | str) -> Column:
    """Two-decimal half-to-even rounding used for every displayed ratio."""
    return round_half_even(x, 2)


def round1(x: Column | str) -> Column:
    """One-decimal half-to-even rounding used for percentages."""
    return round_half_even(x, 1)


def percent(part: Column, whole: Column) -> Column:
    """100·part/whole rounded to one decimal; NULL when ``whole`` is 0."""
    return round1(F.try_divide(part * F.lit(100.0), whole.cast("double")))


def fixed2(x: Column | str) -> Column:
    """A number as text with exactly two decimals (``6.5`` → ``6.50``)."""
    return F.format_string("%.2f", _col(x))
