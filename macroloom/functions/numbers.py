"""Arithmetic on observation values, which are decimals with a scale of six."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, try_divide, when

from macroloom.functions.columns import ColumnOrName, as_column
from macroloom.schemas import VALUE_TYPE

_NUMERIC_TEXT = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two values or counts, returning a double, or null for a zero denominator.

    Both operands are first scaled by 1e6 to integers, which doubles represent exactly. Equal
    fractions such as 0.3 / 0.1 and 3 / 1 therefore produce results that compare equal.
    """

    def to_micros(value: ColumnOrName) -> Column:
        return rint(as_column(value).cast("double") * 1e6)

    return try_divide(to_micros(numerator), to_micros(denominator))


def percent_change(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the unrounded percent change from `base` to `current`; null for a zero base."""
    return safe_divide(as_column(current) - as_column(base), base) * 100


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, rounded half away from zero to two decimals.

    Uses decimal division so that exact ties round correctly.
    """
    scaled_part = as_column(part).cast("decimal(21,6)") * 100
    return F.round(try_divide(scaled_part, as_column(total)), 2).cast("double")


def rounded_percent_change(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from `base`, rounded to two decimals; null for a zero base."""
    return rounded_percent(as_column(current) - as_column(base), base)


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a floating-point value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def parse_value(text: ColumnOrName) -> Column:
    """Parse a numeric string as an observation value; null if invalid or out of range.

    Surrounding whitespace and scientific notation are allowed. Near-zero values are detected as
    doubles first, because rounding a decimal with an extreme exponent would stall the task.
    """
    text = as_column(text)
    rounds_to_zero = F.abs(text.try_cast("double")) < 1e-7
    value = when(rounds_to_zero, lit(0).cast(VALUE_TYPE)).otherwise(
        text.try_cast(VALUE_TYPE)
    )
    return when(text.rlike(_NUMERIC_TEXT), value)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a string of digits with an optional sign as an int; null if invalid."""
    text = as_column(text)
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))
