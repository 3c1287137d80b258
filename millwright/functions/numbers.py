"""Parsing and cleaning of numeric feed values, which may be null, non-finite or encoded as strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, trim, when

from millwright.functions.columns import ColumnOrName, as_column

ZERO_CELSIUS_IN_KELVIN = 273.15

_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_NO_OVERFLOW_PATTERN = r"\A-?+\d{1,300}+(?:\.\d*+)?+\z"
_ZERO_PATTERN = r"\A[+-]?+[0.]++(?:[eE]|\z)"
_AT_MOST_19_SIGNIFICANT_DIGITS = r"\A[+-]?+[0.]*+(?:\d\.?+){1,19}+[0.]*+(?:[eE]|\z)"


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is finite, propagating nulls. Spark orders NaN above infinity, so NaN is false."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def finite_columns(*names: str) -> list[Column]:
    """Apply ``finite`` to each column, preserving its name."""
    return [finite(name).alias(name) for name in names]


def finite_array(*names: str) -> Column:
    """Build an array of each column's ``finite`` value. Written as SQL because it may span a hundred columns."""
    exprs = (
        f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), null)"
        for name in names
    )
    return expr(f"array({', '.join(exprs)})")


def to_flag(value: ColumnOrName, missing: bool | None = None) -> Column:
    """Convert a number to a boolean (nonzero is true); null, NaN and infinities become ``missing``."""
    flag = finite(value) != 0
    return flag if missing is None else coalesce(flag, lit(missing))


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether the text, trimmed of spaces, is a decimal number with optional sign, point and exponent."""
    return trim(text).rlike(_DECIMAL_PATTERN)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse decimal text to a finite double, or null. A plain cast would also accept '1d', '0x1p3' and 'Infinity'."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_NO_OVERFLOW_PATTERN), number).when(
        is_decimal(text), finite(number)
    )


def is_decimal_cast_safe(text: ColumnOrName) -> Column:
    """Check that the text has no characters that could make a cast accept a non-decimal substring."""
    return ~as_column(text).rlike(r"[dDfFnNxX\x00-\x1f]")


def parse_whole(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer in any decimal notation ('17', '17.0', '1.7e1'), returning null if invalid.

    Casts through an exact decimal, since a double would lose precision and make large adjacent IDs collide.
    """
    trimmed = trim(text)
    exact = trimmed.try_cast("decimal(38,19)")
    fits_decimal = F.abs(trimmed.try_cast("double")).between(1, 1e19) & trimmed.rlike(
        _AT_MOST_19_SIGNIFICANT_DIGITS
    )
    from_decimal = when(trimmed.rlike(_ZERO_PATTERN), 0).when(
        fits_decimal & (exact % 1 == 0), exact.try_cast("long")
    )
    return when(is_decimal(text), coalesce(trimmed.try_cast("long"), from_decimal))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def nearest_int(value: ColumnOrName) -> Column:
    """Round to the nearest int, with ties away from zero; null if the value is non-finite or overflows an int."""
    return F.round(finite(value)).try_cast("int")


def kelvin_to_celsius(kelvin: ColumnOrName) -> Column:
    """Convert kelvin to degrees Celsius without rounding."""
    return as_column(kelvin) - ZERO_CELSIUS_IN_KELVIN
