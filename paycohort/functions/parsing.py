"""Parse amounts, years and dates from raw strings. Invalid input becomes null.

Spark's casts are too permissive on their own (`12d` is 12, `NaN` is a number, `2022` is a date), so
each is guarded by a regex. The most common format is checked first as a fast path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_DOLLARS_AND_CENTS = r"\A\d{1,15}+\.\d\d\z"
_UP_TO_19_DIGITS = r"\A[\s+0.-]*+(?:\d\.?+){0,19}+[0.]*+(?![1-9])"
_ZERO = r"\A[\s+0.-]*+(?![1-9])"
_MONTH_DAY_YEAR = r"\A\d\d?+/\d\d?+/(?!0000)\d{4}\z"
_YEAR_MONTH_DAY = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding whitespace as a double."""
    number = text.try_cast("double")
    is_finite = text.rlike(_NUMBER) & (F.abs(number) < float("inf"))
    # Adding zero normalises -0.0 to 0.0, so equal amounts are stored and hashed identically.
    return F.when(text.rlike(_DOLLARS_AND_CENTS) | is_finite, number + 0.0)


def parse_year(text: Column) -> Column:
    """Parse a year as a 64-bit integer: `2022.0` becomes 2022, while `2022.5` and `FY22` become null."""
    magnitude = F.abs(text.try_cast("double"))
    decimal_value = text.try_cast("decimal(38,19)")
    # A double is too imprecise for this check. Magnitudes >= 1 with up to 19 significant digits fit the decimal exactly.
    is_integer = (
        magnitude.between(1, 1e19)
        & text.rlike(_UP_TO_19_DIGITS)
        & (decimal_value % 1 == 0)
    )
    fallback_value = F.when(is_integer, decimal_value.try_cast("long")).when(
        text.rlike(_ZERO), 0
    )
    # Fast path: four bytes that parse to 1000 or more can only be digits, so no regex is needed.
    long_value = text.try_cast("long")
    is_four_digit_year = (
        (F.octet_length(text) == 4)
        & text.between("1000", "9999")
        & (long_value >= 1000)
    )
    return F.when(is_four_digit_year, long_value).when(
        text.rlike(_NUMBER), fallback_value
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date formatted as `5/3/2022`, `05/03/2022` or `2022-05-03`."""
    year = F.substring_index(text, "/", -1)
    month = F.substring_index(text, "/", 1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return (
        F.when(text.rlike(_MONTH_DAY_YEAR), F.concat_ws("-", year, month, day))
        .when(text.rlike(_YEAR_MONTH_DAY), text)
        .try_cast("date")
    )
