"""Exact totals, ratios and rounding.

Amounts are stored as doubles but summed as decimals, so totals are independent of row order, equal
totals compare equal, and a payment and its reversal cancel exactly. Anything outside the decimal's range
or scale is summed separately as doubles, so no finite amount is dropped or fails a job.

A total is a struct. `value` is the total as a double, and the other fields are its component sums:
`units` (multiples of 1e-10), `large` (amounts too large for `units`) and `fine` (residuals below one unit).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paycohort.schema import DOUBLE, struct

# Use scale 0, because Spark reduces the scale in arithmetic on high-precision decimals.
_UNITS_TYPE = DecimalType(38, 0)
# Ten trillion amounts below this threshold can be summed without overflowing `units`.
_LARGE_AMOUNT_THRESHOLD = 1e15
_EXACT_SQL_TYPE = "DECIMAL(26, 10)"
_COMPONENT_FIELDS = ("units", "large", "fine")

MONEY_TYPE = struct(value=DOUBLE, units=_UNITS_TYPE, large=DOUBLE, fine=DOUBLE)


def total(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into a total, or 0 if there are none.

    Nearly all amounts are whole cents. These are summed as integers, which takes half the time.
    """
    amount = _to_column(amount)
    cents = F.rint(amount * 100)
    magnitude = F.abs(amount)
    use_fast_path = (cents / 100 == amount) & (magnitude < 1e4)
    decimal_amount = F.when(
        ~use_fast_path & (magnitude < _LARGE_AMOUNT_THRESHOLD),
        amount.cast(_EXACT_SQL_TYPE),
    )
    units = _sum_or_zero(F.when(use_fast_path, cents.cast("long"))).cast(
        _UNITS_TYPE
    ) * 10**8 + _sum_or_zero(_to_units(decimal_amount))
    return _build_money_struct(
        units,
        _sum_or_zero(F.when(magnitude >= _LARGE_AMOUNT_THRESHOLD, amount)),
        _sum_or_zero(amount - decimal_amount.cast("double")),
    )


def build_total_sql(amount: str) -> str:
    """Build a SQL aggregate equivalent to the `value` of `total`, except that it is null if there are no amounts."""
    decimal_sql = f"CAST(IF(ABS({amount}) < {_LARGE_AMOUNT_THRESHOLD:e}, {amount}, 0) AS {_EXACT_SQL_TYPE})"
    large_sql = f"IF(ABS({amount}) < {_LARGE_AMOUNT_THRESHOLD:e}, 0, {amount})"
    return f"CAST(SUM({decimal_sql}) AS DOUBLE) + SUM({large_sql}) + SUM({amount} - {large_sql} - CAST({decimal_sql} AS DOUBLE))"


def sum_of_totals(totals: Column | str) -> Column:
    """Aggregate the non-null totals into a single total, or 0 if there are none."""
    return _build_money_struct(
        *(_sum_or_zero(_to_column(totals)[field]) for field in _COMPONENT_FIELDS)
    )


def combine_totals(weights: Mapping[str, int]) -> Column:
    """Return the `value` of a weighted sum of the named totals, exactly 0 if they cancel. Weights must be small."""
    return _build_money_struct(
        *(
            sum(F.col(name)[field] * weight for name, weight in weights.items())
            for field in _COMPONENT_FIELDS
        )
    )["value"]


def desc_sort_keys(name: str) -> list[Column]:
    """Return descending sort keys for the total `name`, breaking ties between totals that round to the same double."""
    return [F.desc(f"{name}.{field}") for field in MONEY_TYPE.names]


def to_components(name: str) -> dict[str, Column]:
    """Flatten the total `name` into numeric component columns, e.g. for summing over a window."""
    return {f"{name}_{field}": F.col(name)[field] for field in _COMPONENT_FIELDS}


def from_components(name: str) -> Column:
    """Rebuild a total from component columns named as in `to_components`."""
    return _build_money_struct(
        *(F.col(f"{name}_{field}") for field in _COMPONENT_FIELDS)
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is zero."""
    return ratio(_to_column(numerator) * 100, denominator)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, treating values within floating-point error of the midpoint as ties."""
    return F.bround(F.bround(value, decimals + 9), decimals)


def _build_money_struct(units: Column, large: Column, fine: Column) -> Column:
    units = units.cast(_UNITS_TYPE)
    # Convert via a string, since division would round twice.
    value = F.concat(units.cast("string"), F.lit("E-10")).cast("double") + large + fine
    return F.struct(
        value.alias("value"),
        units.alias("units"),
        large.alias("large"),
        fine.alias("fine"),
    )


def _to_units(decimal_amount: Column) -> Column:
    return (decimal_amount * F.expr("10000000000BD")).cast(_UNITS_TYPE)


def _sum_or_zero(values: Column) -> Column:
    return F.coalesce(F.sum(values), F.lit(0))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
