"""Aggregations that accept either typed or pre-aggregated payments, so that many reports can share one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycohort.functions.money import sum_of_totals, total
from paycohort.runtime import materialise
from paycohort.schema import AMOUNT

_ROWS = "tallied_rows"
_AMOUNTS = "tallied_amounts"
_SPEND = "tallied_spend"


def tally(payments: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate payments by `keys`. The result can replace the payments in reports that need only these columns."""
    return materialise(payments.groupBy(*keys).agg(*_payment_agg_exprs(payments)))


def aggregate_grouping_sets(
    payments: DataFrame, *grouping_sets: Sequence[str]
) -> list[DataFrame]:
    """Pre-aggregate payments as in `tally` for each grouping set, in a single pass."""
    return _aggregate_in_one_pass(payments, grouping_sets, _payment_agg_exprs(payments))


def count_grouping_sets(
    payments: DataFrame, *grouping_sets: Sequence[str]
) -> list[DataFrame]:
    """Count payments for each grouping set in a single pass, without aggregating amounts."""
    return _aggregate_in_one_pass(
        payments, grouping_sets, [n_rows(payments).alias(_ROWS)]
    )


def _payment_agg_exprs(payments: DataFrame) -> list[Column]:
    return [
        n_rows(payments).alias(_ROWS),
        count_amounts(payments).alias(_AMOUNTS),
        sum_amounts(payments).alias(_SPEND),
    ]


def _aggregate_in_one_pass(
    payments: DataFrame, grouping_sets: Sequence[Sequence[str]], agg_exprs: list[Column]
) -> list[DataFrame]:
    group_cols = list(dict.fromkeys(key for keys in grouping_sets for key in keys))
    aggregated = materialise(
        payments.groupingSets(grouping_sets, *group_cols).agg(
            F.grouping_id().alias("key_set"), *agg_exprs
        )
    )
    measure_cols = aggregated.drop("key_set", *group_cols).columns

    def get_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(group_cols))
            if column not in keys
        )

    return [
        aggregated.filter(F.col("key_set") == get_grouping_id(keys)).select(
            *keys, *measure_cols
        )
        for keys in grouping_sets
    ]


def weight(payments: DataFrame) -> Column:
    """Return the number of payments each row represents, which is 1 unless the input is pre-aggregated."""
    return F.col(_ROWS) if _ROWS in payments.columns else F.lit(1)


def n_rows(payments: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression that counts payments, optionally only those matching `condition`."""
    return F.coalesce(
        F.sum(
            weight(payments)
            if condition is None
            else F.when(condition, weight(payments))
        ),
        F.lit(0),
    )


def count_amounts(payments: DataFrame) -> Column:
    """Return an aggregate expression that counts non-null amounts."""
    return F.sum(_AMOUNTS) if _AMOUNTS in payments.columns else F.count(AMOUNT)


def sum_amounts(payments: DataFrame) -> Column:
    """Return an aggregate expression that sums the amounts."""
    return sum_of_totals(_SPEND) if _SPEND in payments.columns else total(AMOUNT)
