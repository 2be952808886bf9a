"""Monthly payment counts and totals, updated incrementally from a change feed of corrections and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paycohort.functions.money import MONEY_TYPE, sum_of_totals, total
from paycohort.functions.parsing import parse_date
from paycohort.operators.cleaning import cast_numeric_columns
from paycohort.operators.corrections import (
    DELETED,
    RECORD_ID,
    VERSION_COLUMNS,
    get_superseding_changes,
)
from paycohort.operators.frames import union_by_name
from paycohort.runtime import create_small_df
from paycohort.schema import AMOUNT, DATE, DOUBLE, INT, LONG, UTC_TIME, YEAR, struct
from paycohort.sources.warehouse import Warehouse

_PERIOD_SCHEMA = struct(program_year=LONG, month=INT)
_VERSIONS_SCHEMA = struct(
    record_id=LONG,
    published_at=UTC_TIME,
    change_id=LONG,
    period=_PERIOD_SCHEMA,
    amount=DOUBLE,
    replaced=struct(period=_PERIOD_SCHEMA, amount=DOUBLE),
)
_TOTALS_SCHEMA = struct(period=_PERIOD_SCHEMA, n_payments=LONG, amount=MONEY_TYPE)


class MonthlyTotals:
    """Monthly totals, plus each record's current month and amount so that corrections can retract them."""

    def __init__(self, warehouse: Warehouse):
        self.versions = warehouse.keyed_table(
            "monthly_versions", _VERSIONS_SCHEMA, RECORD_ID
        )
        self.totals = warehouse.table("monthly_totals", _TOTALS_SCHEMA)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently. Both tables skip committed batches, so retrying is always safe."""
        label = f"batch{batch_id}"
        if label not in self.versions.batches():
            updates_df = get_superseding_changes(
                _to_monthly_contributions(changes),
                self.versions.read_around,
                ["period", AMOUNT],
            )
            self.versions.upsert(updates_df, label)
        if not self.totals.is_at(label):
            self.totals.replace(
                _update_totals(self._stored_totals(), self.versions.batch(label)), label
            )

    def read(self) -> DataFrame:
        return self._stored_totals().select(
            "period.*", "n_payments", F.col(AMOUNT)["value"].alias("total_amount")
        )

    def _stored_totals(self) -> DataFrame:
        return (
            self.totals.read()
            if self.totals.exists()
            else create_small_df(self.totals.spark, [], _TOTALS_SCHEMA)
        )


def keep_monthly_totals(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    checkpoint_path = warehouse.path("checkpoints/monthly_totals")
    return changes.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(MonthlyTotals(warehouse).apply)


def _to_monthly_contributions(changes: DataFrame) -> DataFrame:
    """Map each change to its period and amount. The period is null for deletes and unparseable years or dates."""
    month = F.month(parse_date(F.col(DATE)))
    has_period = (
        (F.col("change_type") != DELETED) & F.col(YEAR).isNotNull() & month.isNotNull()
    )
    period = F.when(has_period, F.struct(YEAR, month.alias("month")))
    return cast_numeric_columns(changes).select(
        RECORD_ID, *VERSION_COLUMNS, period.alias("period"), AMOUNT
    )


def _update_totals(totals: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Add the new record versions to the totals and retract the versions they supersede."""
    additions_df = updates_df.select("period", AMOUNT, F.lit(1).alias("sign"))
    retractions_df = updates_df.select("replaced.*", F.lit(-1).alias("sign"))
    delta_aggs = F.sum("sign").alias("n_payments"), total(
        F.col("sign") * F.col(AMOUNT)
    ).alias(AMOUNT)
    return (
        union_by_name(
            [
                totals,
                union_by_name([additions_df, retractions_df])
                .groupBy("period")
                .agg(*delta_aggs),
            ]
        )
        .filter(F.col("period").isNotNull())
        .groupBy("period")
        .agg(
            F.sum("n_payments").alias("n_payments"), sum_of_totals(AMOUNT).alias(AMOUNT)
        )
        .filter("n_payments > 0")
    )
