"""The only view exposed to analysts and the SQL assistant: cleaned payments with short business column names."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycohort.schema import AMOUNT, HCP_ID, NATURE, PAYER, SPECIALTY, STATE, YEAR


class ViewColumn(NamedTuple):
    name: str
    source: str
    meaning: str


VIEW_NAME = "paiements"
VIEW_COLUMNS = (
    ViewColumn(
        "professionnel_id", HCP_ID, "id of the healthcare professional who was paid"
    ),
    ViewColumn("etat", STATE, "their state, as two letters"),
    ViewColumn("specialite", SPECIALTY, "their specialty"),
    ViewColumn("laboratoire", PAYER, "the manufacturer that paid, in upper case"),
    ViewColumn("montant", AMOUNT, "the amount in US dollars"),
    ViewColumn(
        "nature",
        NATURE,
        "what was paid for, such as 'Food and Beverage' or 'Consulting Fee'",
    ),
    ViewColumn("annee", YEAR, "the program year"),
)


def create_view(payments_df: DataFrame) -> DataFrame:
    """Register cleaned payments as the temporary view `paiements` in their session, and return the view."""
    payments_df.select(
        *(F.col(column.source).alias(column.name) for column in VIEW_COLUMNS)
    ).createOrReplaceTempView(VIEW_NAME)
    return payments_df.sparkSession.table(VIEW_NAME)
