"""Market analysis: rankings of manufacturers, specialties and payment natures over typed payments.

Rows are grouped by their raw text first and normalised afterwards, so that string operations run
once per distinct value rather than once per payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycohort.functions.money import percent, ratio, round_half_even, sum_of_totals
from paycohort.functions.text import leaf_specialty, normalised
from paycohort.operators.frames import scalar_aggregate
from paycohort.operators.ordering import rank_descending, add_running_totals, top_k
from paycohort.operators.tallies import count_amounts, n_rows, sum_amounts, weight
from paycohort.runtime import materialise, create_small_df, run_concurrently
from paycohort.schema import NATURE, PAYER, RECIPIENT_TYPE, SPECIALTY_PATH

# Number of values `count_top_categories` returns per category. Recipient types are not limited.
TOP_K_BY_CATEGORY = {"nature": 6, "specialty": 8, "manufacturer": 8}


def count_top_categories(payments: DataFrame) -> DataFrame:
    """Count the most frequent recipient types, natures, specialty paths and manufacturers in one scan."""
    columns = {
        "type": RECIPIENT_TYPE,
        "nature": NATURE,
        "specialty": SPECIALTY_PATH,
        "manufacturer": PAYER,
    }
    dimension = F.col("dimension")
    value = F.col("value")
    raw_counts = (
        payments.select(
            weight(payments).alias("n"),
            *(F.col(column).alias(name) for name, column in columns.items()),
        )
        .unpivot("n", list(columns), "dimension", "value")
        .filter(value.isNotNull())
        .groupBy(dimension, value)
        .agg(F.sum("n").alias("count"))
    )
    normalised_value = F.when(dimension == "manufacturer", normalised(value)).otherwise(
        value
    )
    counts = raw_counts.groupBy(dimension, normalised_value.alias("value")).agg(
        F.sum("count").alias("n_payments")
    )

    ranked = add_running_totals(
        counts, [F.desc("n_payments"), value], {"values": F.lit(1)}, by=["dimension"]
    )
    position = F.col("running_values").cast("int")
    for name, limit in TOP_K_BY_CATEGORY.items():
        ranked = ranked.filter((dimension != name) | (position <= limit))
    label = F.when(dimension == "specialty", leaf_specialty(value)).otherwise(value)
    return ranked.select(
        dimension, position.alias("position"), value, label.alias("label"), "n_payments"
    )


def rank_specialties(payments: DataFrame) -> DataFrame:
    """Return each leaf specialty's payment count and spend, and its rank by each."""
    specialties = _aggregate_spend(
        payments, SPECIALTY_PATH, leaf_specialty(SPECIALTY_PATH).alias("leaf_specialty")
    )
    specialties = specialties.filter(F.col("leaf_specialty") != "")
    volume_ranks, value_ranks = run_concurrently(
        lambda: rank_descending(specialties, "n_payments", "volume_rank"),
        lambda: rank_descending(specialties, "total_amount", "value_rank"),
    )
    return (
        specialties.join(volume_ranks, "n_payments")
        .join(value_ranks, "total_amount")
        .withColumn("total_amount", F.col("total_amount.value"))
        .select(
            "leaf_specialty", "n_payments", "total_amount", "volume_rank", "value_rank"
        )
    )


def get_high_value_specialties(ranks: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` specialties from `rank_specialties` that rank higher by value than by volume."""
    return (
        ranks.filter("value_rank < volume_rank")
        .orderBy("value_rank", "leaf_specialty")
        .limit(k)
    )


def build_manufacturer_specialty_crosstab(payments: DataFrame, k: int = 8) -> DataFrame:
    """Cross-tabulate payment counts for the top `k` manufacturers and top `k` leaf specialties by volume."""
    pair_counts = materialise(
        payments.groupBy(PAYER, SPECIALTY_PATH)
        .agg(n_rows(payments).alias("count"))
        .select(
            normalised(PAYER).alias("manufacturer"),
            leaf_specialty(SPECIALTY_PATH).alias("leaf_specialty"),
            "count",
        )
    )

    def get_top_values(df: DataFrame, column: str) -> list[str]:
        counts = df.groupBy(column).agg(F.sum("count").alias("n"))
        return [row[column] for row in counts.orderBy(F.desc("n"), column).take(k)]

    manufacturers, specialties = run_concurrently(
        lambda: get_top_values(
            pair_counts.filter(F.col("manufacturer").isNotNull()), "manufacturer"
        ),
        lambda: get_top_values(
            pair_counts.filter(F.col("leaf_specialty") != ""), "leaf_specialty"
        ),
    )
    zero_counts = [
        (manufacturer, specialty, 0)
        for manufacturer in manufacturers
        for specialty in specialties
    ]
    return (
        pair_counts.filter(
            F.col("manufacturer").isin(manufacturers)
            & F.col("leaf_specialty").isin(specialties)
        )
        .unionByName(
            create_small_df(payments.sparkSession, zero_counts, pair_counts.schema)
        )
        .groupBy("manufacturer", "leaf_specialty")
        .agg(F.sum("count").alias("n_payments"))
    )


def compute_nature_mix(payments: DataFrame, k: int = 8) -> DataFrame:
    """Return the top `k` payment natures by spend, with their percentages of all payments and of total spend."""
    natures = _aggregate_spend(payments, NATURE)
    shares = natures.select(
        NATURE,
        "n_payments",
        "total_amount",
        ratio("total_amount.value", "n_payments").alias("mean_amount"),
        round_half_even(
            percent("n_payments", scalar_aggregate(natures, F.sum("n_payments"))), 1
        ).alias("volume_pct"),
        _percent_of_spend(natures).alias("value_pct"),
    )
    top_natures = shares.orderBy(F.desc("total_amount"), NATURE).limit(k)
    return top_natures.withColumn("total_amount", F.col("total_amount.value"))


def market_share(payments: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` manufacturers by spend. `cumulative_pct` is the running sum of their rounded shares."""
    manufacturers = _aggregate_spend(
        payments, PAYER, normalised(PAYER).alias("manufacturer")
    )
    share = _percent_of_spend(manufacturers)
    top_manufacturers = top_k(
        manufacturers, k, [F.desc("total_amount"), "manufacturer"]
    ).withColumn("share_pct", share)
    return top_manufacturers.select(
        "manufacturer",
        "position",
        F.col("total_amount.value").alias("total_amount"),
        "share_pct",
        round_half_even(F.sum("share_pct").over(Window.orderBy("position")), 1).alias(
            "cumulative_pct"
        ),
    )


def compute_concentration_ratios(shares: DataFrame) -> DataFrame:
    """Sum the shares of the top five and top ten manufacturers in the output of `market_share`."""
    return shares.agg(
        *(
            round_half_even(
                F.sum(F.when(F.col("position") <= k, F.col("share_pct"))), 1
            ).alias(f"top{k}_manufacturer_pct")
            for k in (5, 10)
        )
    )


def _percent_of_spend(totals: DataFrame) -> Column:
    return round_half_even(
        percent(
            "total_amount.value",
            scalar_aggregate(totals, sum_of_totals("total_amount")["value"]),
        ),
        1,
    )


def _aggregate_spend(
    payments: DataFrame, raw_col: str, normalised_key: Column | None = None
) -> DataFrame:
    """Count and sum valid amounts per non-null `raw_col` value, then roll up by `normalised_key` if given."""
    totals = (
        payments.filter(F.col(raw_col).isNotNull())
        .groupBy(raw_col)
        .agg(
            count_amounts(payments).alias("n_payments"),
            sum_amounts(payments).alias("total_amount"),
        )
        .filter("n_payments > 0")
    )
    if normalised_key is not None:
        agg_exprs = F.sum("n_payments").alias("n_payments"), sum_of_totals(
            "total_amount"
        ).alias("total_amount")
        totals = totals.groupBy(normalised_key).agg(*agg_exprs)
    return materialise(totals)
