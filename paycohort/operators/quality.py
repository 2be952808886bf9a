"""Data quality checks for raw payments: missing values, duplicates, spelling variants and yearly audits."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycohort.functions.money import percent, round_half_even, sum_of_totals, total
from paycohort.functions.parsing import parse_amount, parse_date, parse_year
from paycohort.functions.text import normalised, top_specialty
from paycohort.operators.frames import combine_summaries
from paycohort.operators.ordering import most_frequent, top_k
from paycohort.operators.tallies import n_rows
from paycohort.runtime import materialise, compute_num_tasks
from paycohort.schema import (
    AMOUNT,
    DATE,
    HCP_ID,
    NATURE,
    PAYER,
    RECIPIENT_TYPE,
    SOURCE_COLUMNS,
    SPECIALTY,
    SPECIALTY_PATH,
    YEAR,
)

# Placeholder strings that represent a missing value in the source data.
BLANK_VALUES = ("", "nan")


def profile_missing_values(raw: DataFrame) -> DataFrame:
    """Return the null count, blank count and combined missing percentage per source column, highest first."""
    column_stats = [
        F.struct(
            F.lit(source_name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.count_if(F.col(name).isin(*BLANK_VALUES)).alias("n_blank"),
        )
        for source_name, name in SOURCE_COLUMNS.items()
    ]
    counts = raw.agg(
        F.count("*").alias("n_rows"), F.array(*column_stats).alias("per_column")
    )
    missing_pct = round_half_even(
        percent(F.col("n_null") + F.col("n_blank"), "n_rows"), 1
    )
    profile = (
        counts.select("n_rows", F.inline("per_column"))
        .withColumn("missing_pct", missing_pct)
        .drop("n_rows")
    )
    return profile.orderBy(F.desc("missing_pct"), "column_name")


def count_missing_ids_by_type(raw: DataFrame) -> DataFrame:
    """Count null, non-null and empty HCP IDs per recipient type. Empty IDs also count as non-null."""
    return raw.groupBy(RECIPIENT_TYPE).agg(
        n_rows(raw, F.isnull(HCP_ID)).alias("n_null_id"),
        n_rows(raw, F.isnotnull(HCP_ID)).alias("n_with_id"),
        n_rows(raw, F.col(HCP_ID) == "").alias("n_empty_id"),
    )


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Return one row per group of exact duplicates, with the group size in `n_copies`."""
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )


def expand_duplicate_groups(
    groups: DataFrame, rows_per_chunk: int = 100_000
) -> DataFrame:
    """Expand the output of `duplicate_groups` to one row per occurrence, including the first.

    Groups are split into chunks and repartitioned before they are exploded, so a row duplicated
    a billion times does not end up in a single task. `groups` is read twice.
    """
    n_tasks = compute_num_tasks(
        groups.sparkSession,
        groups.agg(F.sum("n_copies")).first()[0] or 0,
        10 * rows_per_chunk,
    )
    chunks = groups.withColumn(
        "n_left", F.explode(F.sequence("n_copies", F.lit(1), F.lit(-rows_per_chunk)))
    )
    chunk_size = F.least("n_left", F.lit(rows_per_chunk)).cast("int")
    return (
        chunks.repartition(n_tasks, *chunks.columns)
        .withColumn("n_copies", F.explode(F.array_repeat("n_copies", chunk_size)))
        .drop("n_left")
    )


def find_spelling_variants(raw: DataFrame) -> DataFrame:
    """Return manufacturers that appear under more than one spelling."""
    spelling_counts = (
        raw.filter(F.col(PAYER).isNotNull())
        .groupBy(PAYER)
        .agg(n_rows(raw).alias("count"))
    )
    return (
        spelling_counts.groupBy(normalised(PAYER).alias("manufacturer"))
        .agg(F.count("*").alias("n_spellings"), F.sum("count").alias("n_payments"))
        .filter("n_spellings > 1")
    )


def check_nature_consistency(raw: DataFrame) -> DataFrame:
    """Count distinct payment natures before and after normalisation, and flag whether the counts match."""
    raw_count = F.count(NATURE)
    normalised_count = F.count_distinct(normalised(NATURE))
    return (
        raw.select(NATURE)
        .distinct()
        .agg(
            raw_count.alias("n_natures_raw"),
            normalised_count.alias("n_natures_normalised"),
            (raw_count == normalised_count).alias("natures_consistent"),
        )
    )


def find_multi_specialty_hcps(raw: DataFrame) -> DataFrame:
    """Return HCPs with multiple specialty paths, along with their most frequent top-level specialty."""
    path_counts = (
        raw.dropna(subset=[HCP_ID, SPECIALTY_PATH])
        .groupBy(HCP_ID, SPECIALTY_PATH)
        .agg(n_rows(raw).alias("count"))
    )
    specialty_counts = path_counts.groupBy(
        HCP_ID, top_specialty(SPECIALTY_PATH).alias(SPECIALTY)
    ).agg(F.count("*").alias("n_paths"), F.sum("count").alias("n_rows"))
    return (
        specialty_counts.groupBy(HCP_ID)
        .agg(
            F.sum("n_paths").alias("n_paths"),
            F.count("*").alias("n_specialties"),
            most_frequent(SPECIALTY, "n_rows").alias("dominant_specialty"),
        )
        .filter("n_paths > 1")
    )


def summarise_grain(raw: DataFrame) -> DataFrame:
    """Count rows, distinct HCP IDs (including the empty string) and rows with a null ID."""
    return raw.agg(
        n_rows(raw).alias("n_rows"),
        F.count_distinct(HCP_ID).alias("n_distinct_ids"),
        n_rows(raw, F.isnull(HCP_ID)).alias("n_null_ids"),
    )


def compute_date_coverage(raw: DataFrame) -> DataFrame:
    """Count all rows and those with a null or unparseable date. Each distinct date string is parsed once."""
    invalid_count = F.when(parse_date(F.col(DATE)).isNull(), F.col("count"))
    return (
        raw.groupBy(DATE)
        .agg(n_rows(raw).alias("count"))
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(invalid_count), F.lit(0)).alias("n_unusable_dates"),
        )
    )


def find_unparseable_values(raw: DataFrame) -> DataFrame:
    """Return each non-null amount, year or date string that fails to parse, with its row count."""
    parsers = {AMOUNT: parse_amount, YEAR: parse_year, DATE: parse_date}
    raw_values = raw.unpivot([], list(parsers), "column_name", "text").dropna()
    # Materialise to block predicate pushdown, which would parse every row instead of every distinct value.
    counts = materialise(
        raw_values.groupBy("column_name", "text").agg(F.count("*").alias("n_rows"))
    )
    failure_conditions = [
        (F.col("column_name") == name) & parse(F.col("text")).isNull()
        for name, parse in parsers.items()
    ]
    return counts.filter(reduce(operator.or_, failure_conditions))


def quality_report(
    duplicates: DataFrame,
    path_counts: DataFrame,
    payer_counts: DataFrame,
    nature_counts: DataFrame,
    date_counts: DataFrame,
) -> DataFrame:
    """Build a one-row data quality summary from `duplicate_groups` and four pre-aggregated tables.

    The tables are grouped by HCP ID and specialty path, by manufacturer, by nature and by date, or at a finer grain.
    """
    surplus_count = F.coalesce(F.sum(F.col("n_copies") - 1), F.lit(0)).alias(
        "n_surplus_copies"
    )
    grain = combine_summaries(
        summarise_grain(path_counts), duplicates.agg(surplus_count)
    )
    return combine_summaries(
        grain.withColumn("surplus_pct", percent("n_surplus_copies", "n_rows")),
        find_spelling_variants(payer_counts).agg(
            F.count("*").alias("n_variant_manufacturers")
        ),
        check_nature_consistency(nature_counts),
        find_multi_specialty_hcps(path_counts).agg(
            F.count("*").alias("n_multi_specialty_ids")
        ),
        compute_date_coverage(date_counts).select("n_unusable_dates"),
    )


def build_yearly_audit(payments: DataFrame, n_natures: int = 3) -> DataFrame:
    """Summarise cleaned payments per year: rows, HCPs, missing amounts, spend and the most frequent natures."""
    # Aggregate each year by HCP and by nature in one pass. The HCP rows then roll up into the year's null-nature row.
    is_nature_group = F.grouping(NATURE) == 0
    grouped = (
        payments.filter(F.col(YEAR).isNotNull())
        .groupingSets([[YEAR, HCP_ID], [YEAR, NATURE]], YEAR, HCP_ID, NATURE)
        .agg(
            F.when(is_nature_group, F.count("*")).alias("n_rows"),
            F.when(is_nature_group, F.count_if(F.isnull(AMOUNT))).alias(
                "n_missing_amounts"
            ),
            F.when(is_nature_group, total(AMOUNT)).alias("total_amount"),
        )
        .withColumn("n_hcps", F.col(HCP_ID).isNotNull().cast("long"))
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in ("n_rows", "n_hcps", "n_missing_amounts")
    ]
    agg_exprs.append(sum_of_totals("total_amount").alias("total_amount"))
    nature_totals = materialise(grouped.groupBy(YEAR, NATURE).agg(*agg_exprs))

    top_natures = top_k(
        nature_totals.filter(F.col(NATURE).isNotNull()),
        n_natures,
        [F.desc("n_rows"), NATURE],
        by=[YEAR],
    )
    pivot_exprs = [
        F.max(F.when(F.col("position") == rank, F.col(column))).alias(
            f"{prefix}_{rank}"
        )
        for rank in range(1, n_natures + 1)
        for prefix, column in (("nature", NATURE), ("n_nature", "n_rows"))
    ]
    yearly_totals = (
        nature_totals.groupBy(YEAR)
        .agg(*agg_exprs)
        .withColumn("total_amount", F.col("total_amount.value"))
    )
    return yearly_totals.join(top_natures.groupBy(YEAR).agg(*pivot_exprs), YEAR, "left")
