"""Tests for the physical plan properties that let jobs scale, which can be checked on small tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from paycohort.operators import cleaning, ordering, profiles, quality
from paycohort.operators.skew import HEAVY_KEY_ROWS_SETTING
from paycohort.plans import inputs, preparation, retention
from paycohort.plans.catalogue import discover_jobs
from paycohort.schema import HCP_ID, NATURE, YEAR
from paycohort.sources import bulk_csv
from tests.support import assert_rows_equal, payment, get_physical_plan, settings, table


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.001"


def test_scan_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(retention.retention_summary(spark, data_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        f"{HCP_ID}:string,{YEAR}:string"
    ]


def test_year_filter_prunes_payment_partitions(spark, data_dir):
    filtered_df = preparation.clean_payments(spark, data_dir).filter(
        F.col(YEAR) == 2022
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*= 2022", get_physical_plan(filtered_df)
    )


def test_cleaning_and_profiling_share_one_shuffle(spark, data_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(inputs.load_profiles(spark, data_dir, 2022))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+, \d+\)|\bExchange", plan
    )
    # The second shuffle contains only the HCP IDs for the target year.
    assert shuffle_keys == [HCP_ID, HCP_ID]


@pytest.mark.parametrize(
    ("job", "most"),
    [
        ("exploration_report", 6),
        ("quality_report", 2),
        ("sample_profiles", 2),
        ("yearly_profiles", 2),
    ],
)
def test_jobs_stay_within_raw_table_scan_limit(spark, data_dir, monkeypatch, job, most):
    raw_df = inputs.read_raw_payments(spark, data_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        inputs, "read_table", lambda *_: raw_df.mapInArrow(count_rows, raw_df.schema)
    )
    discover_jobs()[job](spark, data_dir).collect()
    assert 0 < rows_read.value <= most * raw_df.count()


def test_only_large_csv_files_are_repartitioned(spark, spread_out):
    files_df = table(
        spark,
        "bulk_files",
        [
            (1, "small.csv", f"{HCP_ID}\n" + "1\n" * 30),
            (2, "large.csv", f"{HCP_ID}\n" + "2\n" * 300),
        ],
    )
    parsed_df = bulk_csv.parse_files(files_df, large_file_bytes=200).withColumn(
        "task", F.spark_partition_id()
    )
    distribution_df = parsed_df.groupBy(HCP_ID).agg(
        F.count_distinct("record_no"), F.count_distinct("task")
    )
    assert_rows_equal(distribution_df, [("1", 30, 1), ("2", 300, 8)])
    assert "Python" not in get_physical_plan(parsed_df)


def test_duplicate_counts_and_top_k_reduce_rows_before_shuffle(spark, data_dir):
    raw_df = inputs.read_raw_payments(spark, data_dir)
    assert (
        "partial_count"
        in get_physical_plan(quality.duplicate_groups(raw_df)).rpartition("Exchange")[2]
    )
    assert (
        "WindowGroupLimit"
        in get_physical_plan(
            ordering.top_k(raw_df, 3, [HCP_ID], by=[NATURE])
        ).rpartition("Exchange")[2]
    )


def test_skewed_hcp_rows_are_distributed_across_partitions(spark, data_root):
    payments_df = cleaning.drop_missing_hcp_ids(
        inputs.read_typed_payments(spark, data_root / "sf0.01")
    )
    is_skewed_row = F.pmod(F.xxhash64("*"), F.lit(3)) == 0
    skewed_df = payments_df.withColumn(
        HCP_ID, F.when(is_skewed_row, "heavy").otherwise(F.col(HCP_ID))
    ).repartition(8)
    max_partition_sizes = []

    def record_partition_size_and_clean(df):
        max_partition_sizes.append(
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        return cleaning.tidy(df)

    with settings(
        spark,
        {
            HEAVY_KEY_ROWS_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        features = profiles.compute_engagement_features(
            skewed_df, [HCP_ID], record_partition_size_and_clean
        ).toArrow()
    assert (
        len(max_partition_sizes) == 2
        and max(max_partition_sizes) < skewed_df.count() / 6
    )
    assert_rows_equal(
        features,
        profiles.compute_engagement_features(skewed_df, [HCP_ID], cleaning.tidy),
    )


def test_most_frequent_specialty_is_computed_without_mode_aggregate(spark):
    cases = {
        "A": "A",
        "BB": "B",
        "BA": "A",
        "ABB": "B",
        "CACBB": "B",
        "ABCCDC": "C",
        "éz": "z",
        "DDAABC": "A",
    }
    payments = [
        payment(hcp, f"{n}.00", path=path)
        for hcp in cases
        for n, path in enumerate(hcp)
    ]
    cleaned_df = cleaning.tidy(
        cleaning.cast_numeric_columns(table(spark, "payments_raw", payments))
    )
    specialties_df = profiles.compute_engagement_features(cleaned_df, [HCP_ID]).select(
        HCP_ID, "specialty"
    )
    assert "mode(" not in get_physical_plan(specialties_df)
    assert_rows_equal(specialties_df, cases.items())


def test_year_parsing_skips_regex_on_fast_path_and_handles_edge_cases(spark):
    years = {
        "2022": 2022,
        "0022": 22,
        "0000": 0,
        "2e03": 2000,
        "202 ": 202,
        "202\x01": None,
        "20.5": None,
    }
    typed_df = cleaning.cast_numeric_columns(
        table(
            spark, "payments_raw", [payment(year, year=year) for year in years]
        ).repartition(1)
    )
    assert "RLIKE" not in get_physical_plan(typed_df.select(YEAR)).partition("THEN")[0]
    assert_rows_equal(typed_df.select(HCP_ID, YEAR), years.items())
