"""Tests that approximate results stay within their stated error bounds."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paycohort.operators import sketches
from paycohort.plans import estimates
from paycohort.schema import HCP_ID, PAYER, STATE, YEAR
from tests import awkward_tables
from tests.support import create_data_dir, payment, run_reference_sql


@pytest.fixture(scope="module", params=["generated", "awkward"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "generated":
        return str(data_root / "sf0.01")
    return create_data_dir(
        tmp_path_factory.mktemp("awkward"),
        payments_raw=awkward_tables.generate_payments(random.Random(2)),
    )


@pytest.fixture(scope="module")
def exact(data_dir):
    return run_reference_sql(data_dir, "typed_rows").to_pandas()


def test_large_cohort_sketches_are_compact_and_accurate(spark):
    year_offset = (F.col("id") >= 300_000).cast("long")
    columns = {
        HCP_ID: (F.col("id") - year_offset * 180_000).cast("string"),
        YEAR: 2022 + year_offset,
        STATE: F.lit("CA"),
        PAYER: F.lit("A"),
    }
    payments_df = spark.range(600_000).withColumns(columns)
    cohorts_df = sketches.build_cohort_sketches(payments_df)
    reach_df = sketches.build_reach_sketches(payments_df)
    assert sketches.estimate_state_retention(cohorts_df).first()[2:] == pytest.approx(
        (300_000, 180_000, 0.6), rel=0.04
    )
    assert max(
        row.approx_hcps for row in sketches.estimate_reach(reach_df).collect()
    ) == pytest.approx(420_000, rel=0.04)
    assert all(
        len(row.hcps) <= 2**18 for row in cohorts_df.collect() + reach_df.collect()
    )


def test_concentration_curve_is_empty_without_positive_total_spend(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path, payments_raw=[payment("1", "5"), payment("2", "-5")]
    )
    assert estimates.approx_concentration(spark, data_dir).isEmpty()
