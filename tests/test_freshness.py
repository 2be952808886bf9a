"""Tests that stored tables are reused only when they match the current input. All payments are synthetic."""

from __future__ import annotations

import random

import pytest

from paycohort.plans import inputs, modeling, preparation, retention, streams
from paycohort.schema import DATE, SchemaError
from tests import awkward_tables
from tests.support import SMALL_FOREST, create_data_dir, payment


def write_input_data(data_dir, n_hcps: int) -> str:
    payments = [payment(str(n)) for n in range(n_hcps)] + [payment("0", year="2023")]
    return create_data_dir(
        data_dir,
        payments_raw=payments,
        assistant_questions=[(1, "?", "SELECT * FROM paiements", None)],
    )


def test_rebuilds_profiles_when_years_or_payments_change(spark, tmp_path):
    output_dir = tmp_path / "out"
    data_dir = write_input_data(tmp_path / "in", 3)
    assert (
        preparation.hcp_features(spark, data_dir, output_dir, 2023, 2024).count() == 1
    )
    assert (
        modeling.modeling_run(spark, data_dir, output_dir, SMALL_FOREST)
        .first()
        .n_profiles
        == 3
    )
    preparation.clean_payments(spark, write_input_data(tmp_path / "in", 5), output_dir)
    assert inputs.load_profiles(spark, output_dir, 2022).count() == 5


def test_gap_detection_requires_date_column(spark, tmp_path):
    output_dir = tmp_path / "prepared 100%"
    pages = awkward_tables.api_pages(random.Random(0))
    preparation.prepare_from_api(
        spark, create_data_dir(tmp_path, api_pages=pages), output_dir
    )
    with pytest.raises(SchemaError, match=DATE):
        retention.churn_six_month_gap(spark, output_dir)


def test_stream_rejects_file_modified_after_replay(spark, tmp_path):
    streams.stream_clean_payments(
        spark, write_input_data(tmp_path / "in", 1), tmp_path / "out"
    )
    with pytest.raises(ValueError, match="new output folder"):
        streams.stream_clean_payments(
            spark, write_input_data(tmp_path / "in", 2), tmp_path / "out"
        )
