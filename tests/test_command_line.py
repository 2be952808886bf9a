from __future__ import annotations

import pytest

from paycohort.__main__ import main
from paycohort.plans.catalogue import discover_jobs
from tests.support import assert_rows_equal, create_data_dir, payment


def test_help_lists_every_job_with_description(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_accepts_job_parameters_as_cli_options(spark, tmp_path, capsys):
    matching_payment = payment("wanted", year="2024", state="CA")
    data_dir = create_data_dir(
        tmp_path / "data",
        payments_raw=[matching_payment, payment(state="CA"), payment(year="2024")],
    )
    main(
        [
            "state_extract",
            data_dir,
            "--state",
            "CA",
            "--years",
            "2024",
            "2025",
            "--save-to",
            f"{tmp_path}/result",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), [matching_payment])
    assert "wanted" in capsys.readouterr().out


def test_accepts_forest_settings_as_cli_options(spark, tmp_path, capsys):
    main(
        [
            "feature_importance",
            create_data_dir(tmp_path, payments_raw=map(payment, "123")),
            "--n-trees",
            "2",
            "--show",
            "1",
        ]
    )
    assert "cat__specialty_infrequent" in capsys.readouterr().out
