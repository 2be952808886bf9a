"""Tests that totals include extremely large and small amounts. All payments are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from paycohort.plans.catalogue import discover_jobs
from paycohort.schema import HCP_ID
from tests.support import create_data_dir, payment, to_sorted_tuples

AMOUNTS = {
    "A": ["1e30", "5.00"],
    "B": ["1e-12"],
    "C": ["1e30", "0.10", "0.20", "-1e30"],
    "D": ["2e-12"],
}
PAYMENTS = [
    payment(name, amount, payer=name, date=f"{month}/1/2022")
    for month, (name, amounts) in enumerate(AMOUNTS.items(), start=1)
    for amount in amounts
]
EXPECTED_RANKS = [("A", 1, 1e30), ("B", 4, 1e-12), ("C", 2, 0.3), ("D", 3, 2e-12)]


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            "hcp_features",
            [HCP_ID, "share_food"],
            [(name, 1.0, total) for name, _, total in EXPECTED_RANKS],
        ),
        ("market_share", ["manufacturer", "position"], EXPECTED_RANKS),
        ("lorenz_curve", [HCP_ID, "position"], EXPECTED_RANKS),
        (
            "stream_monthly_totals",
            ["month"],
            [(month, row[2]) for month, row in enumerate(EXPECTED_RANKS, start=1)],
        ),
    ],
)
def test_totals_include_extreme_amounts(spark, tmp_path, job, columns, expected):
    timestamp = datetime(2022, 6, 1)
    feed = [
        (n, n, "NEW", timestamp, timestamp, *fields)
        for n, fields in enumerate(PAYMENTS)
    ]
    result_df = discover_jobs()[job](
        spark, create_data_dir(tmp_path, payments_raw=PAYMENTS, payment_feed=feed)
    )
    assert to_sorted_tuples(result_df.select(*columns, "total_amount")) == expected
