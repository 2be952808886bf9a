"""Edge case tests for distributions, concentration and churn, with hand-computed expected values."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from paycohort.operators import churn, concentration, distributions, market, trends
from paycohort.operators.cleaning import cast_numeric_columns
from paycohort.plans import sql
from tests.support import assert_rows_equal, payment, make_raw_payments


def make_typed_payments(spark, amounts):
    """Build one typed payment per amount, each with a distinct HCP and manufacturer."""
    return cast_numeric_columns(
        make_raw_payments(
            spark,
            [
                payment(str(i), str(amount), payer=f"M{i}")
                for i, amount in enumerate(amounts)
            ],
        )
    )


def make_amount_frequencies(spark, amounts):
    return distributions.compute_amount_frequencies(make_typed_payments(spark, amounts))


def test_summary_statistics(spark):
    row = distributions.describe_amounts(
        make_amount_frequencies(spark, [1, 2, 3, 10, "n/a"])
    ).first()
    assert tuple(row) == pytest.approx(
        (4, 4.0, 4.082483, 1.0, 1.75, 2.5, 4.75, 9.79, 10.0, 1.763633)
    )


@pytest.mark.parametrize(
    ("amounts", "deviation", "skewness"),
    [([0.1], None, None), ([0.1] * 2, 0, None), ([0.1] * 3, 0, 0)],
)
def test_summary_statistics_for_small_or_constant_samples(
    spark, amounts, deviation, skewness
):
    row = distributions.describe_amounts(
        make_amount_frequencies(spark, amounts)
    ).first()
    assert (row.stddev_amount, row.skewness) == (deviation, skewness)


@pytest.mark.parametrize(
    "amounts", [[4.0] * 3, [cents / 100 for cents in range(10, 361)], [-5.0, -1.0]]
)
def test_histograms_match_numpy_at_bin_edges(spark, amounts):
    bins = (
        distributions.build_amount_histograms(make_amount_frequencies(spark, amounts))
        .orderBy("bin")
        .collect()
    )
    counts, edges = np.histogram(amounts, 50)
    assert [row.n_payments for row in bins if row.scale == "raw"] == counts.tolist()
    assert [row.lower_edge for row in bins if row.scale == "raw"] == pytest.approx(
        edges[:-1]
    )
    assert sum(row.n_payments for row in bins if row.scale == "clipped") == len(amounts)
    assert sum(row.scale == "log" for row in bins) == (50 if max(amounts) > -1 else 0)


def test_density_requires_two_distinct_values_per_scale(spark):
    assert distributions.estimate_amount_density(
        make_amount_frequencies(spark, [3, 3])
    ).isEmpty()
    assert_rows_equal(
        distributions.estimate_amount_density(make_amount_frequencies(spark, [-2, 3]))
        .groupBy("scale")
        .count(),
        [("raw", 200)],
    )


@pytest.mark.parametrize(
    ("totals", "figures"),
    [
        ([50, 25, 10, 5, 4, 2, 1, 1, 1, 1], (20.0, 50.0)),
        ([0.7, 0.1, 0.1, 0.1], (50.0, 0.0)),
        ([5, -5], (None, None)),
    ],
)
def test_pareto_metrics(spark, spread_out, totals, figures):
    ranked_df = concentration.rank_by_spend(
        concentration.sum_spend_by_hcp(make_typed_payments(spark, totals))
    )
    assert_rows_equal(concentration.compute_pareto_metrics(ranked_df), [figures])


def test_concentration_ratios_sum_rounded_shares(spark):
    assert_rows_equal(
        market.compute_concentration_ratios(
            market.market_share(make_typed_payments(spark, [1] * 6))
        ),
        [(83.5, 100.2)],
    )
    assert_rows_equal(
        market.compute_concentration_ratios(
            market.market_share(make_typed_payments(spark, [1, -1]))
        ),
        [(None, None)],
    )


def test_yoy_change_is_null_after_missing_year_or_zero_total(spark):
    rows = [
        payment(amount="0", year="2020"),
        payment(year="2021"),
        payment(year="2023"),
        payment(amount="15", year="2024"),
    ]
    changes_df = trends.summarise_by_year(
        cast_numeric_columns(make_raw_payments(spark, rows))
    ).select("program_year", "amount_change_pct")
    assert_rows_equal(
        changes_df, [(2020, None), (2021, None), (2023, None), (2024, 50.0)]
    )


def test_payment_gap_must_exceed_six_calendar_months(spark):
    payment_dates = [
        ("a", "8/31/2022"),
        ("a", "2/28/2023"),
        ("b", "8/31/2022"),
        ("b", "2022-08-31"),
        ("b", "3/1/2023"),
        ("c", "2/28/2022"),
    ]
    assert_rows_equal(
        churn.find_payment_gaps(
            make_raw_payments(
                spark,
                [
                    payment(hcp, date=payment_date)
                    for hcp, payment_date in payment_dates
                ],
            )
        ),
        [
            ("b", date(2022, 8, 31), date(2023, 2, 28), date(2023, 3, 1), 182),
            ("c", date(2022, 2, 28), date(2022, 8, 28), None, 366),
        ],
    )


def test_spend_drop_of_exactly_half_is_not_flagged(spark):
    prior_year_payments = [
        payment(hcp, amount) for hcp in "ab" for amount in ("0.10", "0.20")
    ]
    drops_df = churn.compute_spend_drops(
        cast_numeric_columns(
            make_raw_payments(
                spark,
                [
                    *prior_year_payments,
                    payment("a", "0.15", "2023"),
                    payment("b", "0.14", "2023"),
                ],
            )
        )
    )
    assert_rows_equal(
        drops_df.select("covered_recipient_profile_id", "at_risk"),
        [("a", False), ("b", True)],
    )
