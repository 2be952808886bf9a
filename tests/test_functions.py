"""Tests for column expressions on inputs that Spark's built-in cast and trim mishandle."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paycohort.functions.money import round_half_even, total, build_total_sql
from paycohort.functions.parsing import parse_amount, parse_date, parse_year
from paycohort.functions.text import (
    WHITE_SPACE,
    leaf_specialty,
    normalised,
    top_specialty,
)
from paycohort.runtime import create_small_df
from paycohort.schema import DOUBLE, TEXT, struct
from tests.support import get_physical_plan, settings


def apply_to_values(spark, function, values, data_type=TEXT) -> list:
    df = create_small_df(spark, [[value] for value in values], struct(value=data_type))
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_maps(spark, function, expected: dict, data_type=TEXT) -> None:
    assert (
        dict(
            zip(
                expected,
                apply_to_values(spark, function, expected, data_type),
                strict=True,
            )
        )
        == expected
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_amount(spark, either_ansi_mode):
    valid = {
        "12.50": 12.5,
        " 12.5\t": 12.5,
        "1250e-2": 12.5,
        "-3": -3.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
    }
    invalid = [
        "12d",
        "1f",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "$5",
        "12,50",
        "0x1p3",
        "1 2",
        "\xa05",
        "5\x01",
        ".",
        "",
        None,
    ]
    assert_maps(spark, parse_amount, valid | dict.fromkeys(invalid))


def test_parse_year(spark, either_ansi_mode):
    valid = {
        "2022": 2022,
        "2022.0": 2022,
        " 2022\n": 2022,
        "2.022e3": 2022,
        "-1": -1,
        "9007199254740993": 9007199254740993,
        "9007199254740993.0": 9007199254740993,
        "-9.223372036854775808e18": -(2**63),
        "\x0b+0002022." + "0" * 50: 2022,
        "0." + "0" * 50 + "2022e54": 2022,
        "-0.0e999": 0,
    }
    invalid = [
        "2022.5",
        "FY22",
        "2022d",
        "1e30",
        "9223372036854775808",
        "inf",
        "",
        None,
    ]
    invalid += [
        "2022.00000000000000001",
        "2022." + "0" * 50 + "1",
        "0." + "9" * 19,
        "1e-999999999",
    ]
    assert_maps(spark, parse_year, valid | dict.fromkeys(invalid))


def test_parse_date(spark, either_ansi_mode):
    valid = dict.fromkeys(["05/03/2022", "5/3/2022", "2022-05-03"], date(2022, 5, 3))
    valid["2/29/2024"] = date(2024, 2, 29)
    invalid = [
        "2/29/2023",
        "13/01/2022",
        "00/00/0000",
        "01/01/0000",
        "2022-5-3",
        "2022",
        "2022-05-03 10:00",
        "5/3/2022\n",
        "",
        None,
    ]
    assert_maps(spark, parse_date, valid | dict.fromkeys(invalid))


def test_extracts_top_and_leaf_specialty(spark):
    assert_maps(
        spark,
        top_specialty,
        {" A |B|C": "A", "A": "A", "|B": "", "": "", None: "Unknown"},
    )
    assert_maps(
        spark, leaf_specialty, {"A|B| C\t": "C", "A": "A", "A|": "", None: None}
    )


@pytest.mark.parametrize("function", [normalised, top_specialty])
def test_trims_only_potentially_padded_strings(spark, function):
    boundary_chars = [*WHITE_SPACE, "", "!", "~", "\x00", "\x7f", "É"]
    texts = [
        text
        for char in boundary_chars
        for text in (char, f"{char}A", f"A{char}", f"A{char}B")
    ]
    assert apply_to_values(spark, function, texts) == [text.strip() for text in texts]
    plan = get_physical_plan(
        spark.range(1).select(function(F.col("id").cast("string")).alias("text"))
    )
    assert "trim" not in plan.partition("ELSE")[0]


@hypothesis_settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text("aZéß. \t\n\x1c\x85\xa0\u2003\u200b\u3000", max_size=6), min_size=20
    )
)
def test_name_normalisation_matches_python(spark, names):
    assert apply_to_values(spark, normalised, names) == [
        name.upper().strip() for name in names
    ]


@hypothesis_settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0, 2, 5]).flatmap(
            lambda places: st.decimals(-(10**8), 10**8, places=places)
        )
    )
)
def test_totals_are_exact(spark, amounts):
    assert compute_total(spark, [*map(float, amounts), None]) == float(sum(amounts))


def compute_total(spark, amounts: list[float | None]) -> float:
    """Return the total of `amounts`, asserting that the Column and SQL implementations agree."""
    (column_total,) = apply_to_values(
        spark, lambda amount: total(amount)["value"], amounts, DOUBLE
    )
    (sql_total,) = apply_to_values(
        spark, lambda _: F.expr(build_total_sql("value")), amounts, DOUBLE
    )
    assert column_total == (sql_total or 0)
    return column_total


def test_offsetting_amounts_cancel_without_precision_loss(spark):
    assert compute_total(spark, [0.1, 0.2, -0.3]) == 0
    assert (
        compute_total(spark, [1e20, 0.01, -1e20])
        == compute_total(spark, [9e14, 0.01, -9e14])
        == 0.01
    )


def test_total_handles_extreme_finite_amounts(spark, either_ansi_mode):
    assert (
        compute_total(spark, [1.0, 1e30]) == 1e30
        and compute_total(spark, [1e308]) == 1e308
    )
    assert (
        compute_total(spark, [1e30, 1e-12, 7.7, -1e30, -7.7]) == 1e-12
        and compute_total(spark, [5e-324]) == 5e-324
    )
    assert compute_total(
        spark, [0.123456789012345, 1e-12, -0.123456789012345]
    ) == pytest.approx(1e-12, rel=1e-9, abs=0)


def test_rounds_half_to_even(spark):
    assert_maps(
        spark,
        lambda value: round_half_even(value, 1),
        {0.25: 0.2, 0.35: 0.4, 0.15 * 3: 0.4, 0.251: 0.3, -0.25: -0.2},
        DOUBLE,
    )
