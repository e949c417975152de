"""Tests for column expressions and statistical distributions."""

import math

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pytest import approx

from gazeframe.functions import distributions, numbers, text
from gazeframe.functions.quoting import identifier, literal
from tests import brute_force
from tests.support import make_df


@pytest.fixture
def evaluate(spark):
    def evaluate_column(dtype, values, column):
        df = make_df(spark, f"i int, v {dtype}", *enumerate(values))
        return [row[0] for row in df.orderBy("i").select(column).collect()]

    return evaluate_column


def test_literals_and_identifiers_are_escaped(spark):
    values = ["it's", "back\\slash", '"', "%s", "\n", "", 0.1, -3, True, None, math.inf]
    row = (
        spark.range(1)
        .selectExpr(*map(literal, values), f"1 AS {identifier('a`b.c')}")
        .first()
    )
    assert list(row)[:-1] == values
    assert row["a`b.c"] == 1


def test_non_finite_numbers_become_null(evaluate):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate("double", values, numbers.finite_or_null("v")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parses_manually_entered_numbers(evaluate):
    valid = {" 61": 61.0, "48.0": 48.0, "-.5 ": -0.5, "1e2": 100.0}
    invalid = [
        "NC",
        "about 40",
        "",
        "12f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        None,
    ]
    actual = evaluate("string", [*valid, *invalid], numbers.try_parse_number("v"))
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_is_half_pixel_handles_negative_values(evaluate):
    values = [10.5, -0.5, 10.0, 10.25, math.nextafter(-0.5, 0), math.inf]
    expected = [True, True, False, False, False, False]
    assert evaluate("double", values, numbers.is_half_pixel(["v"])) == expected


def test_negative_times_round_down(evaluate):
    actual = evaluate(
        "bigint", [-101, -100, -33, 0, 99, 100], numbers.floor_to("v", 100)
    )
    assert actual == [-200, -100, -100, 0, 0, 100]


def test_bucketize_uses_right_closed_intervals(evaluate):
    bucket = numbers.bucketize("v", [0, 200, 400], overflow=9)
    assert evaluate("int", [0, 1, 200, 201, 400, 401], bucket) == [9, 1, 1, 2, 2, 9]


def test_middle_band_includes_both_thresholds(evaluate):
    actual = evaluate(
        "int", [12, 13, 16, 17, None], numbers.threshold_bands("v", 13, 16)
    )
    assert actual == ["low", "middle", "middle", "high", None]


def test_extract_name_field_returns_null_for_missing_field(evaluate):
    actual = evaluate(
        "string", ["a_b_c", "a", "a__c", "a_", None], text.extract_name_field("v", 1)
    )
    assert actual == ["b", None, "", "", None]


def test_patterns_are_stripped_sequentially(evaluate):
    stripped = text.strip_patterns("v", ["Fr", "Eng"])
    assert evaluate("string", ["FrMixed", "EFrngSingle", "FEngr"], stripped) == [
        "Mixed",
        "Single",
        "Fr",
    ]


def test_recode_maps_null_to_default(evaluate):
    recoded = text.recode("v", {"F": "female"}, default="male")
    assert evaluate("string", ["F", "f", None], recoded) == ["female", "male", "male"]


def test_composite_key_uses_placeholder_for_null(evaluate):
    assert evaluate("string", ["a", None], text.compose_key(["v", "i"])) == [
        "a_0",
        "NA_1",
    ]


def test_format_numbers_rounds_half_to_even_without_scientific_notation(evaluate):
    values = [0.125, 0.375, 40.0, 1e-9, -1e-9, 1e12, None]
    padded = ["0.12", "0.38", "40.00", "0.00", "0.00", "1000000000000.00", None]
    trimmed = ["0.12", "0.38", "40", "0", "0", "1000000000000", None]
    assert (
        evaluate("double", values, text.format_numbers("%s", "v", digits=2)) == padded
    )
    assert (
        evaluate("double", values, text.format_numbers("%s", "v", digits=2, trim=True))
        == trimmed
    )


def test_format_p_value_omits_leading_zero(evaluate):
    actual = evaluate(
        "double", [0.0314, 0.0004, 0.0006, 1.0, None], text.format_p_value("v")
    )
    assert actual == [".031", "< .001", ".001", "1.000", None]


def test_tail_probabilities_match_closed_forms():
    for t in (0.0, 0.3, 1.0, 12.0, 1e6):
        assert distributions.t_tail(t, 1) == approx(
            2 * math.atan2(1, t) / math.pi, rel=1e-12
        )
    assert distributions.f_survival(3.0, 2, 10) == approx(
        (1 + 2 * 3.0 / 10) ** -5, rel=1e-12
    )
    assert distributions.chi_squared_survival(7.0, 2) == approx(
        math.exp(-3.5), rel=1e-12
    )


def test_distributions_converge_to_normal_for_large_samples():
    assert distributions.t_tail(1.959964, 1e8) == approx(0.05, rel=1e-5)
    assert distributions.f_quantile(0.95, 1e7, 1e8) == approx(
        1 + 1.644854 * 2.2e-7**0.5, rel=1e-6
    )
    assert distributions.t_tail(500.0, 1e6) == 0


@hypothesis_settings(deadline=None, derandomize=True)
@given(st.floats(0.01, 50), st.integers(1, 30), st.integers(1, 500))
def test_survival_functions_match_numerical_integration(value, df1, df2):
    expected = brute_force.f_tail(value, df1, df2)
    assert distributions.f_survival(value, df1, df2) == approx(
        expected, rel=1e-8, abs=0
    )
    expected = brute_force.chi_squared_tail(value, df1)
    assert distributions.chi_squared_survival(value, df1) == approx(
        expected, rel=1e-8, abs=0
    )


@hypothesis_settings(deadline=None, derandomize=True)
@given(st.floats(0.5, 0.999), st.floats(1, 200), st.floats(1, 200))
def test_f_quantile_is_consistent_with_survival_function(probability, df1, df2):
    quantile = distributions.f_quantile(probability, df1, df2)
    assert distributions.f_survival(quantile, df1, df2) == approx(
        1 - probability, rel=1e-9
    )
