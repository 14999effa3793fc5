"""Edge case tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from garoa.functions import display, numeric, text, weather
from garoa.schemas import BYTES, DOUBLE, INT, LONG, TEXT, build_schema
from garoa.session import create_small_df


def apply_to_values(spark, func, values, data_type=TEXT):
    df = create_small_df(
        spark, [(value,) for value in values], build_schema(cell=data_type)
    )
    return [row[0] for row in df.select(func(col("cell"))).collect()]


def assert_maps(spark, func, cases: dict, data_type=TEXT):
    assert dict(zip(cases, apply_to_values(spark, func, cases, data_type))) == cases


def test_parse_decimal_comma_accepts_comma_or_point(spark):
    cases = {
        ",8": 0.8,
        "-,5": -0.5,
        " 1,5 ": 1.5,
        "+2.": 2.0,
        "3,7e-17": 3.7e-17,
        "1E3": 1000.0,
    }
    assert_maps(spark, text.parse_decimal_comma, cases)


def test_jvm_specific_and_malformed_numbers_parse_as_null(spark):
    invalid = ["NaN", "Infinity", "1d", "2f", "0x1p3", "1\n", "\t1"]
    invalid += ["", " ", "1,2,3", "1.000,5", "-", "e5"]
    assert apply_to_values(spark, text.parse_decimal_comma, [*invalid, None]) == [
        None
    ] * (len(invalid) + 1)


def test_parse_date_requires_valid_full_iso_date(spark):
    invalid = [
        "2026-02-30",
        "2026-1-2",
        "2026",
        "2026-01-02T00:00",
        "0000-01-01",
        "02-01-2026",
        "",
    ]
    assert_maps(
        spark,
        text.parse_date,
        {" 2024-02-29 ": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_integer_parser_requires_unsigned_digits_within_range(spark):
    invalid = ["-1", "+1", "1,0", "1.0", "99999999999"]
    assert_maps(spark, text.get_parser(INT), {" 007 ": 7, **dict.fromkeys(invalid)})
    with pytest.raises(TypeError):
        text.get_parser(BYTES)


@pytest.mark.parametrize("delimiter", [";", "|", "\t", ","])
def test_split_fields_ignores_quoted_delimiters(spark, delimiter):
    def parse_fields(line):
        return transform(text.split_fields(line, lit(delimiter)), text.unquote)

    lines = [line.replace("_", delimiter) for line in ['_a__"b_""c"""_', 'say "hi"_""']]
    expected = [["", "a", "", f'b{delimiter}"c"', ""], ['say "hi"', ""]]
    assert apply_to_values(spark, parse_fields, lines) == expected


def test_round_half_even_scales_before_rounding(spark):
    cases = {0.125: 0.12, 0.135: 0.14, 1.015: 1.01, None: None}
    assert_maps(spark, lambda x: numeric.round_half_even(x, 2), cases, DOUBLE)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.decimals(-5000, 5000, places=2), min_size=1, max_size=200))
def test_exact_sum_matches_decimal_sum(spark, values):
    total = apply_to_values(spark, numeric.exact_sum, list(map(float, values)), DOUBLE)
    assert total == [float(sum(values, Decimal(0)))]


def test_exact_sum_preserves_precision_beyond_four_decimal_places(spark):
    total = apply_to_values(spark, numeric.exact_sum, [10 / 3.6] * 3, DOUBLE)
    assert total == [pytest.approx(30 / 3.6, rel=1e-15)]


def test_sentinel_and_non_finite_values_become_null(spark):
    values = [float("nan"), float("inf"), -9999.0, None, -9998.9, 0.0]
    assert apply_to_values(spark, weather.observed, values, DOUBLE) == [None] * 4 + [
        -9998.9,
        0.0,
    ]


def test_null_precipitation_is_neither_wet_nor_dry(spark):
    assert_maps(spark, weather.is_wet, {1.0: True, 0.9: False, None: False}, DOUBLE)
    assert_maps(spark, weather.is_dry, {1.0: False, 0.9: True, None: False}, DOUBLE)


def test_formats_counts_and_percentages(spark):
    assert_maps(spark, display.count_text, {0: "0", 1234567: "1,234,567"}, LONG)
    percent_cases = {800: "0.12%", 1: "100.00%", 0: None}
    assert_maps(
        spark, lambda total: display.format_percent(lit(1), total), percent_cases, LONG
    )
