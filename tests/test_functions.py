"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, rows_of
from vendamart.functions import calendar, commerce, geo, numbers, text, times
from vendamart.functions.classes import bucketize


def assert_expression_results(spark, expression, arg_types: str, *cases):
    """Check `expression` against each case: arguments of `arg_types`, then the expected value."""
    schema = ", ".join(
        f"arg{i} {data_type}" for i, data_type in enumerate(arg_types.split())
    )
    df = make_df(spark, schema, *[case[:-1] for case in cases])
    actual = [
        row[0] for row in df.select(expression(*map(F.col, df.columns))).collect()
    ]
    assert actual == [case[-1] for case in cases]


def test_parse_timestamp_requires_exact_format_and_valid_date(spark):
    assert_expression_results(
        spark,
        times.parse_timestamp,
        "string",
        ("2016-02-29 23:59:59", datetime(2016, 2, 29, 23, 59, 59)),
        ("2017-10-15 00:30:00", datetime(2017, 10, 15, 0, 30)),
        ("2017-02-29 10:00:00", None),
        ("2017-03-01 10:00:00.5", None),
        ("2017-03-01 10:00:00\n", None),
        ("2017-03-01", None),
        (None, None),
    )


def test_days_are_floored_and_hours_round_half_away_from_zero(spark):
    start = datetime(2017, 10, 15, 0, 30)
    arg_types = "timestamp_ntz timestamp_ntz"
    day_cases = {1: 0, -1: -1, -25: -2, 24: 1}
    hour_cases = {90: 2, -90: -2, 89: 1, 150: 3}
    assert_expression_results(
        spark,
        times.whole_days_between,
        arg_types,
        *[
            (start, start + timedelta(hours=offset), expected)
            for offset, expected in day_cases.items()
        ],
        (start, None, None),
    )
    assert_expression_results(
        spark,
        times.rounded_hours_between,
        arg_types,
        *[
            (start, start + timedelta(minutes=offset), expected)
            for offset, expected in hour_cases.items()
        ],
    )


def test_ntz_to_instant_interprets_timestamp_as_utc(spark):
    def to_epoch_micros(timestamp):
        return F.unix_micros(times.ntz_to_instant(timestamp))

    assert_expression_results(
        spark,
        to_epoch_micros,
        "timestamp_ntz",
        (datetime(1970, 1, 2, 0, 0, 0, 7), 86400000007),
    )


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    assert_expression_results(
        spark,
        numbers.rounded_ratio,
        "bigint bigint",
        (1, 8, Decimal("0.13")),
        (-1, 8, Decimal("-0.13")),
        (1, -8, Decimal("-0.13")),
        (5 * 10**14 - 1, 10**17, Decimal("0.00")),
        (1, 0, None),
        (None, 1, None),
    )


def test_freight_percentage_rounds_half_to_even_and_caps(spark):
    arg_types = "decimal(10,2) decimal(10,2)"
    assert_expression_results(
        spark,
        commerce.freight_percentage,
        arg_types,
        (32, 1, Decimal("3.12")),
        (0, 5, Decimal("50000.00")),
        (0, 100, None),
        (None, 5, None),
    )
    assert_expression_results(
        spark,
        lambda price, freight: commerce.freight_percentage(price, freight, cap=999.99),
        arg_types,
        (0, 99999999, Decimal("999.99")),
        (0, -100, None),
        (None, 5, None),
    )


def test_installment_categories(spark):
    cases = {
        0: "Short Term",
        1: "Cash/Single Payment",
        6: "Short Term",
        7: "Medium Term",
        13: "Long Term",
        None: "Long Term",
    }
    assert_expression_results(
        spark, commerce.installment_category, "int", *cases.items()
    )


def test_bucket_upper_bounds_are_inclusive(spark):
    def bucketize_weight(grams):
        return bucketize(grams, {"Light": 500, "Heavy": float("inf")})

    assert_expression_results(
        spark,
        bucketize_weight,
        "int",
        (0, None),
        (500, "Light"),
        (501, "Heavy"),
        (None, None),
    )


def test_title_case_capitalizes_after_any_non_letter(spark):
    assert_expression_results(
        spark,
        text.title_case,
        "string",
        ("santa d'oeste mogi-guaçu", "Santa D'Oeste Mogi-Guaçu"),
        (" ÁGUA\tBOA 7a 😊é ", " Água\tBoa 7A 😊É "),
        ("", ""),
        (None, None),
    )


def test_calendar_attributes_of_a_summer_sunday(spark):
    day_df = make_df(spark, "day date", [date(2017, 1, 1)])
    attributes_df = day_df.select(*calendar.calendar_attributes(F.col("day")).values())
    assert rows_of(attributes_df) == [
        (6, "Sunday", 1, 1, "January", 1, 2017, True, "Verão")
    ]


def test_map_region_requires_exact_state_code(spark):
    assert len(geo.STATES) == 27
    cases = {"SP": "Sudeste", "DF": "Centro-Oeste", "sp": "Unknown", None: "Unknown"}
    assert_expression_results(spark, geo.map_region, "string", *cases.items())


def test_haversine_distances(spark):
    assert_expression_results(
        spark,
        geo.haversine_km,
        "double double double double",
        (-23.5, -46.6, -23.5, -46.6, 0.0),
        (0.0, 0.0, 0.0, 90.0, pytest.approx(10007.543, abs=1e-3)),
        (-12.0, -60.0, 12.0, 120.0, pytest.approx(20015.087, abs=1e-3)),
        (None, 0.0, 1.0, 1.0, None),
    )
