"""Tests for exact arithmetic, parsing and formatting, using Python as the reference."""

import datetime as dt
import math
import re
import statistics
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebell.functions import cells, dates, exact

batch_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
whole_numbers = st.integers(-(10**18), 10**18) | st.integers(-9, 9)


def evaluate(spark, expression, **columns):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def round_half_away_from_zero(value: Fraction) -> int:
    return math.floor(abs(value) + Fraction(1, 2)) * (1 if value > 0 else -1)


@batch_test_settings
@given(st.lists(st.tuples(whole_numbers, whole_numbers), min_size=40))
@example([(1, 2), (-1, 2), (1, -2), (-3, -2), (0, -7), (5, 0), (10000, 20001)])
def test_divide_half_up_is_exact(spark, pairs):
    numerators, denominators = zip(*pairs)
    actual = evaluate(
        spark,
        exact.divide_half_up(F.col("a"), F.col("b")),
        a=numerators,
        b=denominators,
    )
    assert actual == [
        round_half_away_from_zero(Fraction(a, b)) if b else None for a, b in pairs
    ]


def test_exact_mean_avoids_double_rounding(spark):
    df = spark.range(20001).select((F.col("id") == 0).cast("decimal(8,4)").alias("x"))
    assert df.agg(exact.exact_mean("x")).first()[0] == Decimal("0.0000")


def test_variance_is_exact_for_large_values_and_handles_overflow(spark):
    def compute_variance(count, total, sum_of_squares):
        sums = (F.lit(Decimal(number)) for number in (total, sum_of_squares))
        return (
            spark.range(1).select(exact.sample_variance(F.lit(count), *sums)).first()[0]
        )

    values = [10**8 + offset for offset in (1, 2, 4)]
    sum_of_squares = sum(value**2 for value in values)
    assert compute_variance(3, sum(values), sum_of_squares) == statistics.variance(
        values
    )
    assert compute_variance(1, 5, 25) is None
    assert compute_variance(10**12, 0, 10**28) == pytest.approx(10**16)


@batch_test_settings
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=40))
@example([1e7, -1.5e7, 12345678.125, 1e-3, -9.5e-4, 1e300, 5e-324, 0.0])
def test_format_number_round_trips_without_scientific_notation(spark, values):
    formatted = evaluate(spark, cells.format_number(F.col("x")), x=values)
    assert all(re.fullmatch(r"-?\d+\.\d+", text) for text in formatted)
    assert list(map(float, formatted)) == values


def test_format_decimal_omits_exponent_and_trailing_zeros(spark):
    expected = ["0", "100", "-0.0000000001", "5.125"]
    values = pa.array(map(Decimal, expected), pa.decimal128(38, 18))
    assert evaluate(spark, cells.format_decimal("x"), x=values) == expected


def test_number_parsing_accepts_only_plain_decimal_notation(spark):
    valid_cases = {
        "12": "12.00",
        "-0.005": "-0.01",
        "1.004999": "1.00",
        "9" * 15: "9" * 15,
    }
    invalid_inputs = ["", " 1", "1\n", "+1", "1e2", "1.", ".5", "NaN", "١", "1" * 16]
    actual = evaluate(
        spark, cells.parse_number(F.col("x"), 18, 2), x=[*valid_cases, *invalid_inputs]
    )
    assert actual == [
        *map(Decimal, valid_cases.values()),
        *[None] * len(invalid_inputs),
    ]
    assert evaluate(spark, cells.parse_count(F.col("x")), x=["1200.0", "-2.5"]) == [
        1200,
        -3,
    ]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2025-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "0000-01-01",
        "2024",
    ]
    actual = evaluate(spark, cells.parse_date(F.col("x")), x=date_strings)
    assert actual == [dt.date(2024, 2, 29)] + [None] * 5


def test_date_literal_supports_extreme_dates_and_null(spark):
    days = (dt.date(25, 3, 1), dt.date(1582, 10, 10), dt.date.max, None)
    assert spark.range(1).select(*map(dates.date_literal, days)).first() == days


@pytest.mark.parametrize("period", dates.PERIODS)
def test_period_start_matches_python_implementation(spark, period):
    days = [dt.date(2023, 12, 20) + dt.timedelta(days=offset) for offset in range(80)]
    actual = evaluate(spark, dates.period_start("x", period), x=days)
    assert actual == [dates.period_start_of(day, period) for day in days]
