"""Test column expressions for money, strict parsing and time handling."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql import functions as F

from tallyhouse.functions import money, parsing, times, with_columns_no_pushdown
from tallyhouse.functions.bands import discount_tier, price_category
from tests.rows import INFINITY, NAN, create_df, get_physical_plan


def evaluate(spark, expression, data_type, inputs):
    df = create_df(spark, f"x {data_type}", *[(value,) for value in inputs])
    return df.select(expression).toArrow().column(0).to_pylist()


def test_to_cents_rounds_shortest_decimal_representation(spark):
    rng = Random(1)
    midpoints = [(10 * rng.randrange(10 ** (n % 12)) + 5) / 1000 for n in range(3000)]
    neighbours = [
        math.nextafter(midpoint, target)
        for midpoint in midpoints
        for target in (0, INFINITY)
    ]
    amounts = [sign * amount for amount in midpoints + neighbours for sign in (1, -1)]
    expected = [
        Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in amounts
    ]
    assert (
        evaluate(spark, money.from_cents(money.to_cents("x")), "double", amounts)
        == expected
    )


def test_to_cents_returns_null_for_out_of_range_and_non_finite_amounts(spark):
    amounts = [9_999_999_999.994, 9_999_999_999.995, -1e300, NAN, INFINITY, None]
    assert (
        evaluate(spark, money.to_cents("x"), "double", amounts)
        == [10**12 - 1] + [None] * 5
    )


def test_division_rounds_half_away_from_zero_without_double_rounding(spark):
    # The third quotient is 0.00499999995, which a decimal division would first round to 0.005.
    cases = [("0.05", 2), ("-0.05", 2), ("500000", 10**8 + 1), ("1", 0), ("1", -1)]
    df = create_df(
        spark, "amount decimal(22,2), n long", *[(Decimal(a), n) for a, n in cases]
    )
    quotients = [
        row[0] for row in df.select(money.divide_to_cents("amount", "n")).collect()
    ]
    assert quotients == [Decimal("0.03"), Decimal("-0.03"), Decimal("0.00"), None, None]


def test_price_category_and_discount_tier_boundaries(spark):
    categories = evaluate(
        spark, price_category("x"), "double", [49.99, 50, 199.99, 200, NAN, None]
    )
    assert categories == ["Low", "Medium", "Medium", "High", "High", "High"]
    tiers = evaluate(
        spark, discount_tier("x"), "double", [500, 500.01, 1000, 1000.01, NAN, None]
    )
    assert tiers == ["Basic", "Standard", "Standard", "Premium", "Premium", "Basic"]


def test_strict_parsing_rejects_values_that_cast_accepts(spark):
    integers = ["+7", "-0", " 7", "7\n", "7.0", "٣", "2147483648"]
    parsed = evaluate(spark, parsing.parse_integer("x", "int"), "string", integers)
    assert parsed == [7, 0] + [None] * 5
    numbers = ["1e3", "-.5", "5.", "1f", "0x1p3", "Infinity", "nan", "."]
    parsed = evaluate(spark, parsing.parse_number("x"), "string", numbers)
    assert parsed == [1000, -0.5, 5] + [None] * 5
    dates = ["2024-02-29", "2023-02-29", "2024-2-29", "2024-02-29T00:00", "2024"]
    parsed = evaluate(spark, parsing.parse_date("x"), "string", dates)
    assert parsed == [date(2024, 2, 29)] + [None] * 4


def test_days_begin_at_midnight_utc(spark):
    midnights = [times.utc(2024, 3, 1), times.utc(1970, 1, 1)]
    timestamps = [
        ts - timedelta(microseconds=offset) for ts in midnights for offset in (0, 1)
    ]
    dates = evaluate(spark, times.utc_date("x"), "timestamp", timestamps)
    assert dates == [ts.date() for ts in timestamps]
    timestamp_expr = times.utc_timestamp_at("x", timedelta(hours=2))
    assert evaluate(spark, timestamp_expr, "date", [date(2024, 3, 1)]) == [
        times.utc(2024, 3, 1, 2)
    ]


def test_filter_pushdown_does_not_duplicate_computed_expression(spark):
    hashed_df = with_columns_no_pushdown(
        spark.range(10), id=F.md5(F.col("id").cast("string"))
    )
    filtered_df = hashed_df.filter("id > '4' AND id < 'd'")
    assert get_physical_plan(filtered_df).count("md5(") == 1
    assert filtered_df.columns == ["id"]
