"""Tests for column expressions against exact arithmetic in Python."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from duebook.functions.dates import utc_day
from duebook.functions.lending import differs_from_flat_rate, flat_rate_instalment
from duebook.functions.numbers import (
    MONEY,
    clamp,
    ratio_in_hundredths,
    is_product_less_than,
)
from duebook.functions.parsing import safe_cast
from duebook.plans.sizing import create_local_df
from duebook.session import session_settings
from tests.support import to_tuples

LONGS = st.integers(-(2**63), 2**63 - 1)
TERMS_SCHEMA = "loan_amount long, interest_rate decimal(5,2), tenure_months int"

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def evaluate(spark, schema: str, rows: list[tuple], expression) -> list:
    return [
        value
        for (value,) in to_tuples(
            create_local_df(spark, rows, schema).select(expression)
        )
    ]


def round_half_up(value: Fraction) -> int:
    return math.floor(abs(value) + Fraction(1, 2)) * (1 if value >= 0 else -1)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_ratio_in_hundredths_rounds_half_away_from_zero(spark, either_mode):
    pairs = [(num, denom) for num in range(-410, 410) for denom in (1, 3, 8, 200, 400)]
    pairs += [(10**13 - 1, 2 * 10**15), (10**13, 2 * 10**15), (2**63 - 1, 1_000)]
    rounded = evaluate(
        spark, "a long, b long", [*pairs, (1, 0)], ratio_in_hundredths("a", "b")
    )
    assert rounded == [
        *(round_half_up(Fraction(100 * num, denom)) for num, denom in pairs),
        None,
    ]


@few_examples
@given(st.lists(st.tuples(LONGS, LONGS), min_size=50))
def test_product_comparison_is_exact_and_overflow_safe(spark, pairs):
    actual = evaluate(
        spark,
        "a long, b long",
        pairs,
        is_product_less_than(col("a"), 200, col("b"), 96),
    )
    assert actual == [left * 200 < right * 96 for left, right in pairs]


@few_examples
@given(
    st.lists(
        st.tuples(
            LONGS | st.integers(-(10**7), 10**11),
            st.decimals("-999.99", "999.99", places=2),
            st.integers(-2, 400) | st.integers(1, 2**31 - 1),
        ),
        min_size=100,
    )
)
def test_flat_rate_instalment_is_exact(spark, terms):
    def compute_instalment(amount: int, rate: Decimal, tenure: int) -> Decimal | None:
        if tenure < 1:
            return None
        cents = round_half_up(
            100 * amount * (1 + Fraction(rate) * tenure / 1200) / tenure
        )
        return Decimal(cents) / 100 if abs(cents) < 10**12 else None

    assert evaluate(spark, TERMS_SCHEMA, terms, flat_rate_instalment()) == [
        compute_instalment(*row) for row in terms
    ]


def test_flat_rate_check_allows_one_cent_tolerance(spark):
    emi_amounts = ["12999.98", "12999.99", "13000.00", "13000.01", "13000.02"]
    rows = [(360_000, Decimal(10), 36, Decimal(amount)) for amount in emi_amounts]
    differs = evaluate(
        spark,
        f"{TERMS_SCHEMA}, emi_amount decimal(12,2)",
        rows,
        differs_from_flat_rate(),
    )
    assert differs == [True, False, False, False, True]


def test_money_cast_rounds_from_shortest_decimal_representation(spark, either_mode):
    rng = Random(0)
    midpoints = [
        (rng.randrange(10 ** rng.randint(1, 11)) + 0.5) / 100 for _ in range(2_000)
    ]
    values = [
        math.nextafter(mid, toward)
        for mid in midpoints
        for toward in (0, mid, math.inf)
    ]
    values += [-value for value in values] + [
        0.0,
        -0.0,
        0.29,
        1.15,
        5e-324,
        9999999999.994,
    ]
    invalid_values = [9999999999.995, -1e10, 1e300, math.inf, math.nan, None]

    rows = [(value,) for value in values + invalid_values]
    actual = evaluate(spark, "x double", rows, safe_cast(col("x"), DoubleType(), MONEY))
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]
    assert actual == expected + [None] * len(invalid_values)


def test_integer_cast_truncates_or_returns_null(spark, either_mode):
    rows = [
        (value,)
        for value in (-0.9, 7.9, 3e9, -(2.0**63), 2.0**63, -1e19, math.nan, None)
    ]
    longs = evaluate(
        spark, "x double", rows, safe_cast(col("x"), DoubleType(), LongType())
    )
    ints = evaluate(
        spark, "x double", rows, safe_cast(col("x"), DoubleType(), IntegerType())
    )
    assert longs == [0, 7, 3_000_000_000, -(2**63), None, None, None, None]
    assert ints == [0, 7, None, None, None, None, None, None]


def test_date_cast_accepts_only_strict_iso_dates(spark, either_mode):
    # Deliberately malformed synthetic dates.
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024-02-29T00:00",
        "2024",
    ]
    rows = [
        (text,)
        for text in ("2024-02-29", *invalid_dates, "29/02/2024", "0000-01-01", "", None)
    ]
    dates = evaluate(
        spark, "x string", rows, safe_cast(col("x"), StringType(), DateType())
    )
    assert dates == [date(2024, 2, 29), *[None] * 10]


def test_clamp_preserves_null(spark):
    clamped = evaluate(
        spark, "x int", [(-5,), (5,), (50,), (None,)], clamp(col("x"), 0, 10)
    )
    assert clamped == [0, 5, 10, None]


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(*day, 23, 59, 59, 999_999, UTC)
        for day in ((2026, 6, 2), (1969, 12, 31))
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        dates = evaluate(
            spark, "x timestamp", [(ts,) for ts in timestamps], utc_day("x")
        )
    assert dates == [date(2026, 6, 2), date(1969, 12, 31)]
