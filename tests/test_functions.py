from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from revloom.functions import arithmetic, dates, money, text


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: tuple(spark.range(1).select(*expressions).first())


def timestamp_ntz_literal(value: str | None):
    return lit(value).cast("timestamp_ntz")


@pytest.mark.parametrize(
    ("unit", "start", "end", "expected"),
    [
        ("hour", "2024-05-01 10:59:30", "2024-05-01 11:00:10", 1),
        ("hour", "2024-05-01 10:00:00", "2024-05-01 10:59:59", 0),
        ("minute", "2024-05-01 11:00:10", "2024-05-01 10:59:30", -1),
        ("minute", "2024-03-10 01:30:00", "2024-03-10 02:30:00", 60),
        ("minute", "1969-12-31 23:59:30", "1970-01-01 00:00:10", 1),
        ("day", "2024-02-28 23:59:00", "2024-03-01 00:00:00", 2),
        ("month", "2024-01-31", "2024-02-01", 1),
        ("month", "2024-01-01", None, None),
    ],
)
def test_boundary_diff_counts_boundaries_not_elapsed_time(
    evaluate, unit, start, end, expected
):
    assert evaluate(
        dates.boundary_diff(
            unit, timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    ) == (expected,)


def test_period_start_and_shift_date(evaluate):
    sunday = lit(date(2024, 3, 31))
    assert evaluate(
        dates.period_start(sunday, "week"),
        dates.period_start(sunday, "quarter"),
        dates.shift_date("month", -1, sunday),
        dates.shift_date("day", 1, sunday),
    ) == (date(2024, 3, 25), date(2024, 1, 1), date(2024, 2, 29), date(2024, 4, 1))


def test_unsupported_units_raise_value_error(spark):
    with pytest.raises(ValueError, match="grain"):
        dates.period_start("day", "fortnight")
    with pytest.raises(ValueError, match="unit"):
        dates.boundary_diff("year", "start", "end")


def test_month_spine_is_inclusive_and_empty_for_reversed_range(spark):
    spine = dates.month_spine(spark, date(2023, 12, 15), date(2024, 2, 1), "month")
    assert [row.month for row in spine.collect()] == [
        date(2023, 12, 1),
        date(2024, 1, 1),
        date(2024, 2, 1),
    ]
    assert dates.month_spine(
        spark, date(2024, 2, 1), date(2024, 1, 31), "month"
    ).isEmpty()


def test_money_conversions_round_half_away_from_zero(evaluate):
    assert evaluate(
        money.dollars_to_cents(lit(Decimal("-0.005"))),
        money.dollars_to_cents(lit(Decimal("9999999999999999.99"))),
        money.cents_to_dollars(lit(-250), scale=0),
        money.cents_to_dollars(lit(1999)),
    ) == (-1, 999_999_999_999_999_999, Decimal(-3), Decimal("19.99"))


def test_division_by_zero(evaluate):
    six = lit(6)
    zero = lit(0)
    null = lit(None).cast("int")
    quotients = [
        arithmetic.div_or_zero(*pair)
        for pair in [(six, six), (six, zero), (six, null), (null, zero)]
    ]
    assert evaluate(*quotients, arithmetic.ratio(six, zero)) == (1, 0, None, None, None)


def test_text_functions_handle_unicode_whitespace(evaluate):
    padded = lit(f"{text.WHITE_SPACE}größe{text.WHITE_SPACE}x{text.WHITE_SPACE}")
    assert evaluate(text.normalize_sql(padded), text.strip(padded)) == (
        "GRÖSSE X",
        f"größe{text.WHITE_SPACE}x",
    )


def test_word_tokens_keep_underscores_and_drop_single_characters(evaluate):
    assert evaluate(text.word_tokens(lit("A Start_Date, 北京 & 42!"))) == (
        ["start_date", "北京", "42"],
    )


@pytest.mark.parametrize(
    ("prompt", "expected"),
    [
        ("__Top 10: cafés?!", "top_10_caf_s"),
        ("a" * 39 + " cut here", "a" * 39 + "_"),
        ("¿北?", ""),
        (None, ""),
    ],
)
def test_slugify(evaluate, prompt, expected):
    assert evaluate(text.slugify(lit(prompt))) == (expected,)
