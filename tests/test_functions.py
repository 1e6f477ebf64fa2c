from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from guildmart.functions.columns import explode_matching_labels, first_matching_label
from guildmart.functions.dates import (
    age_on,
    timestamp_ntz_literal,
    month_label,
    month_number,
    seconds_between,
)
from guildmart.functions.money import mean_price, platform_income
from guildmart.functions.text import normalise_text_or_null


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_commission_rounds_half_away_from_zero(spark):
    amounts = [
        (Decimal(amount),) for amount in ("25.00", "-25.00", "24.99", "99999999999.99")
    ] + [(None,)]
    assert evaluate(
        spark, platform_income("money"), "money decimal(15,2)", amounts
    ) == [3, -3, 2, 10**10, None]


def test_mean_price_is_rounded_only_once(spark):
    totals = [
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal("4999.99"), 1_000_000),
        (None, 0),
    ]
    means = evaluate(
        spark, mean_price("total", "orders"), "total decimal(20,2), orders long", totals
    )
    assert means == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.00"), None]


def test_month_numbers_are_consecutive_across_years_and_format_as_periods(spark):
    dates_df = spark.createDataFrame(
        [(date(2024, 12, 31),), (date(2025, 1, 1),)], "day date"
    )
    months = (
        dates_df.select(month_number("day").alias("month"))
        .select("month", month_label("month"))
        .collect()
    )
    assert [label for _, label in months] == ["2024-12", "2025-01"]
    assert months[1].month - months[0].month == 1


def test_leap_day_birthday_increments_age_on_march_first_in_non_leap_years(spark):
    rows = [
        (day, date(2000, 2, 29))
        for day in (date(2018, 2, 28), date(2018, 3, 1), date(2020, 2, 29))
    ]
    assert evaluate(spark, age_on("day", "born"), "day date, born date", rows) == [
        17,
        18,
        20,
    ]


def test_durations_ignore_daylight_saving(scaled_spark):
    bounds = timestamp_ntz_literal(datetime(2025, 9, 6, 12)), timestamp_ntz_literal(
        datetime(2025, 9, 7, 12, microsecond=1)
    )
    interval_df = scaled_spark.range(1).select(*bounds).toDF("start", "end")
    assert interval_df.select(seconds_between("start", "end")).first()[0] == Decimal(
        "86400.000001"
    )


def test_normalise_text_lowercases_and_trims_only_spaces(spark):
    texts = [("  ЮЛЯ Öz ",), ("\tA",), ("É",), ("  ",)]
    assert evaluate(spark, normalise_text_or_null("text"), "text string", texts) == [
        "юля öz",
        "\ta",
        "é",
        None,
    ]


def test_rule_with_null_condition_does_not_match(spark):
    rules = {"even": "n % 2 = 0", "large": F.col("n") > 9}
    rows = [(10,), (3,), (None,)]
    assert evaluate(spark, first_matching_label(rules), "n int", rows) == [
        "even",
        None,
        None,
    ]
    assert evaluate(spark, explode_matching_labels(rules), "n int", rows) == [
        "even",
        "large",
    ]
