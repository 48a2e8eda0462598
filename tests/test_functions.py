from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallycast.functions import dates, numbers
from tallycast.functions.columns import map_values
from tallycast.runtime import create_local_df
from tests import brute_force

X, Y = "x", "y"
hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


def test_parse_date_accepts_only_valid_calendar_dates(spark):
    date_strings = [
        f"{day:0{width}}/{month:0{width}}/{year}"
        for day in range(33)
        for month in range(14)
        for year in ("0000", "1900", "2000", "2023", "2024", "9999")
        for width in (1, 2)
    ]
    parsed = evaluate_expression(
        spark, "x string", date_strings, dates.parse_date(F.col(X))
    )
    assert parsed == [brute_force.parse_date(text) for text in date_strings]


@hypothesis_settings
@given(st.lists(st.from_regex(r"\A.?\d{0,3}[/-]\d{1,2}/\d{3,5}\s?\Z"), min_size=30))
def test_parse_date_rejects_malformed_dates(spark, date_strings):
    date_strings = [text.encode(errors="replace").decode() for text in date_strings]
    parsed = evaluate_expression(
        spark, "x string", date_strings, dates.parse_date(F.col(X))
    )
    assert parsed == [brute_force.parse_date(text) for text in date_strings]


def test_strict_parsing_allows_missing_dates_and_reports_invalid_value(spark):
    strict_expr = dates.parse_date(F.col(X), strict=True)
    parsed = evaluate_expression(
        spark, "x string", ["8/11/2017", "", None], strict_expr
    )
    assert parsed == [date(2017, 11, 8), None, None]
    with pytest.raises(PySparkException, match="12/31/2017"):
        evaluate_expression(spark, "x string", ["12/31/2017"], strict_expr)


def test_dates_do_not_depend_on_session_time_zone(spark):
    samoa_session = spark.newSession()
    samoa_session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    skipped_day = dates.parse_date(F.col(X))
    fields = F.struct(skipped_day, *dates.calendar_fields(skipped_day).values())
    assert evaluate_expression(samoa_session, "x string", ["30/12/2011"], fields) == [
        (date(2011, 12, 30), 2011, 4, 12, "December", 52, "Friday", "Winter")
    ]


def test_week_label_is_week_ending_sunday(spark):
    days = [date(2019, 12, 29) + timedelta(offset) for offset in range(9)]
    labels = evaluate_expression(spark, "x date", days, dates.WEEK.label(F.col(X)))
    assert labels == [date(2019, 12, 29), *[date(2020, 1, 5)] * 7, date(2020, 1, 12)]


def test_season_accepts_custom_labels(spark):
    codes = evaluate_expression(
        spark, "x int", [*range(1, 13), None], dates.season(F.col(X), (1, 2, 3, 4))
    )
    assert codes == [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1, None]


def test_rounded_quotient_uses_exact_half_even_rounding(spark):
    pairs = [(Decimal(n) / 2, d) for n in range(-15, 16) for d in (1, 2, 3, 5)]
    pairs += [(Decimal("2500000000.0001"), 10**9), (Decimal("-3499999999.9999"), 10**9)]
    pairs += [(Decimal("99999999999999999999.5"), 1), (Decimal("1e19"), 2**62)]
    quotient = numbers.rounded_quotient(F.col(X), F.col(Y))
    actual = evaluate_expression(
        spark, "x decimal(24,4), y bigint", [*pairs, (Decimal(1), 0)], quotient
    )
    assert actual == [*(round(Fraction(n) / d) for n, d in pairs), None]


def test_currency_and_percent_formatting(spark):
    amounts = [
        Decimal(text) for text in ("12345.5", "-1200.5", "-0.4", "2.5", "1234567.25")
    ]
    formatted = F.array(
        numbers.format_currency(F.col(X)), numbers.format_percent(F.col(X))
    )
    assert evaluate_expression(spark, "x decimal(14,4)", amounts, formatted) == [
        ["$12,346", "12,345.5%"],
        ["$-1,200", "-1,200.5%"],
        ["$0", "-0.4%"],
        ["$2", "2.5%"],
        ["$1,234,567", "1,234,567.2%"],
    ]
    assert (
        evaluate_expression(spark, "x double", [-0.04, -0.0], formatted)
        == [["$0", "0.0%"]] * 2
    )


def test_map_values_returns_null_for_unmapped_values(spark):
    mapped = map_values(F.col(X), {"Yes": 1, "No": 0})
    assert evaluate_expression(
        spark, "x string", ["Yes", "No", "YES", None], mapped
    ) == [1, 0, None, None]
