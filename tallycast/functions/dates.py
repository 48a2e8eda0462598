"""Day-first date parsing, calendar fields, and weekly and monthly time grains."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import named

DAY_FIRST_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# Labels for December-February, March-May, June-August and September-November.
SEASON_NAMES = ("Winter", "Spring", "Summer", "Autumn")
SEASON_CODES = (0, 1, 2, 3)


def parse_date(text: Column, strict: bool = False) -> Column:
    """Parse a d/M/yyyy string into a valid calendar date.

    Null and empty strings return null. Invalid dates also return null, unless `strict` is set, in
    which case the job fails with an error showing the value. The parts are reordered and cast
    because pattern-based parsing is twice as slow and goes through the session time zone.
    """
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    date = F.when(
        text.rlike(DAY_FIRST_DATE_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )
    if not strict:
        return date
    parse_error = F.raise_error(F.format_string("Not a d/M/yyyy date: '%s'", text))
    return F.coalesce(date, F.when(text != "", parse_error))


def parse_date_column(df: DataFrame, name: str) -> Column:
    """Cast a date or timestamp column to date, and parse any other type as d/M/yyyy."""
    if df.schema[name].dataType.typeName() in ("date", "timestamp", "timestamp_ntz"):
        return named(name).cast("date")
    return parse_date(named(name).cast("string"))


def _label_at(index: Column, labels: Sequence[str | int]) -> Column:
    return F.get(F.lit(list(labels)), index)


def season(month: Column, labels: Sequence[str | int] = SEASON_NAMES) -> Column:
    """Return the season label for a month. `labels` holds four names or codes, winter first."""
    return _label_at((month % 12 / 3).cast("int"), labels)


def calendar_fields(date: Column) -> dict[str, Column]:
    """Extract the year, quarter, month, English month and day names, ISO week and season."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "month_name": _label_at(F.month(date) - 1, MONTH_NAMES),
        "iso_week": F.weekofyear(date),
        "day_name": _label_at(F.weekday(date), DAY_NAMES),
        "season": season(F.month(date)),
    }


def days_between(start: Column, end: Column) -> Column:
    """Return the number of days from `start` to `end`, negative if `end` is earlier."""
    return F.datediff(end, start)


@dataclass(frozen=True)
class TimeGrain:
    """A calendar granularity whose periods are each labelled with a date."""

    label: Callable[[Column], Column]
    """Return the label of the period containing a date."""

    shift: Callable[[Column, Column], Column]
    """Shift a label forward by a number of periods."""

    distance: Callable[[Column, Column], Column]
    """Return the number of periods from one label to a later one."""


WEEK = TimeGrain(
    label=lambda date: F.date_add(date, 6 - F.weekday(date)),
    shift=lambda period, steps: F.date_add(period, steps * 7),
    distance=lambda start, end: (F.datediff(end, start) / 7).cast("int"),
)
"""Monday-to-Sunday weeks, labelled with the Sunday."""

MONTH = TimeGrain(
    label=lambda date: F.trunc(date, "month"),
    shift=F.add_months,
    distance=lambda start, end: 12 * (F.year(end) - F.year(start))
    + F.month(end)
    - F.month(start),
)
"""Months, labelled with their first day. Apply `last_day` to a label to get the month end."""
