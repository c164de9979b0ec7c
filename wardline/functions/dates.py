"""Date arithmetic that is independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.constants import constant


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_array(dates: Iterable[date]) -> Column:
    """Return the distinct dates as a sorted array literal."""
    return constant(sorted(set(dates)), "array<date>")


def day_month_year(when: Column) -> Column:
    """Format a date or timestamp as dd/MM/yyyy, ignoring the time of day."""
    iso = when.cast("date").cast("string")
    year = F.left(iso, F.length(iso) - len("-MM-dd"))
    return F.concat(
        F.substring(iso, -2, 2), F.lit("/"), F.substring(iso, -5, 2), F.lit("/"), year
    )


def age_on(dob: Column, as_of: Column) -> Column:
    """Return age in completed years. In non-leap years, a 29 February birthday falls on 1 March."""
    birth_date = dob.cast("date")
    before_birthday = _month_and_day(as_of) < _month_and_day(birth_date)
    return F.year(as_of) - F.year(birth_date) - before_birthday.cast("int")


def month_index(date_col: Column) -> Column:
    """Return months since year 0, so that subtracting two indices gives calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def _month_and_day(date_col: Column) -> Column:
    return F.month(date_col) * 100 + F.dayofmonth(date_col)
