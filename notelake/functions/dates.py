"""Date and date key helpers, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive date range of the calendar dimension.
CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2050, 12, 31)

MICROS_PER_HOUR = 3_600_000_000


def real_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null for any other format or an invalid date."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def is_in_calendar(date_col: Column) -> Column:
    """Check whether the date is within the range of the calendar dimension."""
    return date_col.between(CALENDAR_START.isoformat(), CALENDAR_END.isoformat())


def to_month_key(date_col: Column) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("long")


def to_date_key(date_col: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return to_month_key(date_col) * 100 + F.dayofmonth(date_col)


def text_date_key(text: Column) -> Column:
    """Remove dashes and cast to an integer without validating the date; null if not all digits."""
    digits = F.replace(text, F.lit("-"))
    return F.when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("long"))


def date_key_to_month_key(key: Column) -> Column:
    """Convert a yyyyMMdd date key to a yyyyMM month key."""
    return F.floor(key / 100)


def date_key_to_date(key: Column) -> Column:
    """Convert a yyyyMMdd key to a date, returning null if the date is invalid."""
    year = F.floor(key / 10_000)
    month = date_key_to_month_key(key) % 100
    day = key % 100
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        year.between(1, 9999) & month.between(1, 12),
        F.when(day.between(1, days_in_month), F.make_date(year, month, day)),
    )


def calendar_day(key: Column) -> Column:
    """Resolve a date key as a calendar dimension lookup would, but without the join."""
    min_key, max_key = (
        int(bound.strftime("%Y%m%d")) for bound in (CALENDAR_START, CALENDAR_END)
    )
    return F.when(key.between(min_key, max_key), date_key_to_date(key))


def week_start(date_col: Column) -> Column:
    """Return the Monday that starts the date's week."""
    return F.date_sub(date_col, F.weekday(date_col))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(instant)
    micros_per_day = F.lit(24 * MICROS_PER_HOUR)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, micros_per_day)) / micros_per_day).cast("int")
    )
