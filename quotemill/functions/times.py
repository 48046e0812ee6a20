"""Calendar arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``timestamp_diff`` and ``unix_micros`` convert through the session time zone and
give wrong results around DST transitions; these expressions do not.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, which is unaffected by DST transitions."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(moment: date | str | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would use the system time zone."""
    return F.lit(None if moment is None else str(moment)).cast("timestamp_ntz")


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(moment), "month")


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(moment).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def month_number(moment: Column | str) -> Column:
    """Return calendar months since year 0, as a bigint so adding a loan term cannot overflow."""
    return F.year(moment).cast("bigint") * 12 + F.month(moment) - 1


def month_from_number(number: Column) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    year = F.floor(number / 12)
    month = F.pmod(number, 12) + 1
    return F.make_date(year.cast("int"), month.cast("int"), F.lit(1))


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    day_numbers = F.sequence(F.unix_date(start_date), F.unix_date(end_date))
    return F.explode(F.transform(day_numbers, F.date_from_unix_date))


def elapsed(start_col: str, end_col: str, unit: timedelta) -> Column:
    """Return the elapsed time between two columns in ``unit``, without rounding."""
    return _interval_div(F.col(end_col) - F.col(start_col), MICROSECOND) / (
        unit / MICROSECOND
    )


def period_number(moment: str, period_length: timedelta) -> Column:
    """Return the index of the period containing ``moment``, counting from the start of year 1."""
    return _interval_div(F.col(moment) - time_literal(datetime.min), period_length)


def _interval_div(interval: Column, unit: timedelta) -> Column:
    return F.call_function("div", interval, F.lit(unit))
