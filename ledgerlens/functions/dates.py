"""Clock and calendar helpers.

Every time window is resolved from one explicit ``as_of`` so that a run, a rerun and a backfill
see the same cutoffs. Cutoffs are computed on the driver and enter the plan as TIMESTAMP_NTZ
literals, which Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F



def resolve_as_of(as_of: str | datetime | date) -> datetime:
    """Turn an ISO string, date or datetime into a naive datetime (no time zone)."""
    if isinstance(as_of, datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, date):
        return datetime(as_of.year, as_of.month, as_of.day)
    return datetime.fromisoformat(str(as_of).strip()).replace(tzinfo=None)


def resolve_date(run_date: str | datetime | date) -> date:
    """Turn an ISO string, date or datetime into a calendar date."""
    if isinstance(run_date, datetime):
        return run_date.date()
    if isinstance(run_date, date):
        return run_date
    return date.fromisoformat(str(run_date).strip()[:10])


def shift_months(ts: datetime, months: int) -> datetime:
    """Add calendar months keeping the time of day, clamping the day at month end."""
    index = ts.month - 1 + months
    year = ts.year + index // 12
    month = index % 12 + 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def months_before(as_of, months: int) -> datetime:
    return shift_months(resolve_as_of(as_of), -months)


def years_before(as_of, years: int) -> datetime:
    return shift_months(resolve_as_of(as_of), -12 * years)


def days_before(as_of, days: int) -> datetime:
    return resolve_as_of(as_of) - timedelta(days=days)


def midnight_of(as_of) -> datetime:
    ts = resolve_as_of(as_of)
    return datetime(ts.year, ts.month, ts.day)


def ts_literal(ts) -> Column:
    """A TIMESTAMP_NTZ literal; ``F.lit(datetime)`` would give a zoned timestamp."""
    return F.lit(resolve_as_of(ts).isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(d) -> Column:
    return F.lit(resolve_date(d).isoformat()).cast("date")


def as_timestamp(col: Column) -> Column:
    """Accept DATE or TIMESTAMP_NTZ input; dates become their midnight."""
    return col.cast("timestamp_ntz")


def day_boundaries_crossed(start: Column, end: Column) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative if earlier), as SQL's DAY datediff."""
    return F.datediff(end.cast("date"), start.cast("date"))


def elapsed_whole_days(start: Column, end: Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in whole 24-hour days, floored (23:59 -> 00:01 is 0).

    Worked out from calendar parts, so no session time zone can shift it.
    """
    start, end = as_timestamp(start), as_timestamp(end)
    early = F.struct(minute_index(end) % 1440, _seconds(end)) < F.struct(minute_index(start) % 1440, _seconds(start))
    return (day_boundaries_crossed(start, end) - F.when(early, 1).otherwise(0)).cast("bigint")


def elapsed_whole_hours(start: Column, end: Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in whole hours, floored."""
    start, end = as_timestamp(start), as_timestamp(end)
    early = F.struct(F.minute(end), _seconds(end)) < F.struct(F.minute(start), _seconds(start))
    hours = day_boundaries_crossed(start, end) * 24 + F.hour(end) - F.hour(start)
    return (hours - F.when(early, 1).otherwise(0)).cast("bigint")


def _seconds(ts: Column) -> Column:
    return F.extract(F.lit("SECONDS"), ts)


def minute_index(ts: Column) -> Column:
    """Minutes since the epoch of the minute that holds ``ts`` (time zone independent)."""
    ts = as_timestamp(ts)
    return (F.unix_date(ts.cast("date")).cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)).cast("bigint")


def minute_boundaries_crossed(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: 10:00:59 -> 10:01:00 is 1."""
    return minute_index(end) - minute_index(start)


def week_start_sunday(ts: Column) -> Column:
    """The Sunday on or before the day of ``ts``."""
    d = ts.cast("date")
    return F.date_sub(d, F.dayofweek(d) - 1)


def full_month_name(ts: Column) -> Column:
    """English month name in full ('January')."""
    return F.date_format(as_timestamp(ts), "MMMM")
