"""Arithmetic on timezone-naive timestamps.

``date_trunc``, ``date_format`` and ``to_timestamp`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These expressions are independent of the time zone.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_add,
    datediff,
    expr,
    floor,
    hour,
    least,
    lit,
    make_dt_interval,
    pmod,
    regexp_replace,
    replace,
    rpad,
    to_date,
    weekday,
    when,
)

EPOCH = datetime(1970, 1, 1)
_REFERENCE_MONDAY = date(1970, 1, 5)


def to_naive_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to naive UTC. A naive input is assumed to be in UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def time_literal(moment: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return lit(to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def is_on_dates(column: str, dates: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of ``dates``, with bounds for Parquet pushdown."""
    if not dates:
        return lit(False)
    # A SQL string sends hundreds of dates to the JVM in a single call.
    day = f"CAST(`{column}` AS DATE)"
    literals = [f"DATE '{d.isoformat()}'" for d in sorted(dates)]
    return expr(
        f"{day} >= {literals[0]} AND {day} <= {literals[-1]} AND {day} IN ({', '.join(literals)})"
    )


def floor_minutes(moment: Column | str, minutes: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` past the hour."""
    minute = F.minute(moment) - pmod(F.minute(moment), lit(minutes))
    midnight = to_date(moment).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(moment), mins=minute)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def period_number(moment: Column, interval: timedelta) -> Column:
    """Count the whole periods of length ``interval`` between ``datetime.min`` and ``moment``."""
    return call_function("div", moment - time_literal(datetime.min), lit(interval))


def gap_exceeds(start: Column, end: Column, max_gap: timedelta) -> Column:
    """Check whether ``end`` is more than ``max_gap`` after ``start``."""
    return end - start > lit(max_gap)


def descending_time_key(moment: Column) -> Column:
    """Return a key that sorts timestamps in descending order, for mixed-direction sort keys."""
    return time_literal(EPOCH) - moment


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""

    def count_weekdays_before(day: Column) -> Column:
        weeks = floor(datediff(day, lit(_REFERENCE_MONDAY)) / 7)
        return weeks * 5 + least(weekday(day), lit(5))

    return (
        count_weekdays_before(end) - count_weekdays_before(date_add(start, 1))
    ).cast("int")


def iso_text(moment: Column) -> Column:
    """``2025-03-14T10:00:00``, followed by six fraction digits only if they are not all zero."""
    text = replace(moment.cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def parse_time(iso_str: Column) -> Column:
    """Parse ``yyyy-mm-dd hh:mm:ss``, returning null for an invalid date or time."""
    return when(~iso_str.startswith("0000"), iso_str.try_cast("timestamp_ntz"))


def parse_day_first(date_str: Column, time_str: Column) -> Column:
    """Parse ``dd.mm.yyyy`` and ``hh:mm:ss`` into a timestamp, or null if either is invalid."""
    iso_date = regexp_replace(date_str, r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1")
    return parse_time(concat(iso_date, lit(" "), time_str))
