"""Local calendar arithmetic on instants.

Instants are Spark TIMESTAMP values. Local wall time is computed from epoch
seconds and the zone rules, never through the session time zone, so results are
the same under any `spark.sql.session.timeZone`.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridsettle.config import MARKET_TZ



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_seconds(ts: Column | str, tz: str = MARKET_TZ) -> Column:
    """Seconds since the epoch of the local wall clock at instant `ts`."""
    return F.unix_seconds(F.from_utc_timestamp(_col(ts), tz))


def local_wall_time(ts: Column | str, tz: str = MARKET_TZ) -> Column:
    """Local wall time at instant `ts` as TIMESTAMP_NTZ."""
    secs = local_seconds(ts, tz).cast("decimal(18,0)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=secs)


def local_date(ts: Column | str, tz: str = MARKET_TZ) -> Column:
    """Local calendar day of instant `ts`."""
    return F.to_date(local_wall_time(ts, tz))


def local_month_end(ts: Column | str, tz: str = MARKET_TZ) -> Column:
    """Last day of the local calendar month of instant `ts`."""
    return F.last_day(local_date(ts, tz))


def local_hour(ts: Column | str, tz: str = MARKET_TZ) -> Column:
    """Local clock hour 0..23 of instant `ts`; both autumn 02:00 hours give 2."""
    return F.hour(local_wall_time(ts, tz))


def utc_offset(ts: Column | str, tz: str = MARKET_TZ) -> Column:
    """Offset of local time from UTC at `ts`, written `+hh:mm`."""
    diff = local_seconds(ts, tz) - F.unix_seconds(_col(ts))
    sign = F.when(diff < 0, F.lit("-")).otherwise(F.lit("+"))
    mins = F.abs(diff) / 60
    return F.concat(
        sign,
        F.lpad(F.floor(mins / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.floor(mins % 60).cast("string"), 2, "0"),
    )


def utc_text(ts: Column | str) -> Column:
    """Instant as `yyyy-MM-dd HH:mm:ss+00:00` text."""
    return F.concat(F.date_format(local_wall_time(ts, "UTC"), "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00"))


def local_midnight(day: Column | str, tz: str = MARKET_TZ) -> Column:
    """Instant of local midnight that starts calendar day `day`."""
    d = _col(day)
    return F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit(tz)
    )


def plus_hours(ts: Column | str, hours: Column | int) -> Column:
    """Instant `hours` elapsed hours after `ts` (not wall-clock hours)."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_seconds(F.unix_seconds(_col(ts)) + h.cast("long") * 3600)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours from `start` to `end`, fractions kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / 3_600_000_000.0


def hours_of_local_day(day: Column | str, tz: str = MARKET_TZ) -> Column:
    """Number of hours of local day `day`: 23, 24 or 25 around clock changes."""
    d = _col(day)
    return (
        (F.unix_seconds(local_midnight(F.date_add(d, 1), tz)) - F.unix_seconds(local_midnight(d, tz))) / 3600
    ).cast("int")


def hours_of_local_month(month_end: Column | str, tz: str = MARKET_TZ) -> Column:
    """Number of hours of the local month that ends on `month_end`."""
    end = _col(month_end)
    start = F.trunc(end, "month")
    return (
        (F.unix_seconds(local_midnight(F.date_add(end, 1), tz)) - F.unix_seconds(local_midnight(start, tz))) / 3600
    ).cast("long")


def parse_instant_param(text: str) -> datetime:
    """Parse an offset-bearing parameter such as `2024-03-31 23:00:00+02:00`."""
    value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZoneInfo("UTC"))
    return value


def retention_start(as_of: str, tz: str = MARKET_TZ) -> datetime:
    """Local midnight of 1 January of the year before the local year of `as_of`."""
    local = parse_instant_param(as_of).astimezone(ZoneInfo(tz))
    return datetime(local.year - 1, 1, 1, tzinfo=ZoneInfo(tz))


def instant_literal(value: datetime | str) -> Column:
    """A TIMESTAMP literal for an aware datetime or offset-bearing text."""
    if isinstance(value, str):
        value = parse_instant_param(value)
    return F.timestamp_seconds(F.lit(value.timestamp()))
