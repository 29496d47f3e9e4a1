"""Time helpers.

Calendar days are UTC unless a zone is given. Day bounds in other zones are
computed once per job as two instants, so a filter on the stored timestamp
stays a plain range that the parquet reader can push down, and a day can
last 23 or 25 hours across daylight-saving changes.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc

# Fixed run instant used when a job is not given one, so that reruns over the
# same tables give the same rows. Production callers pass the real run time.
DEFAULT_AS_OF = datetime(2024, 3, 11, 8, 0, tzinfo=UTC)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def run_time(as_of: datetime | None = None) -> datetime:
    """The job's single notion of "now", fixed for the whole job."""
    if as_of is None:
        return datetime.now(UTC)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=UTC)
    return as_of


def to_instant(value) -> datetime:
    """Accept a datetime, a date (UTC midnight), ISO text or None (now), and return an aware datetime."""
    if value is None or isinstance(value, datetime):
        return run_time(value)
    if isinstance(value, date):
        return datetime.combine(value, time(0), tzinfo=UTC)
    parsed = datetime.fromisoformat(str(value))
    return run_time(parsed)


def to_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def local_date(as_of: datetime, tz: str = "UTC", offset_days: int = 0) -> date:
    """The calendar date of ``as_of`` in zone ``tz``, shifted by whole days."""
    return run_time(as_of).astimezone(ZoneInfo(tz)).date() + timedelta(days=offset_days)


def day_start(day: date, tz: str = "UTC") -> datetime:
    """Local midnight starting ``day`` in ``tz``, as a UTC instant."""
    return datetime.combine(day, time(0), tzinfo=ZoneInfo(tz)).astimezone(UTC)


def day_bounds(day: date, tz: str = "UTC") -> tuple[datetime, datetime]:
    """Half-open [start, end) of a local calendar day, as UTC instants."""
    return day_start(day, tz), day_start(day + timedelta(days=1), tz)


def report_day(as_of: datetime | None, tz: str = "UTC") -> date:
    """The day a daily report run at ``as_of`` covers: the previous local date."""
    return local_date(run_time(as_of), tz, -1)


def ts_lit(value: datetime) -> Column:
    """A timestamp literal for an aware instant."""
    return F.lit(run_time(value)).cast("timestamp")


def in_period(ts: Column | str, start: datetime, end: datetime) -> Column:
    """``start <= ts < end``: an instant at ``end`` belongs to the next period."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ts_lit(start)) & (c < ts_lit(end))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (sessions are held to UTC)."""
    return F.to_date(ts)


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(F.to_date(ts), "month")


def hour_start(ts: Column | str) -> Column:
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def local_date_of(ts: Column | str, tz: str) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def shift_time(ts: Column | str, n: int | Column, unit: str = "DAY") -> Column:
    """``ts`` plus ``n`` units; seconds and minutes are elapsed time, days are calendar days."""
    qty = n if isinstance(n, Column) else F.lit(n)
    return F.timestamp_add(unit.upper(), qty, F.col(ts) if isinstance(ts, str) else ts)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(F.col(end) if isinstance(end, str) else end) - F.unix_micros(
        F.col(start) if isinstance(start, str) else start
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed days from ``start`` to ``end``, rounded down."""
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def time_step(origin: Column | datetime, index: Column | str, unit: str = "SECOND") -> Column:
    """``origin`` plus ``index`` units (seconds and minutes are elapsed time)."""
    o = ts_lit(origin) if isinstance(origin, datetime) else origin
    i = F.col(index) if isinstance(index, str) else index
    return F.timestamp_add(unit.upper(), i, o)


def parse_instant(text: Column | str) -> Column:
    """Text such as '2023-10-18 00:01:28+01' or '2023-05-01' as an instant."""
    return (F.col(text) if isinstance(text, str) else text).cast("timestamp")


def parse_flag(text: Column | str) -> Column:
    """'t'/'f' (and 'true'/'false', 'yes'/'no', '1'/'0') as a boolean."""
    return (F.col(text) if isinstance(text, str) else text).cast("boolean")
