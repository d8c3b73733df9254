"""Epoch-millisecond conversions that never depend on the session time zone.

All times in the inputs are epoch milliseconds in UTC. Converting through ``TIMESTAMP`` (with local time
zone) would make results depend on ``spark.sql.session.timeZone``, so everything here stays in
``TIMESTAMP_NTZ`` or works on whole days since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch(unit: str, amount: Column) -> Column:
    """``amount`` units (HOUR, MINUTE, SECOND, MILLISECOND, ...) after 1970-01-01 as ``timestamp_ntz``."""
    return F.timestamp_add(unit, amount, F.expr(_EPOCH_NTZ))


def int_div(c: Column | str, n: int) -> Column:
    """Integer division truncating toward zero, as SQL ``div`` does."""
    x = _col(c).cast("long")
    return ((x - x % F.lit(n)) / F.lit(n)).cast("long")


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """Milliseconds after 1970-01-01 00:00:00 as a ``timestamp_ntz``, milliseconds kept."""
    return from_epoch("MILLISECOND", _col(ms).cast("long"))


def epoch_ms_to_whole_second_ts(ms: Column | str) -> Column:
    """``ms div 1000`` seconds after the epoch as ``timestamp_ntz``: the milliseconds are dropped."""
    return from_epoch("SECOND", int_div(ms, 1000))


def epoch_ms_to_utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(_MS_PER_DAY)).cast("int"))


def epoch_ms_floor_minute(ms: Column | str) -> Column:
    """The instant floored to its whole minute, as ``timestamp_ntz``."""
    return from_epoch("MINUTE", F.floor(_col(ms) / F.lit(60_000)))


def weekday_sunday_zero(ts: Column | str) -> Column:
    """Day of week numbered 0 for Sunday through 6 for Saturday."""
    return F.dayofweek(_col(ts)) - F.lit(1)


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, year and Sunday-based weekday of a timestamp."""
    t = _col(ts)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": weekday_sunday_zero(t),
    }
