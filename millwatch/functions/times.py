"""Arithmetic on epoch milliseconds, independent of the session time zone."""

import functools
import zoneinfo
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr

from millwatch.constants import DAY_MS, DEFAULT_TIMEZONE, MAX_CLOCK_DRIFT_MS


def epoch_ms(dt: datetime) -> int:
    return round(dt.timestamp() * 1000)


def clamp_device_time(
    device_ms: str, arrival_ms: str, max_drift_ms: int = MAX_CLOCK_DRIFT_MS
) -> Column:
    """Clamp the device time to within `max_drift_ms` of the arrival time. A null device time stays null."""
    clamped_sql = f"greatest({arrival_ms} - {max_drift_ms}, least({device_ms}, {arrival_ms} + {max_drift_ms}))"
    return expr(f"if({device_ms} IS NULL, NULL, {clamped_sql})")


def period_end(ts_ms: str, period_ms: int) -> Column:
    """Return the exclusive end of the tumbling period that contains a timestamp."""
    return expr(f"({ts_ms}) - pmod({ts_ms}, {period_ms}) + {period_ms}")


def period_number(ts_ms: str, period_ms: int) -> Column:
    """Return the epoch-based index of the tumbling period that contains a timestamp, using floor division."""
    return expr(f"({ts_ms}) DIV {period_ms} - int(({ts_ms}) % {period_ms} < 0)")


def utc_date(ts_ms: str) -> Column:
    return date_from_unix_date(period_number(ts_ms, DAY_MS).cast("int"))


def local_date(ts_ms: str, timezone: str) -> Column:
    """Return the calendar date of a timestamp in a time zone, accounting for daylight saving time."""
    return utc_date(
        f"unix_millis(from_utc_timestamp(timestamp_millis({ts_ms}), {timezone}))"
    )


def valid_zone_or_utc(timezone: str) -> Column:
    """Return the time zone if it exactly matches an IANA name that Spark can resolve, otherwise UTC."""
    is_resolvable = f"try_make_timestamp(2000, 1, 1, 0, 0, 0, {timezone}) IS NOT NULL"
    return expr(
        f"if({timezone} IN ({_zone_names_sql()}) AND {is_resolvable}, {timezone}, '{DEFAULT_TIMEZONE}')"
    )


@functools.cache
def _zone_names_sql() -> str:
    return ", ".join(f"'{name}'" for name in sorted(zoneinfo.available_timezones()))
