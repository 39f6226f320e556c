"""GPS time conversion and UTC bucketing, using epoch time to ignore the session time zone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# 1980-01-06, the start of GPS week 0, in Unix seconds.
GPS_EPOCH_S = 315_964_800
WEEK_S = 604_800
# Valid timestamp range (years 1 to 9999), in Unix seconds.
_FIRST_S = -62_135_596_800
_LAST_S = 253_402_300_799


def gps_time(week: str, second_of_week: str) -> Column:
    """Convert a GPS week and second to a timestamp, rounded half up to microseconds.

    Leap seconds are ignored. Returns null if either input is missing or the result is out of range.
    """
    week_start = f"({GPS_EPOCH_S}L + try_cast({week} AS INT) * {WEEK_S}L)"
    seconds = f"double({second_of_week})"
    is_valid = f"abs({seconds}) < {_LAST_S} AND {week_start} + {seconds} BETWEEN {_FIRST_S} AND {_LAST_S}"
    micros = f"{week_start} * {SECOND_US} + floor({seconds} * {SECOND_US} + 0.5D)"
    return expr(f"IF({is_valid}, timestamp_micros({micros}), NULL)")


def gps_micros(week: np.ndarray, second_of_week: np.ndarray) -> np.ma.MaskedArray:
    """Convert GPS weeks and seconds to Unix microseconds; the NumPy equivalent of `gps_time`."""
    week_start = GPS_EPOCH_S + week.astype(np.int64) * WEEK_S
    seconds = second_of_week.astype(float)
    is_valid = (
        (abs(seconds) < _LAST_S)
        & (week_start + seconds >= _FIRST_S)
        & (week_start + seconds <= _LAST_S)
    )
    offset_us = np.floor(np.where(is_valid, seconds, 0) * SECOND_US + 0.5).astype(
        np.int64
    )
    return np.ma.array(week_start * is_valid * SECOND_US + offset_us, mask=~is_valid)


def floor_time(timestamp: str, bucket_seconds: int) -> Column:
    """Truncate a timestamp to the start of its `bucket_seconds` time bucket."""
    micros = f"unix_micros({timestamp})"
    return expr(
        f"timestamp_micros({micros} - pmod({micros}, {bucket_seconds * SECOND_US}L))"
    )


def micros_between(start: str, end: str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return expr(f"unix_micros({end}) - unix_micros({start})")


def epoch_minute(timestamp: str) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return expr(f"floor(unix_seconds({timestamp}) / 60)")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return expr(f"int(pmod(unix_micros({timestamp}), {DAY_US}) DIV {HOUR_US})")


def solar_time(timestamp: str, longitude: str) -> Column:
    """Shift a timestamp to mean solar time, adding four minutes per degree east."""
    return expr(
        f"timestamp_micros(unix_micros({timestamp}) + floor({longitude} * {240 * SECOND_US} + 0.5D))"
    )
