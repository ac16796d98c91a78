"""Epoch-millisecond and timestamp expressions.

Timestamps leave the library as ``timestamp_ntz`` holding UTC wall-clock
time, computed from epoch arithmetic, so results do not depend on the
session or client time zone. Inside streaming jobs event time stays a zoned
``timestamp`` because watermarks require it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def ntz_from_micros(micros: Column) -> Column:
    """Epoch microseconds to UTC ``timestamp_ntz`` (exact integer arithmetic)."""
    return _add_micros(micros)


def _add_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros.cast("bigint"), F.expr(_EPOCH_NTZ))


def ms_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds to UTC ``timestamp_ntz`` keeping the milliseconds."""
    return _add_micros(ms.cast("bigint") * 1000)


def ms_to_ntz_seconds(ms: Column) -> Column:
    """Epoch milliseconds rounded down to the whole second, as UTC ``timestamp_ntz``."""
    return _add_micros(F.floor(ms / 1000) * 1000000)


def ts_to_ntz(ts: Column) -> Column:
    """A zoned timestamp as UTC wall-clock ``timestamp_ntz``."""
    return _add_micros(F.unix_micros(ts))


def ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a zoned timestamp, for watermarks and windows."""
    return F.timestamp_millis(ms)


def ts_to_ms(ts: Column) -> Column:
    """Zoned timestamp to epoch milliseconds (rounded down)."""
    return F.floor(F.unix_micros(ts) / 1000).cast("bigint")


def floor_ms(ms: Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ms``."""
    return (F.floor((ms - offset_ms) / size_ms) * size_ms + offset_ms).cast("bigint")


def utc_day(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond time."""
    return F.to_date(ms_to_ntz(ms))


def utc_text_ms(ms: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS' in UTC, built from zone-free fields (a
    formatter would pass through the session zone and its daylight gaps)."""
    t = ms_to_ntz(ms)
    return F.format_string(
        "%s %02d:%02d:%02d.%03d", F.to_date(t).cast("string"), F.hour(t), F.minute(t), F.second(t), F.pmod(ms, F.lit(1000))
    )


def time_columns(ms: Column) -> dict[str, Column]:
    """Milliseconds kept, seconds only, formatted text, minus two seconds."""
    ts = ms_to_ntz(ms)
    return {
        "ts_ms": ts,
        "ts_s": ms_to_ntz_seconds(ms),
        "ts_text": utc_text_ms(ms),
        "minus_2s": ts - F.expr("INTERVAL 2 SECONDS"),
    }
