"""Time helpers: epoch conversions, truncation and durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_micros(c: Column | str) -> Column:
    """Epoch microseconds (UTC) to a timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(col)


def floor_time(c: Column | str, unit: str) -> Column:
    """Start of the UTC ``unit`` (second, minute, hour, day) holding ``c``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_trunc(unit, col)


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole microseconds."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def seconds_between(later: Column, earlier: Column) -> Column:
    return micros_between(later, earlier) / F.lit(1_000_000.0)


def minutes_between(later: Column, earlier: Column) -> Column:
    return micros_between(later, earlier) / F.lit(60_000_000.0)


def bucket_start(c: Column | str, size_us: int, offset_us: int = 0) -> Column:
    """Start of the fixed-size, epoch-aligned bucket (shifted by ``offset_us``)."""
    col = F.col(c) if isinstance(c, str) else c
    us = F.unix_micros(col) - F.lit(offset_us)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)) + F.lit(offset_us))
