"""Elapsed time between zone-less timestamps.

Invoice times carry no zone. Subtracting them gives the
wall-clock difference, so a day is always 24 hours whatever the session time
zone, and 23:00 to 01:00 the next day is 0 whole days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    seconds = (_c(end) - _c(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def hour_start(time: Column | str) -> Column:
    """The full hour at or before a time."""
    t = _c(time)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from start to end, floored (negative spans round down)."""
    micros = elapsed_micros(start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """Days from start to end as a double (seconds / 86,400)."""
    return elapsed_micros(start, end).cast("double") / float(MICROS_PER_DAY)
