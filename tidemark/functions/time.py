"""Event-time helpers that never depend on the session time zone.

Timestamps are instants. Arithmetic goes through epoch microseconds, and
rendering goes through a UTC wall-clock ``timestamp_ntz`` so that reports read
the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
# Whole seconds that a timestamp can hold as 64-bit microseconds, either side of 1970.
MAX_EPOCH_SECONDS = 9_223_372_036_854
# The access-log time layout, day first, with a colon before the hour.
LOG_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ssX"


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Whole epoch seconds to a timestamp; null beyond what a timestamp holds."""
    in_range = seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def parse_log_time(text: Column) -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` as UTC; null unless exact and a real time."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(LOG_TIME_FORMAT))
    return F.when(text.rlike(LOG_TIME_PATTERN), parsed)


def ts_micros(ts: Column) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(ts)


def micros_to_ts(micros: Column) -> Column:
    """Epoch microseconds back to a timestamp."""
    return F.timestamp_micros(micros)


def floor_to_step(ts: Column, step_seconds: int) -> Column:
    """Start of the epoch-aligned step of ``step_seconds`` that holds ``ts``.

    It is null for a step that began before the first time that a timestamp can hold.
    """
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.try_subtract(micros, F.pmod(micros, F.lit(step_seconds * MICROS_PER_SECOND))))


def whole_steps(micros: Column, step_us: int) -> Column:
    """Number of the step of ``step_us`` from 1970 on that holds ``micros``; exact for all 64-bit values."""
    before_1970 = (micros < 0) & (F.pmod(micros, F.lit(step_us)) != 0)
    return F.call_function("div", micros, F.lit(step_us)) - before_1970.cast("bigint")


def sooner_than(span_us: int, micros: Column, start: Column) -> Column:
    """Whether ``micros`` is less than ``span_us`` after ``start``, also where the limit is beyond 64 bits."""
    return F.coalesce(micros < F.try_add(start, F.lit(span_us)), start.isNotNull())


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from one timestamp to another as a double, however far they lie apart."""
    a, b = F.unix_micros(later), F.unix_micros(earlier)
    far = a.cast("double") - b.cast("double")
    return F.coalesce(F.try_subtract(a, b).cast("double"), far) / F.lit(float(MICROS_PER_SECOND))


def utc_text(ts: Column, pattern: str) -> Column:
    """Render ``ts`` in UTC with a datetime ``pattern``, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    wall_clock = F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)
    return F.date_format(wall_clock, pattern)
