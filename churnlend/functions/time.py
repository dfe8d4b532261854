"""Timestamp arithmetic on local (time-zone free) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _c(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, independent of the session zone."""
    return micros_between(_epoch(), ts)


def whole_second(ts: str | Column) -> Column:
    """A TIMESTAMP_NTZ without its fraction of a second, whatever the session zone."""
    return F.timestamp_add("SECOND", F.floor(epoch_micros(ts) / F.lit(MICROS_PER_SECOND)), _epoch())


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds."""
    # Subtracting local timestamps ignores time zones; timestamp_diff would go through the session's.
    gap = _c(end) - _c(start)
    part = lambda unit: F.extract(F.lit(unit), gap).cast("bigint")
    micros = (F.extract(F.lit("SECOND"), gap) * MICROS_PER_SECOND).cast("bigint")
    return part("DAY") * MICROS_PER_DAY + part("HOUR") * MICROS_PER_HOUR + part("MINUTE") * (60 * MICROS_PER_SECOND) + micros


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return (micros_between(start, end) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a DATE."""
    return F.trunc(F.to_date(_c(ts)), "month")


def from_epoch_micros(micros: Column) -> Column:
    """Inverse of ``epoch_micros``."""
    return F.timestamp_add("MICROSECOND", micros.cast("bigint"), _epoch())
