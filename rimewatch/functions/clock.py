"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

``date_trunc``, ``timestampdiff`` and casts to ``timestamp`` apply the session time zone, which
shifts readings taken around a daylight-saving transition. These expressions do not.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, pmod

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def interval_lit(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``."""
    return call_function("div", end - start, interval_lit(unit))


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    return whole_units_between(timestamp_ntz_lit(_EPOCH), timestamp, MICROSECOND)


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return slot_start(micros, MICROSECOND)


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional units."""
    return whole_units_between(start, end, MICROSECOND) / (unit // MICROSECOND)


def slot_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the time slot ``[start, end)`` that contains ``timestamp``."""
    micros = to_micros(timestamp)
    slot_micros = lit(duration // MICROSECOND)
    return call_function("div", micros - pmod(micros, slot_micros), slot_micros)


def slot_start(slot_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the slot with the given index."""
    return timestamp_ntz_lit(_EPOCH) + interval_lit(duration) * slot_index


def floor_to_slot(column: str, duration: timedelta) -> Column:
    """Round a timestamp column down to the start of its slot."""
    return slot_start(slot_number(col(column), duration), duration)
