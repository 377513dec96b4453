"""Calendar fields, epoch seconds and half-hour slots of wall-clock times.

All timestamps are TIMESTAMP_NTZ.  Arithmetic goes through whole seconds or
microseconds from the NTZ epoch, so results never depend on the session time
zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch() -> Column:
    """1970-01-01 00:00:00 as a TIMESTAMP_NTZ literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
SLOT_SECONDS = 1800


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to ``ts``, reading it as UTC."""
    return F.timestamp_diff("SECOND", epoch(), ts).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch(), ts).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """TIMESTAMP_NTZ of whole seconds from the epoch."""
    return F.timestamp_add("SECOND", seconds, epoch())


def floor_to_slot(ts: Column, slot_seconds: int = SLOT_SECONDS) -> Column:
    """Start of the slot holding ``ts``: :00 or :30 for half hours.

    Seconds and fractions are dropped, so 07:29:59 gives 07:00 and
    07:59:59.9 gives 07:30.
    """
    micros = epoch_micros(ts)
    width = slot_seconds * 1_000_000
    start = micros - F.pmod(micros, F.lit(width))
    return F.timestamp_add("MICROSECOND", start, epoch())


def add_slots(ts: Column, n, slot_seconds: int = SLOT_SECONDS) -> Column:
    """``ts`` moved by ``n`` slots (a column or an int)."""
    steps = n if isinstance(n, Column) else F.lit(n)
    return F.timestamp_add("SECOND", steps * slot_seconds, ts)


def dayofweek_monday0(ts: Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(ts)


def booking_calendar(ts: Column) -> dict[str, Column]:
    """hour, mins, day, month, year and dayofweek of a booking time."""
    return {
        "hour": F.hour(ts),
        "mins": F.minute(ts),
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "dayofweek": dayofweek_monday0(ts),
    }


def slot_calendar(ts: Column) -> dict[str, Column]:
    """mins, hour, day, month, dayofweek and quarter of a slot start."""
    return {
        "mins": F.minute(ts),
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "dayofweek": dayofweek_monday0(ts),
        "quarter": F.quarter(ts),
    }
