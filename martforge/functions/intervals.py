"""Data intervals of a schedule: the interval an event time falls in, named by its start.

Every schedule is pure column arithmetic on the event time (no lookup table, no join), so labelling rows
costs one projection however many rows there are. Times are read in the session zone (UTC).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.functions.columns import col_of


def _hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def every(ts: str | Column, minutes: int = 0, hours: int = 0) -> tuple[Column, Column]:
    """Tumbling intervals of a fixed length counted from the Unix epoch (every n minutes or hours)."""
    length = (minutes * 60 + hours * 3600) * 1_000_000
    if length <= 0:
        raise ValueError("an interval needs a positive length")
    micros = F.unix_micros(col_of(ts))
    start = F.timestamp_micros(micros - F.pmod(micros, F.lit(length)))
    return start, F.timestamp_micros(F.unix_micros(start) + F.lit(length))


def daily_at(ts: str | Column, offset_hours: int = 0) -> tuple[Column, Column]:
    """Daily intervals that start at a fixed hour; an event exactly at that hour starts a new interval."""
    start = F.date_trunc("day", col_of(ts) - _hours(offset_hours)) + _hours(offset_hours)
    return start, start + _days(1)


def calendar(ts: str | Column, unit: str) -> tuple[Column, Column]:
    """Weekly (from Monday), monthly or quarterly intervals."""
    months = {"month": 1, "quarter": 3}
    start = F.date_trunc(unit, col_of(ts))
    if unit == "week":
        return start, start + _days(7)
    if unit in months:
        return start, F.add_months(start, months[unit]).cast("timestamp")
    raise ValueError(f"unknown calendar unit {unit!r}")


def weekdays(ts: str | Column) -> tuple[Column, Column]:
    """Daily intervals on Monday to Friday only: a weekend event belongs to Friday's interval, which
    runs until Monday."""
    day = F.date_trunc("day", col_of(ts))
    dow = F.dayofweek(col_of(ts))  # 1 = Sunday ... 7 = Saturday
    back = F.when(dow == 1, 2).when(dow == 7, 1).otherwise(0)
    start = day - F.make_dt_interval(back)
    ahead = F.when(F.dayofweek(start) == 6, 3).otherwise(1)  # Friday's interval ends on Monday
    return start, start + F.make_dt_interval(ahead)


def at_hours(ts: str | Column, hours: Sequence[int]) -> tuple[Column, Column]:
    """Intervals between listed hours of each day (such as 6, 12 and 18): an event belongs to the latest
    listed hour at or before it, the last hour of a day running to the first of the next."""
    hs = sorted(set(hours))
    if not hs or any(h < 0 or h > 23 for h in hs):
        raise ValueError("hours must be listed between 0 and 23")
    t = col_of(ts)
    day = F.date_trunc("day", t)
    h = F.hour(t)
    start_h = None
    for x in reversed(hs):
        start_h = F.when(h >= x, x) if start_h is None else start_h.when(h >= x, x)
    start = F.when(h < hs[0], day - _days(1) + _hours(hs[-1])).otherwise(day + F.make_dt_interval(F.lit(0), start_h.otherwise(0)))
    next_h = None
    for a, b in zip(hs, hs[1:] + [hs[0] + 24]):
        cond = F.hour(start) == a
        next_h = F.when(cond, b - a) if next_h is None else next_h.when(cond, b - a)
    return start, start + F.make_dt_interval(F.lit(0), next_h)


def first_and_fifteenth(ts: str | Column) -> tuple[Column, Column]:
    """Half-month intervals starting on the 1st and the 15th."""
    t = col_of(ts)
    month = F.date_trunc("month", t)
    late = F.dayofmonth(t) >= 15
    start = F.when(late, month + _days(14)).otherwise(month)
    end = F.when(late, F.add_months(month, 1).cast("timestamp")).otherwise(month + _days(14))
    return start, end
