"""Column expressions shared by every job.

All are native Spark expressions, so they stay inside whole-stage code generation.
Rounding follows NumPy's ``round``: scale, round half to even, scale back. Minutes
are carried as whole thousandths of a minute (``*_mmin`` columns, BIGINT) so that sums
and means round exactly, whatever the summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grain of every motion computation: one machine on one calendar day.
KEY = ("machine", "report_date")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: str | Column, digits: int) -> Column:
    """Half-to-even rounding to ``digits`` decimals; ``+ 0.0`` clears negative zero."""
    scale = float(10**digits)
    return F.rint(col(c) * scale) / scale + F.lit(0.0)


def r3(c: str | Column) -> Column:
    return round_even(c, 3)


def r2(c: str | Column) -> Column:
    return round_even(c, 2)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds between two wall-clock timestamps.

    Subtracting two zone-less timestamps gives a day-time interval, which is plain
    arithmetic; unlike ``timestamp_diff`` it does not depend on the session time zone
    (which would add or drop an hour across a daylight-saving change).
    """
    # decimal(18,6) keeps Spark's compact (long) decimal form; as a double times 1e6 it is
    # an exact whole number of microseconds for spans up to centuries.
    seconds = (col(end) - col(start)).cast("interval second").cast("decimal(18,6)")
    return F.rint(seconds.cast("double") * F.lit(1e6)).cast("long")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed seconds between two wall-clock timestamps, microseconds kept."""
    return micros_between(start, end) / F.lit(1e6)


def milli_minutes(start: str | Column, end: str | Column) -> Column:
    """Duration in thousandths of a minute, rounded half to even (exact)."""
    return F.rint(micros_between(start, end) / F.lit(60000.0)).cast("long")


def truncate_hour(ts: str | Column) -> Column:
    """A wall-clock timestamp cut to its hour, from its fields (no time-zone conversion)."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def truncate_minute(ts: str | Column) -> Column:
    """A wall-clock timestamp cut to its minute, from its fields (no time-zone conversion)."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))


def mmin_to_min(c: str | Column) -> Column:
    """Thousandths of a minute to minutes, unrounded."""
    return col(c) / F.lit(1000.0)


def mmin_round2(total_mmin: str | Column) -> Column:
    """An exact sum of thousandths of a minute, rounded half to even to 2 decimals."""
    return F.rint(col(total_mmin) / F.lit(10.0)) / F.lit(100.0) + F.lit(0.0)


def mmin_mean_round2(total_mmin: str | Column, n: str | Column) -> Column:
    """Mean of minute values given as an exact thousandths sum and a count, to 2 decimals."""
    return F.rint(col(total_mmin) / col(n) / F.lit(10.0)) / F.lit(100.0) + F.lit(0.0)


def hours_from_minutes(minutes: str | Column) -> Column:
    return r2(col(minutes) / F.lit(60.0))


def first_non_null(c: str | Column, order: str | Column) -> Column:
    """Value at the smallest ``order`` among rows where the value is not null."""
    c = col(c)
    return F.min_by(c, F.when(c.isNotNull(), col(order)))


def last_non_null(c: str | Column, order: str | Column) -> Column:
    """Value at the largest ``order`` among rows where the value is not null."""
    c = col(c)
    return F.max_by(c, F.when(c.isNotNull(), col(order)))


def is_moving(vel: str | Column) -> Column:
    """Report state comes from velocity: anything but exactly 0 (null included) moves."""
    return ~col(vel).eqNullSafe(F.lit(0.0))


def is_stop(vel: str | Column) -> Column:
    return col(vel).eqNullSafe(F.lit(0.0))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def week_start(d: str | Column) -> Column:
    """Monday on or before a date."""
    d = col(d)
    return F.date_sub(d, F.weekday(d))


def clock_hm(ts: str | Column) -> Column:
    """HH:mm of a wall-clock timestamp, seconds cut off (no time-zone conversion)."""
    ts = col(ts)
    return F.concat(
        F.lpad(F.hour(ts).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.minute(ts).cast("string"), 2, "0"),
    )


def program_label(g_code: str | Column, strip: tuple[str, ...], no_program: str, label: str) -> Column:
    """Report label of a raw program name: literal removals in order, then the placeholder."""
    c = col(g_code)
    for s in strip:
        c = F.replace(c, F.lit(s), F.lit(""))
    return F.replace(c, F.lit(no_program), F.lit(label))


def excluded_user(user: str | Column, excluded: tuple[str, ...]) -> Column:
    """True for rows of an excluded account; null users are never excluded."""
    u = col(user)
    if not excluded:
        return F.lit(False)
    return F.coalesce(u.isin(list(excluded)), F.lit(False))


def state_change_flag(state: str | Column, prev_state: Column) -> Column:
    """1 where the state differs from the previous row's (or there is none), else 0."""
    return F.when(col(state).eqNullSafe(prev_state), F.lit(0)).otherwise(F.lit(1)).cast("long")
