"""Calendar parts and labels of wall-clock timestamps.

Trip times carry no zone. Every expression here reads the fields of a
``timestamp_ntz`` directly (year, month, hour, ...), so results do not depend
on the session time zone: functions such as ``date_format``, ``date_trunc``
and ``timestamp_diff`` re-interpret wall-clock values in the session zone and
move times that fall into a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokestat.functions import labels

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(ts) -> Column:
    """Day of week, Monday 0 to Sunday 6."""
    return F.weekday(_col(ts))


def weekday_name(ts) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels.WEEKDAYS]), weekday(ts) + 1)


def month_name(ts) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels.MONTHS]), F.month(_col(ts)))


def day_part_position_of_hour(hour: Column) -> Column:
    """1 morning, 2 day, 3 evening, 4 night, from an hour of the day."""
    expr = None
    for pos, (_, first, last) in enumerate(labels.DAY_PARTS, start=1):
        if first <= last:
            cond = hour.between(first, last)
            expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    # the remaining part (night) wraps midnight
    return expr.otherwise(F.lit(len(labels.DAY_PARTS)))


def day_part_position(ts) -> Column:
    """1 morning, 2 day, 3 evening, 4 night, from the start hour."""
    return day_part_position_of_hour(F.hour(_col(ts)))


def day_part(ts) -> Column:
    names = F.array(*[F.lit(name) for name, _, _ in labels.DAY_PARTS])
    return F.element_at(names, day_part_position(ts))


def season_position_of_month(month: Column) -> Column:
    expr = None
    for pos, (_, months) in enumerate(labels.SEASONS, start=1):
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr


def season_position(ts) -> Column:
    """1 winter (Dec-Feb), 2 spring, 3 summer, 4 autumn; December stays in its year."""
    return season_position_of_month(F.month(_col(ts)))


def season(ts) -> Column:
    names = F.array(*[F.lit(name) for name, _ in labels.SEASONS])
    return F.element_at(names, season_position(ts))


def is_weekend(ts) -> Column:
    return weekday(ts).isin(5, 6)


def wall_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of the wall clock, fractions of a second dropped."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def year_month(ts) -> Column:
    """``yyyy-MM`` key of the wall clock."""
    return F.substring(_col(ts).cast("string"), 1, 7)


def year_week(ts) -> Column:
    """``yyyy-Www``: Monday-first weeks; days before the first Monday are week 00.

    This is not the ISO week: it is ``(day_of_year + 6 - weekday) div 7``.
    """
    c = _col(ts)
    week = F.floor((F.dayofyear(c) + 6 - weekday(c)) / 7).cast("int")
    return F.format_string("%d-W%02d", F.year(c), week)


def trip_date(ts) -> Column:
    return F.to_date(_col(ts))


def hour_start(ts) -> Column:
    """The wall-clock timestamp truncated to the hour."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def micros_between(start, end) -> Column:
    """Signed microseconds from ``start`` to ``end`` on the wall clock.

    The difference of two zone-free timestamps is a day-time interval; as an
    interval of seconds it converts exactly to a decimal. Each timestamp is
    referenced once, so an expensive input expression is not duplicated.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def whole_days_between(start, end) -> Column:
    """Number of whole 24-hour spans from ``start`` to ``end`` (23:00 -> 01:00 is 0)."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("long")


def seconds_between(start, end) -> Column:
    """Signed seconds from ``start`` to ``end`` with microsecond fractions."""
    return micros_between(start, end) / F.lit(1_000_000.0)
