"""Date parsing and calendar arithmetic on wall-clock (zone-less) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted text form of a timestamp in the sources.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

_MICROS_PER_DAY = 86_400_000_000.0


def parse_timestamp(col: str | Column) -> Column:
    """Text to ``timestamp_ntz``; anything but an exact ``yyyy-MM-dd HH:mm:ss``
    naming a real instant (no 30 February, no month 00) becomes NULL.

    The pattern check rejects blanks, day-first and partial forms that a
    plain cast would accept; ``try_cast`` then rejects impossible dates.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def date_key(col: str | Column) -> Column:
    """``yyyyMMdd`` integer of a timestamp or date; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def _micros_of_day(ts: Column) -> Column:
    return (F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
            + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long"))


def span_micros(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock.

    Computed from calendar days and time of day, so no session time zone
    (and no daylight-saving shift) enters the difference.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days * 86_400_000_000 + _micros_of_day(e) - _micros_of_day(s)


def span_days(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end`` (may be negative); NULL if a side is."""
    return span_micros(start, end).cast("double") / F.lit(_MICROS_PER_DAY)


def late_flag(delivered: str | Column, estimated: str | Column) -> Column:
    """Delivered strictly after the estimate; false when either is missing."""
    d = F.col(delivered) if isinstance(delivered, str) else delivered
    e = F.col(estimated) if isinstance(estimated, str) else estimated
    return F.coalesce(d > e, F.lit(False))


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """Calendar parts of a date column, in dimension order.

    The week is the ISO-8601 week while the year stays the calendar year, and
    Monday is day 0; month and day names are full English names.
    """
    d = F.col(date_col)
    return {
        "date_key": date_key(d),
        "year": F.year(d).cast("smallint"),
        "quarter": F.quarter(d).cast("smallint"),
        "month": F.month(d).cast("smallint"),
        "month_name": F.date_format(d, "MMMM"),
        "week": F.weekofyear(d).cast("smallint"),
        "day": F.dayofmonth(d).cast("smallint"),
        "day_of_week": F.weekday(d).cast("smallint"),
        "day_name": F.date_format(d, "EEEE"),
    }
