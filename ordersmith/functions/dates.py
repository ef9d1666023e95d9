"""Parsing of the shop's date text.

Order dates are text in three forms: ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SS`` and the
date alone (midnight).  Parsing is strict and never raises: anything else, including impossible
calendar dates such as February 30, gives null.  Times are read as ``timestamp_ntz`` (a wall
clock without zone), so results do not depend on the session or machine time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?\z"
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


MONTH_PATTERN = re.compile(r"^\d{4}-\d{2}\Z")


def checked_month(month: str) -> str:
    """``month`` if it is written ``YYYY-MM``; a prefix filter on such a month equals a test on
    the first seven characters of the date text."""
    if not MONTH_PATTERN.match(month):
        raise ValueError(f"month must be written YYYY-MM, got {month!r}")
    return month


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_wall_time(col: str | Column) -> Column:
    """Date-time text in one of the three accepted forms as ``timestamp_ntz``; null otherwise.

    A strict pattern admits only the three forms; the cast to ``timestamp_ntz`` then rejects
    impossible calendar values (February 30, hour 24) and reads no time zone.
    """
    c = _col(col)
    return F.when(c.rlike(DATE_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def leading_day(col: str | Column) -> Column:
    """The calendar date written in the first ten characters; null when null or not a real date."""
    head = F.substring(_col(col), 1, 10)
    return F.when(head.rlike(DAY_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def month_text(col: str | Column) -> Column:
    """The first seven characters, ``YYYY-MM``; null when null."""
    return F.substring(_col(col), 1, 7)


def leading_year(col: str | Column) -> Column:
    """The integer in the first four characters; null when they are not digits."""
    return F.substring(_col(col), 1, 4).try_cast("int")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 UTC to a UTC wall-clock ``timestamp_ntz``.

    Built from the day number and the clock fields, so no time zone is consulted.
    """
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86400)
        + F.hour(t) * F.lit(3600)
        + F.minute(t) * F.lit(60)
        + F.second(t)
    ).cast("bigint")


def wall_time_from_epoch(seconds: str | Column) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz``."""
    s = _col(seconds)
    return F.make_timestamp_ntz(
        F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    ) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), s.cast("decimal(38,6)"))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 UTC to a UTC wall-clock ``timestamp_ntz``."""
    t = _col(ts)
    whole_minutes = (
        F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86400)
        + F.hour(t) * F.lit(3600)
        + F.minute(t) * F.lit(60)
    )
    return whole_minutes * F.lit(1_000_000) + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast(
        "bigint"
    )


def wall_time_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a ``timestamp_ntz``, built from its fields.

    ``date_format`` would pass through the session time zone, which moves wall times that fall
    in a daylight-saving gap of that zone.
    """
    t = _col(ts)
    return F.when(
        t.isNotNull(),
        F.format_string(
            "%04d-%02d-%02d %02d:%02d:%02d",
            F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t),
        ),
    )
