"""Timestamp text: strict parsing and fixed formatting, all JVM-side.

Messages and cells carry timestamps as ``year-month-day hour:minute:second``
text. Parsing accepts one- or two-digit fields after a four-digit year, and
nothing else in the string; the fields must name a real calendar date and
time (hour 0-23, minute and second 0-59). Anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month, day, hour, minute, second; only the year has a fixed width.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(text) -> Column:
    """Parse timestamp text to ``TIMESTAMP_NTZ``; null when it is not valid.

    A regular expression checks the shape (four-digit year, one- or two-digit
    fields, nothing else); text of that shape is cast to a zone-less timestamp,
    whatever the session's time zone. 02-30, hour 24 or second 60 give null.
    """
    c = _col(text)
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def format_time(ts) -> Column:
    """Zone-less timestamp to ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, with fractions (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def plus_minutes(ts, minutes: int) -> Column:
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0))


def date_parts(ts) -> list[Column]:
    """Year, month and day of a timestamp as integer columns."""
    c = _col(ts)
    return [F.year(c).alias("year"), F.month(c).alias("month"), F.dayofmonth(c).alias("day")]


def partition_path(year, month, day) -> Column:
    """The lake's file name of a day: ``year/month/data_day.csv``, unpadded."""
    return F.format_string("%d/%d/data_%d.csv", _col(year), _col(month), _col(day))
