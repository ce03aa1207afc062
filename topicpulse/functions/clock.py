"""Local-clock labels of UTC instants, independent of the session time zone.

Minute and day labels use the posts' local clock (UTC+2). ``convert_timezone`` turns the
instant into a wall-clock ``TIMESTAMP_NTZ`` in that zone, so formatting no longer depends
on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicpulse.config import LOCAL_OFFSET


def local_wall_clock(ts: Column) -> Column:
    return F.convert_timezone(F.current_timezone(), F.lit(LOCAL_OFFSET), ts.cast("timestamp_ntz"))


def local_format(ts: Column, pattern: str) -> Column:
    """``ts`` rendered on the local clock with a datetime pattern."""
    return F.date_format(local_wall_clock(ts), pattern)


def local_minute_instant(day_ddmmyyyy: Column, clock_hhmm: Column) -> Column:
    """The instant of a local ``dd/MM/yyyy`` day and ``HH:mm`` clock label."""
    return F.to_timestamp(F.concat_ws(" ", day_ddmmyyyy, clock_hhmm, F.lit(LOCAL_OFFSET)), "dd/MM/yyyy HH:mm XXX")


def label_day(ts: Column) -> Column:
    return local_format(ts, "dd/MM/yyyy")


def label_time(ts: Column) -> Column:
    return local_format(ts, "HH:mm")
