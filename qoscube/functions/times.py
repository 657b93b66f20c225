"""Log time handling.

Times inside log lines are ``yyyyMMddHHmmss`` text in UTC.  A text that is not
a real date and time reads as null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_FORMAT = "yyyyMMddHHmmss"
STAMP_FORMAT = "yyyyMMddHHmm"


def parse_log_time(c: Column) -> Column:
    """``yyyyMMddHHmmss`` text to timestamp; null when unreadable."""
    return F.when(c.rlike(r"^[0-9]{14}$"), F.try_to_timestamp(c, F.lit(LOG_TIME_FORMAT)))


def normalised_log_time(c: Column) -> Column:
    """Parse a log time after removing '-', ':', ' ' and 'T' separators."""
    return parse_log_time(F.regexp_replace(c, "[-: T]", ""))


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` containing ts, aligned to the epoch."""
    return F.window(ts, f"{int(seconds)} seconds").start


def minute_stamp(ts: Column) -> Column:
    """``yyyyMMddHHmm`` text of a timestamp (UTC session)."""
    return F.date_format(ts, STAMP_FORMAT)
