"""Hit time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lasttouch.functions.text import strip_ws

# Epoch seconds: optional sign and 1 to 18 ASCII digits.
EPOCH_PATTERN = r"^[+-]?[0-9]{1,18}$"
# Local wall-clock time: Y-M-D h:m:s with a 4-digit year and 1-2 digit other fields.
DATE_TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def parse_epoch(hit_time_gmt: Column | str) -> Column:
    """hit_time_gmt as a long, NULL unless it is a plain integer."""
    s = strip_ws(F.col(hit_time_gmt) if isinstance(hit_time_gmt, str) else hit_time_gmt)
    return F.when(s.rlike(EPOCH_PATTERN), s.cast("bigint"))


def parse_local_datetime(date_time: Column | str) -> Column:
    """date_time as a zone-less timestamp, NULL unless it is a real calendar date and time."""
    s = strip_ws(F.col(date_time) if isinstance(date_time, str) else date_time)
    part = [F.regexp_extract(s, DATE_TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5])
    return F.when(s.rlike(DATE_TIME_PATTERN) & (part[0] >= 1) & (part[5] < 60), ts)
