"""Parsing observation times written with assorted UTC offsets into UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or space, hours and minutes, optional seconds, optional Z or +HH:MM / -HH:MM.
OBS_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(Z|[+-]\d{2}:\d{2})?$"


def parse_utc(text: Column) -> Column:
    """UTC timestamp of ``text``; NULL when empty, malformed or not a real date and time.

    The fields are cut out with one pattern and assembled with
    ``try_make_timestamp`` in the written offset (UTC when absent or 'Z'), so
    month 13, hour 99 or second 60 give NULL instead of rolling over.
    """
    parts = [F.regexp_extract(text, OBS_TIME_PATTERN, i) for i in range(1, 5)]
    date, hm, sec, off = parts
    ok = text.rlike(OBS_TIME_PATTERN)
    year, month, day = (F.substring(date, 1, 4).cast("int"), F.substring(date, 6, 2).cast("int"),
                        F.substring(date, 9, 2).cast("int"))
    hour, minute = F.substring(hm, 1, 2).cast("int"), F.substring(hm, 4, 2).cast("int")
    second = F.when(sec == "", F.lit(0)).otherwise(F.substring(sec, 2, 2).cast("int"))
    zone = F.when((off == "") | (off == "Z"), F.lit("+00:00")).otherwise(off)
    ts = F.try_make_timestamp(year, month, day, hour, minute, second.cast("decimal(16,6)"), zone)
    return F.when(ok & (second < 60), ts)
