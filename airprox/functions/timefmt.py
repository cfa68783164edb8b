"""Time handling: minute file names, UTC days and display text.

All expressions work on epoch seconds and dates only, so they give the same
answer whatever the session time zone is.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# A minute snapshot file: YYYY-MM-DD/YYYY-MM-DD-HHMMZ.json, both dates equal.
MINUTE_FILE_PATTERN = r"(\d{4}-\d{2}-\d{2})/(\d{4}-\d{2}-\d{2})-(\d{2})(\d{2})Z\.json"


def _minute_parts(name: Column, anchored: bool) -> list[Column]:
    pattern = ("^" if anchored else "(?:^|/)") + MINUTE_FILE_PATTERN + "$"
    return [F.regexp_extract(name, pattern, i) for i in (1, 2, 3, 4)]


def snapshot_ts_of(name: Column, anchored: bool = True) -> Column:
    """Epoch seconds (UTC) of the minute named by a snapshot file name.

    ``anchored`` requires the whole value to be ``YYYY-MM-DD/YYYY-MM-DD-HHMMZ.json``;
    otherwise the name may be the tail of a longer path or URI. Names that do
    not match, name an impossible time, or whose two dates differ give null.
    """
    folder, day, hh, mm = _minute_parts(name, anchored)
    date = F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")
    valid = (
        (folder == day)
        & (F.date_format(date, "yyyy-MM-dd") == day)
        & (hh.try_cast("int") < 24)
        & (mm.try_cast("int") < 60)
    )
    ts = (
        F.unix_date(date).cast("long") * SECONDS_PER_DAY
        + hh.try_cast("long") * 3600
        + mm.try_cast("long") * 60
    )
    return F.when(valid, ts)


def minute_file_name(ts: Column) -> Column:
    """Inverse of :func:`snapshot_ts_of`: the file name of a snapshot minute."""
    day = F.date_format(utc_date(ts), "yyyy-MM-dd")
    second_of_day = F.pmod(ts, F.lit(SECONDS_PER_DAY))
    hh = F.lpad((second_of_day / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad((F.pmod(second_of_day, F.lit(3600)) / 60).cast("int").cast("string"), 2, "0")
    return F.concat(day, F.lit("/"), day, F.lit("-"), hh, mm, F.lit("Z.json"))


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch second."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour(epoch_seconds: Column) -> Column:
    """UTC hour of day (0-23) of an epoch second."""
    return (F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def display_time(epoch_seconds: Column, zone: str = "UTC") -> Column:
    """Epoch second as ``M/d/yy HH:mm:ss``, e.g. ``3/7/21 00:05:10``.

    In UTC by default, whatever the session time zone; ``zone`` (a region
    id such as ``America/Los_Angeles``) shows local wall-clock time instead.
    """
    if zone != "UTC":
        # Wall-clock seconds in the zone, then formatted like UTC.
        epoch_seconds = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone))
    second_of_day = F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("int").cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(epoch_seconds), "M/d/yy"),
        F.lit(" "),
        two(second_of_day / 3600),
        F.lit(":"),
        two(F.pmod(second_of_day, F.lit(3600)) / 60),
        F.lit(":"),
        two(F.pmod(second_of_day, F.lit(60))),
    )


_DAY_RE = re.compile(r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})\s*$")


def parse_day(text: str) -> _dt.date:
    """Parse a UTC day given as YYYY-MM-DD; unpadded month and day are accepted.

    Raises ``ValueError`` for anything else, before any data is read.
    """
    if not isinstance(text, str):
        raise ValueError(f"day must be a string like 2021-03-06, got {text!r}")
    m = _DAY_RE.match(text)
    if not m:
        raise ValueError(f"invalid day {text!r}: expected YYYY-MM-DD")
    year, month, day = (int(g) for g in m.groups())
    return _dt.date(year, month, day)


def day_bounds(day: _dt.date) -> tuple[int, int]:
    """First and last epoch second of a UTC day, both inclusive."""
    start = (day - _dt.date(1970, 1, 1)).days * SECONDS_PER_DAY
    return start, start + SECONDS_PER_DAY - 1
