"""Event time and visitor expressions shared by the time-based reports.

The log's ``ts`` is text of mixed form. An event time is read only from

* ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ssZ`` with a valid date and
  time, taken as UTC, or
* 1 to 10 ASCII digits, taken as seconds since 1970-01-01 00:00:00 UTC.

Anything else (NULL, ``''``, ``-``, surrounding spaces) has no event time.
Times are carried as epoch seconds, so hour and day buckets do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS_RE = r"^[0-9]{1,10}\z"
_STAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_epoch(ts) -> Column:
    """Event time in epoch seconds (bigint), NULL when ``ts`` gives none."""
    t = _col(ts)
    sep = t.substr(11, 1)
    zulu = t.endswith("Z")
    well_formed = t.rlike(_STAMP_RE) & (
        ((sep == " ") & ~zulu & (F.length(t) == 19)) | ((sep == "T") & zulu & (F.length(t) == 20)))
    day = F.try_to_date(t.substr(1, 10), "yyyy-MM-dd")
    hh = t.substr(12, 2).try_cast("int")
    mi = t.substr(15, 2).try_cast("int")
    ss = t.substr(18, 2).try_cast("int")
    stamp = (F.unix_date(day).cast("bigint") * 86400 + hh * 3600 + mi * 60 + ss)
    valid_clock = (hh < 24) & (mi < 60) & (ss < 60)
    return (F.when(t.rlike(_DIGITS_RE), t.cast("bigint"))
            .when(well_formed & day.isNotNull() & valid_clock, stamp))


def event_time(ts) -> Column:
    """Event time as a timestamp (a UTC instant)."""
    return F.timestamp_seconds(event_epoch(ts))


def hour_start(epoch) -> Column:
    """Start of the UTC hour holding an epoch-seconds value, as a timestamp."""
    e = _col(epoch)
    return F.timestamp_seconds(e - F.pmod(e, F.lit(3600)))


def utc_day(epoch) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(epoch) / 86400).cast("int"))


def is_visitor(uid) -> Column:
    """True for uids that name a visitor: not NULL, ``''`` or ``-``."""
    u = _col(uid)
    return u.isNotNull() & (u != "") & (u != "-")
