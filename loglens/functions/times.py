"""Time parsing for request stamps and report days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the access-log stamp plus its offset, e.g. "12/May/2017:23:30:00 -0500".
# 24-hour clock, English month abbreviation, numeric offset.
REQUEST_STAMP_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
REQUEST_STAMP_TEXT = r"^[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def request_instant(request_time: Column | str, zone: Column | str) -> Column:
    """Instant of a local stamp at a numeric offset; NULL for anything that does not parse.

    The parser is strict: day 32, 30 February, an unknown month, a zone such
    as ``junk`` or free text give NULL instead of rolling over.  Offsets must
    be ``+hhmm`` or ``-hhmm``.
    """
    stamp = F.concat(_col(request_time), F.lit(" "), _col(zone))
    return F.when(stamp.rlike(REQUEST_STAMP_TEXT), F.try_to_timestamp(stamp, F.lit(REQUEST_STAMP_PATTERN)))


# The epoch as a wall clock.  Wall clocks are reached from it by adding elapsed time, never by a cast, which would go
# through the session's own wall clock and mix up the hour that repeats when clocks go back.
_EPOCH = "1970-01-01 00:00:00"


def wall_clock(ts: Column | str, zone: str) -> Column:
    """TIMESTAMP_NTZ wall clock of instant ``ts`` in ``zone``, whatever the session's time zone is."""
    micros = F.unix_micros(_col(ts))
    seconds = (F.pmod(micros, F.lit(86_400_000_000)) / F.lit(1_000_000)).cast("decimal(18,6)")
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    utc = F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds)
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def instant_of_wall(wall: Column, zone: str) -> Column:
    """Instant (TIMESTAMP) at which the wall clock of ``zone`` reads ``wall`` (a TIMESTAMP_NTZ)."""
    utc = wall if zone == "UTC" else F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)
    seconds = F.unix_date(F.to_date(utc)).cast("bigint") * 86_400 + F.hour(utc) * 3_600 + F.minute(utc) * 60
    return F.timestamp_micros(seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), utc) * 1_000_000).cast("bigint"))


def local_date(ts: Column | str, report_tz: str) -> Column:
    """Calendar date of instant ``ts`` in ``report_tz``."""
    return F.to_date(wall_clock(ts, report_tz))


def local_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))


def parse_wall_clock(text: Column | str, pattern: str) -> Column:
    """TIMESTAMP_NTZ read from ``text`` with ``pattern``; NULL for text or dates that do not exist.

    The text is parsed at a fixed UTC offset, so the session zone cannot
    shift or reject the wall clock (no DST gap applies), and strict parsing
    rejects month 13 or day 32.
    """
    return wall_clock(F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(pattern + " Z")), "UTC")
