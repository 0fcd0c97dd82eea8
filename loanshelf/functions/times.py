"""Time handling that does not depend on the session time zone.

Source times are wall-clock ``timestamp_ntz`` values; record times are
instants (``timestamp``). Cut-offs are computed once on the driver and enter
plans as literals, so Catalyst folds them and pushes the filters into the
Parquet scans.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default cycle time of the jobs.
DEFAULT_AS_OF = dt.datetime(2026, 12, 1, 0, 0, 0)

# Epoch microseconds of 0001-01-01 00:00:00 UTC, the time of records that have none.
ZERO_MICROS = -62_135_596_800_000_000

_EPOCH_NTZ = "1970-01-01 00:00:00"

# RFC 3339 date-time as written in stored documents: seconds, an optional
# fraction of up to nine digits, and Z or a numeric offset.
RFC3339_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def months_before(as_of: dt.datetime, months: int) -> dt.datetime:
    """``as_of`` minus whole calendar months.

    Keeps the time of day and clamps the day to the end of the target month,
    so 31 March minus one month is the last day of February.
    """
    index = as_of.year * 12 + (as_of.month - 1) - months
    year, month0 = divmod(index, 12)
    day = min(as_of.day, calendar.monthrange(year, month0 + 1)[1])
    return as_of.replace(year=year, month=month0 + 1, day=day)


def local_time(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock time."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_micros(value: dt.datetime) -> int:
    """Epoch microseconds of ``value``; a naive value is read as UTC."""
    return calendar.timegm(value.utctimetuple()) * 1_000_000 + value.microsecond


def utc_instant(value: dt.datetime) -> Column:
    """A ``timestamp`` literal for ``value`` read as UTC."""
    return F.timestamp_micros(F.lit(utc_micros(value)))


def parse_rfc3339(text: Column) -> Column:
    """The instant written by ``text``, cut (not rounded) to microseconds.

    Null when ``text`` is null, does not match the RFC 3339 layout, or names
    an impossible date or time.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, RFC3339_PATTERN, i)

    matched = text.rlike(RFC3339_PATTERN)
    micros = F.rpad(part(7), 6, "0").substr(1, 6)
    seconds = F.concat(part(6), F.lit("."), micros).cast("decimal(8,6)")
    instant = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds, F.lit("UTC"),
    )
    zone = part(8)
    hours, minutes = (F.when(F.length(zone) > 1, zone.substr(at, 2)).otherwise("00").try_cast("int") for at in (2, 5))
    ahead = F.when(zone.startswith("-"), -1).otherwise(1) * (hours * 60 + minutes)
    return F.when(matched & (hours < 24) & (minutes < 60), F.timestamp_micros(F.unix_micros(instant) - ahead * F.lit(60_000_000).cast("long")))


def format_rfc3339_utc(ts: Column) -> Column:
    """``ts`` as UTC RFC 3339 text: seconds, a fraction without trailing zeros, Z."""
    micros = F.unix_micros(ts)
    fraction = F.pmod(micros, F.lit(1_000_000))
    wall = F.timestamp_add("MICROSECOND", micros - fraction,
                           F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
    digits = F.regexp_replace(F.lpad(fraction.cast("string"), 6, "0"), "0+$", "")
    return F.concat(
        F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(digits == "", F.lit("")).otherwise(F.concat(F.lit("."), digits)),
        F.lit("Z"),
    )
