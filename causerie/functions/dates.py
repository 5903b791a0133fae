"""Event-time parsing and calendar keys.

``Date`` arrives as text in several shapes.  Accepted are exactly:

* ``yyyy-MM-dd HH:mm:ss`` -- a UTC wall-clock time;
* ``yyyy-MM-dd``          -- midnight UTC;
* ISO 8601 with ``T``, an optional fraction of 1 to 9 digits and an offset
  ``+HH:mm`` / ``-HH:mm`` or ``Z`` -- converted to UTC.

Anything else (empty, ``dd/MM/yyyy HH:mm``, impossible dates) gives NULL.
Each shape is recognised by a regular expression first and then parsed with an
explicit zone, so the result never depends on the session time zone and never
raises under ANSI mode.

Month and year keys are computed from the instant's day number, again without
the session zone; another zone is applied with ``from_utc_timestamp``, which
follows that zone's daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_FORM = r"^\d{4}-\d{2}-\d{2}$"
ISO_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

_ZONED_SPACE = "yyyy-MM-dd HH:mm:ssX"
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

SECONDS_PER_DAY = 86400


def parse_event_time(text: Column) -> Column:
    """Parse a ``Date`` string into a TIMESTAMP instant, NULL when not accepted."""
    return (
        F.when(text.rlike(SPACE_FORM),
               F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(_ZONED_SPACE)))
        .when(text.rlike(DATE_FORM),
              F.try_to_timestamp(F.concat(text, F.lit(" 00:00:00Z")), F.lit(_ZONED_SPACE)))
        .when(text.rlike(ISO_FORM), F.try_to_timestamp(text, F.lit(_ISO_PATTERN)))
    )


def local_day(ts: Column, zone: str = "UTC") -> Column:
    """Calendar date of an instant as seen in ``zone`` (session-zone independent)."""
    shifted = ts if zone == "UTC" else F.from_utc_timestamp(ts, zone)
    days = F.floor(F.unix_micros(shifted) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int")
    return F.date_from_unix_date(days)


def month_key(ts: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM`` label of an instant in ``zone``; NULL for a NULL instant."""
    return F.date_format(local_day(ts, zone), "yyyy-MM")


def year_key(ts: Column, zone: str = "UTC") -> Column:
    """Calendar year (INT) of an instant in ``zone``."""
    return F.year(local_day(ts, zone))


def month_year_text(month: Column) -> Column:
    """The ``yyyy`` part of a ``yyyy-MM`` label."""
    return F.substring(month, 1, 4)


def month_of_year_text(month: Column) -> Column:
    """The ``MM`` part of a ``yyyy-MM`` label."""
    return F.substring(month, 6, 2)


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23, INT) of an instant in UTC."""
    hours = F.floor(F.unix_micros(ts) / F.lit(3600 * 1_000_000))
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """ISO day of week (1 = Monday .. 7 = Sunday, INT) of an instant in UTC."""
    return (F.weekday(local_day(ts)) + 1).cast("int")
