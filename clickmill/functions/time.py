"""Event-time parsing and UTC bucketing, independent of the session time zone.

All bucketing works on microseconds since the epoch, so hours and dates are
UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# yyyy-MM-dd alone, or followed by 'T' or one space, HH:mm:ss, an optional
# fraction of up to six digits and an optional zone (Z or +hh:mm / -hh:mm).
EVENT_TIME_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


# A zone suffix: Z, or +hh:mm / -hh:mm.
_ZONE_SUFFIX = r"(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
_OFFSET = r"[0-9][+-][0-9]{2}:[0-9]{2}\z"


def parse_event_time(text: Column) -> Column:
    """The UTC instant of an ISO-8601 event-time string, or NULL.

    A missing zone means UTC; a date alone means midnight. Impossible dates
    and times (Feb 30, hour 25) give NULL. The text is checked against the
    strict pattern first; Spark's own timestamp cast then reads it with an
    explicit zone appended, so the session time zone never applies.
    """
    with_zone = (
        F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(_ZONE_SUFFIX), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    # Spark's cast knows offsets up to 18 hours; further ones are subtracted here.
    hours, minutes = (F.substring(text, at, 2).try_cast("long") for at in (-5, -2))
    local = F.concat(F.substring(text, F.lit(1), F.length(text) - 6), F.lit("Z")).try_cast("timestamp")
    offset = (60 * hours + minutes) * F.lit(60 * MICROS_PER_SECOND)
    far = F.when(text.rlike(_OFFSET) & (hours < 24) & (minutes < 60), F.timestamp_micros(
        F.unix_micros(local) - F.when(F.substring(text, -6, 1) == "-", -offset).otherwise(offset)
    ))
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.coalesce(with_zone.try_cast("timestamp"), far))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole microseconds (exact, summable)."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def iso_utc(ts: Column) -> Column:
    """``ts`` as ISO-8601 text in UTC with microseconds and a ``+00:00`` offset.

    Formatting uses the session time zone, which
    :func:`clickmill.session.configure` sets to UTC.
    """
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
