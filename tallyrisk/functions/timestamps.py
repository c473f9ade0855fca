"""Date and time arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc`` and ``unix_micros`` convert through the session time zone, which shifts results
around daylight-saving transitions. These functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import integer_divide

MICROS_PER_HOUR = 3_600_000_000

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
)
_LENIENT_ISO_PATTERN = (
    r"\A(?!0000)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d{1,6})\d*)?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def iso_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional time after ``T`` or a space; return null if invalid."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_lenient_iso_timestamp(text: Column) -> Column:
    """Parse like ``iso_timestamp``, also accepting the compact format, times without seconds and UTC offsets.

    Times with ``Z`` or an offset are converted to UTC, and fractional seconds are truncated to microseconds.
    """
    normalized = F.regexp_replace(
        F.regexp_substr(text, F.lit(_LENIENT_ISO_PATTERN)),
        _LENIENT_ISO_PATTERN,
        "$1-$2-$3 $4:$5:$6.$7~$8",
    )
    zero_filled = F.regexp_replace(normalized, r"(?<=[ :.])(?=[:.~])", "00")
    instant = F.replace(
        F.regexp_replace(zero_filled, r"~\z", "Z"), F.lit("~")
    ).try_cast("timestamp")
    utc_timestamp = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.coalesce(iso_timestamp(text), utc_timestamp)


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01, without time zone conversion."""
    return integer_divide(
        timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01'"),
        F.expr("INTERVAL 1 MICROSECOND"),
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp.cast("date"), "month")
