"""Typing of feed text: counts, money and ISO-8601 times.

Each parser takes already-stripped text and yields null for text that does
not follow its rule, so callers can both filter valid rows and name the
fields that failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.config import BUSINESS_ZONE

MONEY = "decimal(18,2)"

_COUNT_SHAPE = r"^[+-]?[0-9]+$"
_AMOUNT_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# yyyy-MM-dd, 'T' or one space, HH:mm:ss, optional fraction, optional offset.
_TIME_SHAPE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: Column | str) -> Column:
    """Optional sign and decimal digits within int range, else null
    ('2.0' and '' are null)."""
    col = _c(c)
    return F.when(col.rlike(_COUNT_SHAPE), col.try_cast("int"))


def parse_amount(c: Column | str) -> Column:
    """A plain finite decimal number rounded half up to cents, else null
    ('nan', '12,450' and currency signs are null)."""
    col = _c(c)
    return F.when(col.rlike(_AMOUNT_SHAPE), col.try_cast(MONEY))


def time_offset_minutes(c: Column | str) -> Column:
    """Offset written on a well-formed time, in minutes east of UTC; 0 for
    'Z', null when no offset is written or the text is not a time."""
    col = _c(c)
    suffix = F.regexp_extract(col, _TIME_SHAPE, 4)
    sign = F.when(suffix.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(suffix, 2, 2).cast("int")
    minutes = F.substring(suffix, 5, 2).cast("int")
    return (
        F.when(~col.rlike(_TIME_SHAPE), F.lit(None).cast("int"))
        .when(suffix == "Z", F.lit(0))
        .when((suffix != "") & (hours <= 23) & (minutes <= 59), sign * (hours * 60 + minutes))
    )


def parse_local_time(c: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Business-zone wall time of an ISO-8601 text, as timestamp_ntz.

    Text without an offset is already wall time in ``zone`` and is kept as
    written. Text with 'Z' or +-HH:MM is shifted to UTC and converted to
    ``zone``. Fractions are kept to the microsecond. Impossible calendar
    times and other layouts give null. The session time zone plays no part.
    """
    col = _c(c)
    shaped = col.rlike(_TIME_SHAPE)
    date_part = F.regexp_extract(col, _TIME_SHAPE, 1)
    time_part = F.regexp_extract(col, _TIME_SHAPE, 2)
    fraction = F.substring(F.regexp_extract(col, _TIME_SHAPE, 3), 1, 7)
    suffix = F.regexp_extract(col, _TIME_SHAPE, 4)
    wall = F.concat_ws(" ", date_part, F.concat(time_part, fraction)).try_cast("timestamp_ntz")
    offset = time_offset_minutes(col)
    as_utc = F.timestamp_add("MINUTE", -offset, wall)
    converted = F.convert_timezone(F.lit("UTC"), F.lit(zone), as_utc)
    return (
        F.when(~shaped, F.lit(None).cast("timestamp_ntz"))
        # Most times have neither fraction nor offset and need no taking apart.
        .when(F.length(col) == 19, col.try_cast("timestamp_ntz"))
        .when(suffix == "", wall)
        .when(offset.isNotNull(), converted)
    )


def month_of(c: Column | str) -> Column:
    """Calendar month of a time as 'yyyy-MM' text."""
    return F.date_format(_c(c), "yyyy-MM")
