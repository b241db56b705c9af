"""Time expressions: elapsed whole days, month buckets and ISO-8601 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# YYYY-MM-DD, then optionally T or a space, hh:mm, optional :ss with an
# optional fraction, and an optional Z or +hh:mm / -hh:mm offset.
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})?)?$"
)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days_sql(start: str, end: str) -> str:
    """SQL text of :func:`whole_days` for two column names."""
    micros = f"timestampdiff(MICROSECOND, `{start}`, `{end}`)"
    return f"CAST(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY} AS BIGINT)"


def whole_days(start, end) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``, floored.

    Measured to the microsecond, so 23:00 to 01:00 the next day is 0 days.
    Calendar-day differences such as ``datediff`` would say 1.
    """
    if isinstance(start, str) and isinstance(end, str):
        return F.expr(whole_days_sql(start, end))
    micros = F.timestamp_diff("MICROSECOND", _as_col(start), _as_col(end))
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")


def month_start(ts) -> Column:
    """First day of the calendar month of a timestamp, as a DATE."""
    return F.trunc(F.to_date(_as_col(ts)), "month")


_OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
_EPOCH_NTZ = "1970-01-01 00:00:00"


def iso_timestamp(text) -> Column:
    """Parse trimmed ISO-8601 text into a UTC wall-clock TIMESTAMP_NTZ.

    Text with an offset or ``Z`` is moved to UTC (``...12:00+02:00`` gives
    10:00); text without one is taken as written; a bare date is midnight.
    Blank text gives NULL, and so does text that is not ISO-8601 or names an
    impossible date or time; :func:`is_iso_timestamp` tells those apart. One
    strict pattern test guards a cast; the session time zone plays no part.
    """
    trimmed = F.trim(_as_col(text))
    zoned = trimmed.try_cast("timestamp")
    # Epoch microseconds of the instant, laid onto the naive epoch: UTC wall time.
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(zoned), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
    wall = F.when(trimmed.rlike(_OFFSET_SUFFIX), utc_wall).otherwise(trimmed.try_cast("timestamp_ntz"))
    return F.when(trimmed.rlike(ISO_PATTERN), wall)
def is_iso_timestamp(text) -> Column:
    """True when non-blank text is readable by :func:`iso_timestamp`, NULL when blank."""
    col = _as_col(text)
    blank = col.isNull() | (F.trim(col) == "")
    return F.when(~blank, iso_timestamp(col).isNotNull())
