"""Scalar column expressions.

Everything here is a built-in Spark expression, so it takes part in
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Month/day/year, one space, hour:minute:second; each part one or two digits,
# the year one to four digits read literally, nothing before or after.
LOG_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{1,4}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"

# Characters removed when folding event types: zero-width space, zero-width
# non-joiner, zero-width joiner, word joiner and the byte-order mark.
ZERO_WIDTH_CHARS = "\u200b\u200c\u200d\u2060\ufeff"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts, dtype=None) -> Column:
    """Whole milliseconds since 1970-01-01 UTC, rounded down (exact, no floats).

    Works for ``timestamp`` and ``timestamp_ntz`` columns and for times
    before 1970, where rounding down differs from truncation.
    """
    c = _col(ts)
    if not isinstance(dtype, TimestampNTZType):
        # unix_millis divides the microseconds with a floor, in exact integer arithmetic.
        return F.unix_millis(c)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    whole = micros - F.pmod(micros, F.lit(1000))
    return F.timestamp_diff(
        "MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
        F.timestamp_add("MICROSECOND", whole, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")),
    )


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock time of an instant as ``timestamp_ntz``, whatever the session zone."""
    c = _col(ts)
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def format_log_time(ts) -> Column:
    """``MM/dd/yyyy HH:mm:ss`` in UTC with the fraction of a second cut off."""
    # date_format would read the wall clock in the session zone, where some times do not exist.
    text = utc_wall_clock(ts).cast("string")
    # With a year of four digits every part has its fixed place, and no pattern is needed.
    placed = F.concat(
        F.substring(text, 6, 2), F.lit("/"), F.substring(text, 9, 2), F.lit("/"),
        F.substring(text, 1, 4), F.lit(" "), F.substring(text, 12, 8),
    )
    other = F.regexp_replace(text, r"^(\S+)-(\d\d)-(\d\d) (\d\d:\d\d:\d\d).*$", "$2/$3/$1 $4")
    return F.when(F.substring(text, 5, 1) == "-", placed).otherwise(other)


def parse_log_time(text) -> Column:
    """Strictly parse month/day/year log times as UTC; null when malformed.

    Dates are proleptic Gregorian and must exist (no roll-over of 13/45);
    hour 0-23, minute and second 0-59. The year is literal: ``26`` is year 26.
    """
    c = _col(text)
    # One match validates the shape. Splitting on a single character needs no regular expression, and
    # the numbers of the range check are read outside of any branch, so all six share one split.
    parts = F.split(F.translate(c, "/ ", "::"), ":", 6)
    month, day, year, hour, minute, second = [F.get(parts, i).try_cast("int") for i in range(6)]
    ts = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(in_range & c.rlike(LOG_TIME_PATTERN), ts)


def aging_weight(gap_ms, aging_ms: int | Column, rate: float | Column) -> Column:
    """Age weight of an event ``gap_ms`` before the decision.

    ``gap / (1 + rate * floor(gap / U))``: 0 at gap 0 and rising in a
    sawtooth toward ``U / rate`` for old events. Gaps are non-negative, so
    integer division is a floor.
    """
    g = _col(gap_ms)
    steps = F.floor(g / F.lit(aging_ms))
    return g.cast("double") / (F.lit(1.0) + F.lit(rate).cast("double") * steps.cast("double"))


def md5_uniform(*parts) -> Column:
    """A uniform number in (0, 1) from the first 8 hex digits of ``md5(parts joined by ':')``.

    Reproducible whatever the partitioning, unlike ``rand``: ``(x + 0.5) / 2^32``.
    """
    key = F.concat_ws(":", *[_col(p).cast("string") for p in parts])
    x = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double")
    return (x + F.lit(0.5)) / F.lit(4294967296.0)


def hash_uniform(*parts) -> Column:
    """A uniform number in (0, 1) from the 64-bit xxHash of ``parts``.

    The top 53 bits give ``(h + 0.5) / 2^53``. Like ``md5_uniform`` it depends
    only on the values, not on partitioning or retries, and it is several
    times cheaper to compute.
    """
    h = F.shiftrightunsigned(F.xxhash64(*[_col(p) for p in parts]), 11)
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def fold_event_type(event_type) -> Column:
    """Event type without white space or zero-width characters, in lower case."""
    c = _col(event_type)
    stripped = F.regexp_replace(c, r"(?U)\s", "")
    stripped = F.regexp_replace(stripped, f"[{ZERO_WIDTH_CHARS}]", "")
    return F.lower(stripped)
