"""Wall-clock time handling.

Trip times are local wall-clock values without a zone (``timestamp_ntz``).
Every function here works on the date and time fields themselves, so results
never depend on the session time zone: ``date_trunc`` would first turn a
wall-clock value into an instant of the session zone and move, for example,
02:30 on a spring-forward night into the 03:00 bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.functions.text import strip_space

# A text time that parses: date, a space or 'T', time, an optional fraction
# of a second, of which six digits count. Seconds stop at 59 so a leap-second text is not moved on.
TEXT_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9](\.[0-9]{1,6})?)[0-9]*$"
)


def floor_hour(ts: Column) -> Column:
    """Floor a wall-clock time to the start of its hour, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def parse_text_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.fff]`` (space or 'T') to ``timestamp_ntz``.

    White space around the text is ignored. Any other shape, an impossible
    date or time, and NULL give NULL instead of an error.
    """
    s = strip_space(text)

    def part(i: int) -> Column:
        return F.regexp_extract(s, TEXT_TIME_PATTERN, i)

    seconds = part(6).cast("decimal(16,6)")
    parsed = F.try_make_timestamp_ntz(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        seconds,
    )
    return F.when(s.rlike(TEXT_TIME_PATTERN), parsed)


def hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of a wall-clock time (bigint)."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)


def year_month_key(ts: Column) -> Column:
    """``YYYY_MM`` of a wall-clock time."""
    return F.format_string("%04d_%02d", F.year(ts), F.month(ts))
