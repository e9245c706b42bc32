"""Parsing of job arguments typed by users (split quantile and zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.functions.text import strip_space

DEFAULT_SPLIT = 0.8
DEFAULT_ZONE = 237

# A plain decimal number: sign, digits with an optional point (or a leading
# point), optional exponent. '0,8' and words do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer: optional sign and digits, leading zeros allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def split_argument(c: Column, default: float = DEFAULT_SPLIT) -> Column:
    """NULL -> ``default``; a decimal number -> its value; other text -> NULL."""
    s = strip_space(c)
    return F.when(c.isNull(), F.lit(float(default))).when(
        s.rlike(DECIMAL_PATTERN), s.try_cast("double")
    )


def zone_argument(c: Column, default: int = DEFAULT_ZONE) -> Column:
    """NULL -> ``default``; an integer text -> its value; other text -> NULL."""
    s = strip_space(c)
    return F.when(c.isNull(), F.lit(int(default)).cast("bigint")).when(
        s.rlike(INTEGER_PATTERN), s.try_cast("bigint")
    )
