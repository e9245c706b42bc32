"""Calendar features of an hourly timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of_day(ts: Column) -> Column:
    """0 to 23."""
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """1 = Sunday to 7 = Saturday."""
    return F.dayofweek(ts)


def is_weekend(dow: Column) -> Column:
    """1 for Sunday or Saturday, else 0 (also 0 for a NULL day)."""
    return F.when(dow.isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """``hour``, ``dow`` and ``is_weekend`` for ``withColumns``."""
    dow = day_of_week(ts)
    return {"hour": hour_of_day(ts), "dow": dow, "is_weekend": is_weekend(dow)}
