"""Finding the pickup-time and zone columns of raw trip tables.

Trip files drift in layout over the years. A column is found by trying a list
of aliases in order; the first present wins, and names match case-sensitively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from demandcast.functions.months import underscore_month
from demandcast.functions.timestamps import parse_text_time

# Aliases of the pickup time, in order of preference.
TIME_ALIASES = ("tpep_pickup_datetime", "pickup_datetime", "pickup_datetime_ts")
# Aliases of the pickup zone, in order of preference.
ZONE_ALIASES = ("PULocationID", "pu_location_id", "PUlocationID", "pickup_zone_id")

LAGS = ("lag1", "lag24", "lag168")


def first_field(df: DataFrame, aliases: Sequence[str]) -> StructField | None:
    """The schema field of the first alias that ``df`` has (case-sensitive)."""
    fields = {f.name: f for f in df.schema}
    return next((fields[a] for a in aliases if a in fields), None)


def resolve_columns(
    df: DataFrame,
    time_aliases: Sequence[str] = TIME_ALIASES,
    zone_aliases: Sequence[str] = ZONE_ALIASES,
) -> tuple[str, str, bool]:
    """(time column, zone column, time is text). Raises ValueError if one is missing."""
    found = []
    for what, aliases in (("time", time_aliases), ("zone", zone_aliases)):
        field = first_field(df, aliases)
        if field is None:
            raise ValueError(f"no pickup {what} column found; looked for {list(aliases)}")
        found.append(field)
    time, zone = found
    return time.name, zone.name, isinstance(time.dataType, StringType)


def pickup_time(df: DataFrame, time_col: str, is_text: bool) -> Column:
    """The pickup time as wall-clock ``timestamp_ntz``; text is parsed, bad text is NULL."""
    if is_text:
        return parse_text_time(F.col(time_col))
    return F.col(time_col).cast("timestamp_ntz")


def pickups_source(
    df: DataFrame,
    month: Column | None = None,
    zone_type: str | None = None,
) -> DataFrame:
    """Reduce a raw trip table to ``month, zone_id, pickup_ts``.

    ``month`` defaults to the file's ``load_month`` in ``YYYY_MM`` form, so a
    stray pickup stays in the month of the file it came in. ``zone_id`` keeps
    the input type unless ``zone_type`` names another.
    """
    time_col, zone_col, is_text = resolve_columns(df)
    if month is None:
        month = underscore_month(F.col("load_month"))
    zone = F.col(zone_col)
    if zone_type is not None:
        zone = zone.cast(zone_type)
    return df.select(
        month.alias("month"),
        zone.alias("zone_id"),
        pickup_time(df, time_col, is_text).alias("pickup_ts"),
    )


def require_columns(df: DataFrame, names: Sequence[str], what: str = "input") -> DataFrame:
    """Return ``df`` if it has every column in ``names``; else raise ValueError."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}")
    return df
