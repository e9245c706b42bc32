"""Ranges around forecasts, as wide as past errors say they must be (split conformal prediction)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 64  # per unit of the value


def needed_rank(n: Column, cover: int) -> Column:
    """Which of ``n`` past errors, in ascending order, covers ``cover`` percent of new ones; beyond ``n`` if none does."""
    return F.ceil((n + 1) * cover / 100).cast("bigint")


def kth_smallest(rows: DataFrame, value: str, cover: int, group: Sequence[str]) -> DataFrame:
    """``*group, width``: the value at ``needed_rank`` among the group's rows, exactly; no row if the group is too small.

    Rows are first counted in narrow bins. Only the bin that holds the rank is
    sorted, so a large group isn't sorted in one task.
    """
    binned = rows.withColumn("_bin", F.floor(F.col(value) * BINS))
    counts = binned.groupBy(*group, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy(*group)
    counts = counts.withColumns({"_to": F.sum("_c").over(whole.orderBy("_bin")), "_rank": needed_rank(F.sum("_c").over(whole), cover)})
    holds = counts.where("_to >= _rank and _to - _c < _rank").select(*group, "_bin", (F.col("_rank") - F.col("_to") + F.col("_c")).alias("_left"))
    place = F.row_number().over(whole.orderBy(value))
    return binned.join(holds, [*group, "_bin"]).withColumn("_place", place).where("_place = _left").select(*group, F.col(value).alias("width"))


def error_widths(errors: DataFrame, cover: int) -> tuple[DataFrame, DataFrame]:
    """Widths per month and zone, and per month, from rows of ``month, zone_id, error`` (absolute errors).

    A zone without enough errors has the width NULL; its month's then serves.
    """
    ordered = F.sort_array(F.collect_list("error"))  # a zone has one error an hour
    zones = errors.groupBy("month", "zone_id").agg(ordered.alias("e"))
    rank = needed_rank(F.size("e"), cover).cast("int")
    zones = zones.select("month", "zone_id", F.when(rank <= F.size("e"), F.try_element_at("e", rank)).alias("zone_width"))
    return zones, kth_smallest(errors, "error", cover, ("month",)).withColumnRenamed("width", "month_width")


def with_ranges(forecasts: DataFrame, errors: DataFrame, cover: int = 90) -> DataFrame:
    """Add ``lo`` and ``hi``, meant to hold ``y`` in ``cover`` of 100 cases, and ``outside``.

    All three are NULL where not even the month has enough past errors.
    """
    zones, months = error_widths(errors, cover)
    zones = zones.withColumnsRenamed({"month": "_m", "zone_id": "_z"})
    same = (F.col("month") == F.col("_m")) & F.col("zone_id").eqNullSafe(F.col("_z"))
    width = F.coalesce("zone_width", "month_width")
    ranged = forecasts.join(zones, same, "left").join(months, "month", "left").withColumns({"lo": F.col("y_hat") - width, "hi": F.col("y_hat") + width})
    outside = (F.col("y") < F.col("lo")) | (F.col("y") > F.col("hi"))
    return ranged.withColumn("outside", outside).select(*forecasts.columns, "lo", "hi", "outside")
