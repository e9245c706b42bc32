"""Row checks of raw trips: what a clean load rejects and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.timestamps import year_month_key

NULL_ZONE = "null_zone"
NULL_TIME = "null_time"
OUTSIDE_MONTH = "outside_month"
REASONS = (NULL_ZONE, NULL_TIME, OUTSIDE_MONTH)


def reject_reason(zone: Column, pickup: Column, month: Column) -> Column:
    """First failing check of a trip, or NULL when it is clean.

    A trip is rejected for a missing zone, else a missing pickup time, else a
    pickup whose wall-clock year and month differ from its file's month.
    """
    return (
        F.when(zone.isNull(), F.lit(NULL_ZONE))
        .when(pickup.isNull(), F.lit(NULL_TIME))
        .when(year_month_key(pickup) != month, F.lit(OUTSIDE_MONTH))
    )


def quality_counts(labelled: DataFrame, group: str = "month", reason: str = "reason") -> DataFrame:
    """Per group: all rows, rows per reject reason, and clean rows."""
    r = F.col(reason)
    return labelled.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(r == name, F.lit(1))).alias(f"n_{name}") for name in REASONS],
        F.count(F.when(r.isNull(), F.lit(1))).alias("n_clean"),
    )


def reconcile_counts(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Per month on either side: raw and silver row counts and whether they match.

    Both sides are reduced to one row per month before the join.
    """
    n_raw = raw.groupBy("month").agg(F.count(F.lit(1)).alias("n_raw"))
    n_silver = silver.groupBy("month").agg(F.count(F.lit(1)).alias("n_silver"))
    joined = n_raw.join(n_silver, "month", "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "month",
        F.coalesce("n_raw", zero).alias("n_raw"),
        F.coalesce("n_silver", zero).alias("n_silver"),
        (F.coalesce("n_raw", zero) == F.coalesce("n_silver", zero)).alias("same"),
    )
