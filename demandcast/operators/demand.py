"""Hourly demand panel: counts per month, zone and clock hour.

The panel is sparse (an hour without trips has no row) and has at most one
row per (month, zone, hour), so everything downstream of it is bounded by the
number of zones and hours, not by the number of trips.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.timestamps import floor_hour, year_month_key

KEY = ["month", "zone_id", "ts_hour"]


def hourly_demand(pickups: DataFrame) -> DataFrame:
    """Count ``month, zone_id, pickup_ts`` rows per month, zone and hour.

    Repeated rows are counted each time; a NULL zone and a NULL time form
    their own groups. Spark aggregates partially before the shuffle, so a hot
    zone costs one row per task and hour, not one per trip.
    """
    return pickups.groupBy(
        "month", "zone_id", floor_hour(F.col("pickup_ts")).alias("ts_hour")
    ).agg(F.count(F.lit(1)).alias("pickups"))


def fill_hours(counts: DataFrame, series: Sequence[str], until: Column | None = None, since: Column | None = None) -> DataFrame:
    """Add the hours without a row to each series, with a count of 0.

    Series run from their first row to their last, or from ``since`` and to
    ``until`` where these are given. Each row brings the hours up to the next row
    of its series. The output stays partitioned by ``series``, so a following
    window needs no new shuffle.
    """
    hour, order = F.expr("INTERVAL 1 HOUR"), Window.partitionBy(*series).orderBy("ts_hour")
    here = F.col("ts_hour")
    first = here if since is None else F.when(F.lag("ts_hour").over(order).isNull(), since).otherwise(here)
    last = F.coalesce(F.lead("ts_hour").over(order) - hour, here if until is None else until)
    spans = counts.select(*series, "pickups", here.alias("_own"), first.alias("_first"), last.alias("_last"))
    hours = spans.select(*series, "pickups", "_own", F.explode(F.sequence("_first", "_last", hour)).alias("ts_hour"))
    return hours.select(*series, "ts_hour", F.when(F.col("ts_hour") == F.col("_own"), F.col("pickups")).otherwise(0).alias("pickups"))


def inside_month(fact: DataFrame) -> DataFrame:
    """The rows with a zone and an hour inside their load month."""
    return fact.where(
        F.col("zone_id").isNotNull()
        & F.col("ts_hour").isNotNull()
        & (year_month_key(F.col("ts_hour")) == F.col("month"))
    )


def fill_gaps(fact: DataFrame) -> DataFrame:
    """Dense hourly series of the rows inside their month, from each zone's first hour to its last."""
    return fill_hours(inside_month(fact), ("month", "zone_id"))


def loaded_span(fact: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    """First hour of the earliest load month and last hour of the latest one; None without rows."""
    low, high = fact.agg(F.min("month"), F.max("month")).first()
    if low is None:
        return None
    month = lambda key, after=0: dt.datetime(int(key[:4]) + (int(key[5:]) - 1 + after) // 12, (int(key[5:]) - 1 + after) % 12 + 1, 1)
    return month(low), month(high, 1) - dt.timedelta(hours=1)


def zone_arrays(fact: DataFrame) -> DataFrame:
    """``zone_id, counts``: each zone's trips in every hour of ``loaded_span``, whichever file they came in.

    An array has one number for each hour, however many trips the zone has.
    """
    span = loaded_span(fact)
    if span is None:
        return fact.limit(0).select("zone_id", F.array("pickups").alias("counts"))
    since, until = (F.lit(t).cast("timestamp_ntz") for t in span)
    hours = fill_hours(demand_across_files(fact), ("zone_id",), until=until, since=since)
    return hours.groupBy("zone_id").agg(F.sort_array(F.collect_list(F.struct("ts_hour", "pickups")))["pickups"].alias("counts"))


def demand_across_files(fact: DataFrame) -> DataFrame:
    """``zone_id, ts_hour, pickups`` of the loaded months, whichever file a trip came in.

    Rows without a zone and pickups outside all loaded months are left out.
    """
    loaded = fact.select(F.col("month").alias("_loaded")).distinct()
    inside = fact.where(F.col("zone_id").isNotNull()).join(loaded, year_month_key(F.col("ts_hour")) == F.col("_loaded"), "left_semi")
    return inside.groupBy("zone_id", "ts_hour").agg(F.sum("pickups").alias("pickups"))
