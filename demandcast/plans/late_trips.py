"""Trips that were delivered late: in a later (or earlier) month's file than their own.

A strict load leaves them out of both months. Here they are added to the stored
features of the month they belong to, without building that month again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.timestamps import year_month_key
from demandcast.operators.demand import KEY, hourly_demand, inside_month
from demandcast.operators.live_features import LIVE_FEATURES, changed_rows, put_counts
from demandcast.plans.etl import GOLD_LAG_COLUMNS, merge_counts, merged_fact, trip_pickups
from demandcast.session import new_workspace, stored
from demandcast.sources.layers import LayerStore


def late_counts(fact: DataFrame) -> DataFrame:
    """Hourly counts of the pickups in another loaded month than their file's, under their own month."""
    own = year_month_key(F.col("ts_hour"))
    loaded = fact.select(F.col("month").alias("_loaded")).distinct()
    late = fact.where(F.col("zone_id").isNotNull() & (own != F.col("month"))).withColumn("month", own)
    return late.join(loaded, F.col("month") == F.col("_loaded"), "left_semi").groupBy(*KEY).agg(F.sum("pickups").alias("pickups"))


def add_batch(store: LayerStore, counts: DataFrame, batch_id: str) -> DataFrame:
    """Add a batch of hourly counts to the stored features; returns the rows this changed.

    A batch is known by its id: added again, it replaces itself and changes
    nothing. It must then hold every hour it held before. A stop on the way is
    mended by adding the batch again.
    """
    months = merge_counts(store, counts, batch_id)
    before = store.read(LIVE_FEATURES, months)
    if months:
        put_counts(store, merged_fact(store, months))
    after = store.read(LIVE_FEATURES, months)
    if after is None:  # no batch has any row yet
        return changed_rows(None, store.spark.createDataFrame([], LAYER_SCHEMA))
    return changed_rows(before, after.select(*GOLD_LAG_COLUMNS))


LAYER_SCHEMA = (
    "month string, zone_id bigint, ts_hour timestamp_ntz, pickups bigint, hour int, dow int, is_weekend int, "
    "lag1 bigint, lag24 bigint, lag168 bigint, roll24_mean double, roll168_mean double"
)


def repair_late_features(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Features of all months from their own files, then repaired by the trips found in other months' files.

    Returns the rows that the late trips added or changed, with their final values.
    """
    store = LayerStore(spark, store_dir or new_workspace(spark, "late-trips"))
    fact = stored(hourly_demand(trip_pickups(spark, data_dir)), "hourly-counts")
    add_batch(store, inside_month(fact), "own-files")
    return add_batch(store, late_counts(fact), "other-files")
