"""Structured Streaming jobs over arriving trip files and metrics rows.

Sources are file streams over a landing folder: each new Parquet file that
matches the table's name pattern is picked up once. Every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off:

- silver ingest writes through the file sink, whose commit log makes every
  file of a batch visible exactly once;
- hourly demand and latest metrics keep their running aggregate in the state
  store and merge each batch's updated keys into a stored table, replacing
  those keys; a replayed batch carries the same totals, so it rewrites the
  same values and never double counts.

No watermark is set: the reports need every row however late, and the state
holds one small row per (month, zone, hour) or (month, model), which grows
with the calendar, not with the number of trips.

By default the jobs process what is available and stop
(``availableNow``); pass ``continuous=True`` to keep them running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandcast.operators.demand import hourly_demand
from demandcast.operators.live_features import LIVE_FEATURES, put_counts
from demandcast.operators.runs import latest_metrics
from demandcast.plans.etl import GOLD_LAG_COLUMNS, with_month
from demandcast.operators.features import lag_features, model_rows
from demandcast.session import new_workspace, stored, unsorted_writes
from demandcast.sources.columns import pickups_source
from demandcast.sources.layers import LayerStore
from demandcast.sources.results import ResultStore

FACT_KEY = ["month", "zone_id", "ts_hour"]


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream what lands in ``folder`` for ``table``, single files or folders of part files.

    These are ``<table>.parquet`` and deliveries that add a number or date, such as
    ``<table>_2016-01.parquet``. Other tables whose names begin alike are left alone.
    The schema is taken from the files present at start, as a file stream
    needs a fixed schema. A batch takes all new files unless a limit is given.
    """
    pattern = f"{folder.rstrip('/')}/{table}{{[.],[-_][0-9]*.}}parquet"
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def _run(writer, continuous: bool) -> StreamingQuery:
    if not continuous:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if not continuous:
        query.awaitTermination()
    return query


def merge_keys(store: LayerStore, layer: str, updates: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``keys`` present in ``updates``; only their months are rewritten.

    NULL keys match NULL keys. The store writes new folders and keeps the old
    ones, so the job may read the months that it replaces.
    """
    months = [r["month"] for r in updates.select("month").distinct().collect()]
    if not months:
        return
    existing = store.read(layer, months)
    if existing is None:
        merged = updates
    else:
        existing = existing.select(*updates.columns)
        cond = [existing[k].eqNullSafe(updates[k]) for k in keys]
        merged = existing.join(updates, cond, "left_anti").unionByName(updates)
    store.overwrite_months(merged, layer)


# ---------------------------------------------------------------- silver ingest


def stream_silver(
    spark: SparkSession, source: DataFrame, silver_path: str, checkpoint: str, continuous: bool = False
) -> StreamingQuery:
    """Append arriving raw rows to silver, partitioned by month, exactly once."""
    writer = (
        with_month(source)
        .writeStream.format("parquet")
        .partitionBy("month")
        .option("checkpointLocation", checkpoint)
        .option("path", silver_path)
        .outputMode("append")
    )
    with unsorted_writes(spark):  # a query keeps the settings it started with
        return _run(writer, continuous)


def streaming_ingest_silver(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Copy arriving trip files into silver by month; returns the silver content."""
    root = store_dir or new_workspace(spark, "stream-silver")
    raw = table_stream(spark, data_dir, "trips")
    stream_silver(spark, raw, f"{root}/silver", f"{root}/_checkpoints/silver")
    return spark.read.parquet(f"{root}/silver").select(*raw.columns, "month")


# ---------------------------------------------------------------- hourly demand


def stream_hourly_demand(
    spark: SparkSession, source: DataFrame, store: LayerStore, checkpoint: str, continuous: bool = False
) -> StreamingQuery:
    """Keep the stored hourly fact current as raw trip rows arrive, late rows included."""
    counts = hourly_demand(pickups_source(source))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_keys(store, "fact", stored(batch, "fact-batch"), FACT_KEY)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, continuous)


def streaming_hourly_demand(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Hourly pickups per load month, zone and hour maintained from a trip stream."""
    root = store_dir or new_workspace(spark, "stream-fact")
    store = LayerStore(spark, root)
    stream_hourly_demand(spark, table_stream(spark, data_dir, "trips"), store, f"{root}/_checkpoints/fact")
    return store.read("fact").select(*FACT_KEY, "pickups")


# ---------------------------------------------------------------- features


def stream_lag_features(
    spark: SparkSession, source: DataFrame, store: LayerStore, checkpoint: str, continuous: bool = False
) -> StreamingQuery:
    """Keep the stored features current as raw trip rows arrive, late rows included.

    A batch brings the whole counts of the hours it touched, so a batch that is
    run again after a stop finds them stored and changes nothing.
    """
    counts = hourly_demand(pickups_source(source))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        put_counts(store, stored(batch, "count-batch"))

    writer = counts.writeStream.outputMode("update").foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return _run(writer, continuous)


def streaming_lag_features(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Calendar, lag and rolling features of every zone and month, maintained from a trip stream."""
    root = store_dir or new_workspace(spark, "stream-features")
    store = LayerStore(spark, root)
    stream_lag_features(spark, table_stream(spark, data_dir, "trips"), store, f"{root}/_checkpoints/features")
    return store.read(LIVE_FEATURES).select(*GOLD_LAG_COLUMNS)


# ---------------------------------------------------------------- latest metrics


def stream_latest_metrics(
    spark: SparkSession, source: DataFrame, store: LayerStore, checkpoint: str, continuous: bool = False
) -> StreamingQuery:
    """Keep the latest metrics row per month and model current as metrics rows arrive."""
    latest = latest_metrics(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_keys(store, "latest_metrics", stored(batch, "metrics-batch"), ["month", "model"])

    writer = latest.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(writer, continuous)


def streaming_latest_metrics(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Latest metrics per month and model maintained from a metrics stream."""
    root = store_dir or new_workspace(spark, "stream-metrics")
    store = LayerStore(spark, root)
    source = table_stream(spark, data_dir, "forecast_metrics")
    stream_latest_metrics(spark, source, store, f"{root}/_checkpoints/latest_metrics")
    return store.read("latest_metrics").select("model", "month", "split_q", "rmse", "used_rolling")


# ---------------------------------------------------------------- model refresh


def stream_model_refresh(
    spark: SparkSession,
    source: DataFrame,
    layers: LayerStore,
    results: ResultStore,
    checkpoint: str,
    q: float = 0.8,
    continuous: bool = False,
    **forest_params,
) -> StreamingQuery:
    """Refit and rescore the linear and forest models of every month a new file touches.

    Each batch's rows are stored in silver under their own batch partition
    (so a replayed batch replaces itself), the touched months' features are
    rebuilt from all of silver, and both models' runs are appended with run
    ids derived from the batch, so a replay rewrites the same runs.
    """
    from demandcast.plans.models import run_forest_backtest, run_linear_backtest

    def refresh(batch: DataFrame, batch_id: int) -> None:
        tagged = stored(with_month(batch).withColumn("batch_id", F.lit(str(batch_id))), "trip-batch")
        months = [r["month"] for r in tagged.select("month").distinct().collect()]
        if not months:
            return
        layers.overwrite_months(tagged, "silver", partition_by=("month", "batch_id"))
        silver = layers.read("silver", months)
        gold = lag_features(hourly_demand(pickups_source(silver, month=F.col("month"))))
        # A month's first week has no lag of 168 rows: it is stored, and fitted once it has.
        ready = [r["month"] for r in model_rows(gold).select("month").distinct().collect()]
        if not ready:
            return
        gold = gold.where(F.col("month").isin(ready))
        run_ts = dt.datetime.now(dt.timezone.utc)
        run_linear_backtest(gold, q, results, run_id=f"refresh-{batch_id}-lr", run_ts=run_ts)
        run_forest_backtest(gold, q, results, run_id=f"refresh-{batch_id}-rf", run_ts=run_ts, **forest_params)

    writer = source.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return _run(writer, continuous)


def streaming_model_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Model metrics appended as trip files land, one run per model and batch."""
    root = store_dir or new_workspace(spark, "stream-refresh")
    layers = LayerStore(spark, f"{root}/layers")
    results = ResultStore(spark, f"{root}/results")
    source = table_stream(spark, data_dir, "trips")
    stream_model_refresh(spark, source, layers, results, f"{root}/_checkpoints/refresh")
    return results.metrics()


__all__ = [
    "merge_keys",
    "stream_hourly_demand",
    "stream_lag_features",
    "stream_latest_metrics",
    "stream_model_refresh",
    "stream_silver",
    "streaming_hourly_demand",
    "streaming_ingest_silver",
    "streaming_lag_features",
    "streaming_latest_metrics",
    "streaming_model_refresh",
    "table_stream",
]
