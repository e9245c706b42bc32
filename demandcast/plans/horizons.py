"""Jobs that forecast further than the next hour."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.timestamps import hour_index
from demandcast.operators.demand import demand_across_files, fill_hours, loaded_span
from demandcast.operators.features import FEATURES, lag_features, model_rows
from demandcast.operators.forecasters import fit_linear
from demandcast.operators.recursion import HISTORY, horizon_errors, week_ahead
from demandcast.operators.split import temporal_split, time_cutoffs
from demandcast.plans import demand
from demandcast.plans.models import results_dir
from demandcast.session import stored
from demandcast.sources.results import ResultStore


def forecast_horizon_backtest(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Error of the linear model and the daily repeat at 1 to 168 hours ahead, per load month.

    Beyond the first hour the model uses its own forecasts for lags and means.
    """
    features = stored(demand.clock_lag_features(spark, data_dir), "clock-features")
    rows = model_rows(features, FEATURES)
    cutoffs = stored(time_cutoffs(rows, q), "cutoffs")
    models = fit_linear(temporal_split(rows, cutoffs).where("is_train"), FEATURES)
    return horizon_errors(features, models, cutoffs)


def next_week(counts: DataFrame, end: dt.datetime) -> DataFrame:
    """``zone_id, ts_hour, y_hat`` for the 168 hours after ``end``, from hourly counts per zone.

    Each zone's series runs from its first row to ``end``, with 0 for hours
    without one. One linear model is fitted on all zones' hours that have a week
    of history; zones with a shorter series get no forecast.
    """
    last = F.lit(end).cast("timestamp_ntz")
    series = stored(lag_features(fill_hours(counts, ("zone_id",), until=last), partition_by=("zone_id",)), "series")
    train = series.where("lag168 is not null").withColumn("model", F.lit("lr"))
    model = fit_linear(train, FEATURES, group=("model",), label="pickups").first()
    if model is None:
        return counts.limit(0).select("zone_id", "ts_hour", F.col("pickups").cast("double").alias("y_hat"))
    week = series.where(F.col("ts_hour") > last - F.expr(f"INTERVAL {HISTORY} HOURS")).groupBy("zone_id").agg(
        F.sort_array(F.collect_list(F.struct("ts_hour", "pickups")))["pickups"].alias("counts")
    )
    ahead = week_ahead(F.col("counts"), hour_index(last) + 1, model.coefficients)
    hours = week.where(F.size("counts") == HISTORY).select("zone_id", F.posexplode(ahead).alias("after", "y_hat"))
    return hours.select("zone_id", F.timestamp_add("HOUR", F.col("after") + 1, last).alias("ts_hour"), "y_hat")


def forecast_next_week(spark: SparkSession, data_dir: str, store_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Hourly forecasts of every zone for the week after the last loaded month, stored as a run of their own."""
    fact = stored(demand.hourly_demand(spark, data_dir), "panel")
    _, end = loaded_span(fact) or (None, dt.datetime(1970, 1, 1))
    run_id, store = run_id or str(uuid.uuid4()), ResultStore(spark, store_dir or results_dir(spark))
    tag = {"run_id": F.lit(run_id), "run_ts": F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp"), "model": F.lit("lr")}
    store.append_forecasts(next_week(demand_across_files(fact), end).withColumns(tag))
    return store.forecasts().where(F.col("run_id") == run_id).select("zone_id", "ts_hour", "y_hat")
