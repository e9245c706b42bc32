"""Jobs that tell how far forecasts can be trusted, and what the demand itself does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import patterns, reconcile, significance
from demandcast.operators.calibration import with_ranges
from demandcast.operators.demand import fill_hours, inside_month, loaded_span, zone_arrays
from demandcast.operators.features import FEATURES, lag_features, model_rows
from demandcast.operators.forecasters import fit_linear, naive_forecast, predict_linear
from demandcast.operators.smoothing import smoothing_backtest
from demandcast.operators.split import time_cutoffs
from demandcast.plans import demand, report
from demandcast.session import stored

KEY = ["month", "zone_id", "ts_hour"]


def forecast_intervals(spark: SparkSession, data_dir: str, splits: tuple[float, float] = (0.6, 0.8), cover: int = 90) -> DataFrame:
    """Held-out forecasts of the linear model with ranges that should hold ``cover`` of 100 actual counts.

    Each month's hours are split in three: the model is fitted on the first
    part, its errors on the second set the widths, and the third is forecast.
    """
    rows = stored(model_rows(demand.gold_lag_all_months(spark, data_dir), FEATURES), "model-rows")
    cuts = time_cutoffs(rows, splits).groupBy("month").agg(F.min("cutoff").alias("fit_end"), F.max("cutoff").alias("check_end"))
    rows = rows.join(cuts, "month")
    models = fit_linear(rows.where("ts_hour <= fit_end"), FEATURES)
    scored = stored(predict_linear(rows.where("ts_hour > fit_end"), models, FEATURES), "scored")
    errors = scored.where("ts_hour <= check_end").select("month", "zone_id", F.abs(F.col("label") - F.col("y_hat")).alias("error"))
    return with_ranges(scored.where("ts_hour > check_end").select(*KEY, F.col("label").alias("y"), "y_hat"), errors, cover)


def reconcile_forecasts(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Held-out forecasts of zones and city, adjusted so that the zones add up to the city in every hour.

    Every zone with a trip in a month has a row for each of its hours.
    """
    start = F.to_timestamp_ntz(F.concat("month", F.lit("_01")), F.lit("yyyy_MM_dd"))
    zones = inside_month(demand.hourly_demand(spark, data_dir)).withColumns({"_since": start, "_until": start + F.expr("INTERVAL 1 MONTH") - F.expr("INTERVAL 1 HOUR")})
    zones = stored(fill_hours(zones, ("month", "zone_id"), until=F.col("_until"), since=F.col("_since")), "whole-months")
    city = zones.groupBy("month", "ts_hour").agg(F.sum("pickups").alias("pickups"))
    series = ("month", "level", "zone_id")
    both = zones.withColumn("level", F.lit(reconcile.PART)).unionByName(city.withColumns({"level": F.lit(reconcile.TOTAL), "zone_id": F.lit(None).cast("bigint")}))
    rows = stored(lag_features(both, partition_by=series).where("lag168 is not null").withColumn("y", F.col("pickups").cast("double")), "features")
    cut = time_cutoffs(rows.where(F.col("level") == reconcile.PART), q).select("month", "cutoff")
    rows = rows.join(cut, "month")
    models = fit_linear(rows.where("ts_hour <= cutoff"), FEATURES, group=("month", "level"), label="y")
    scored = stored(predict_linear(rows, models, FEATURES, on=("month", "level")).select(*series, "ts_hour", "cutoff", "y", "y_hat"), "scored")
    spread = scored.where("ts_hour <= cutoff").groupBy(*series).agg(F.avg(F.pow(F.col("y") - F.col("y_hat"), 2)).alias("variance"))
    spread = spread.toDF("_m", "_l", "_z", "variance")
    same = (F.col("month") == F.col("_m")) & (F.col("level") == F.col("_l")) & F.col("zone_id").eqNullSafe(F.col("_z"))
    return reconcile.reconciled(scored.where("ts_hour > cutoff").join(spread, same)).select(*series, "ts_hour", "y", "y_hat", "y_reconciled")


def backtest_smoothing(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Exponential smoothing with trend and daily season per month and zone, beside the daily repeat."""
    dense = stored(demand.fill_gaps(spark, data_dir), "dense-series")
    return smoothing_backtest(dense, time_cutoffs(naive_forecast(dense), q))


def model_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and zone, whether the chosen forest and linear runs differ in accuracy by more than chance."""
    return significance.error_difference(report.align_predictions(spark, data_dir))


def demand_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of a week or more in which a zone's daily demand kept one level."""
    fact = stored(demand.hourly_demand(spark, data_dir), "panel")
    span = loaded_span(fact)
    return patterns.level_changes(zone_arrays(fact), span[0].date() if span else None)


def demand_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle lengths that stand out in each zone's hourly demand over all loaded months."""
    return patterns.cycles(zone_arrays(stored(demand.hourly_demand(spark, data_dir), "panel")))
