"""Reports over the stored backtest results (metrics and predictions logs).

These jobs read the ``forecast_metrics`` and ``forecast_predictions`` tables
(or, given a ``ResultStore`` in place of the folder, what backtests stored there)
and give the data behind the model comparison report: the latest metrics,
the leaderboard, each model's chosen run aligned hour by hour, and the axis
bounds of the plots. Nothing is collected; each job returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.months import normalise_month
from demandcast.operators import runs
from demandcast.operators.metrics import round_metric
from demandcast.sources.columns import require_columns
from demandcast.sources.results import ResultStore
from demandcast.sources.tables import read_table

DEFAULT_MONTH = "2016_01"
DEFAULT_ZONE = 237


def _metrics(spark: SparkSession, source: str | ResultStore) -> DataFrame:
    if isinstance(source, ResultStore):
        return source.metrics()
    return read_table(spark, source, "forecast_metrics")


def _predictions(spark: SparkSession, source: str | ResultStore) -> DataFrame:
    if isinstance(source, ResultStore):
        return source.predictions()
    return read_table(spark, source, "forecast_predictions")


def latest_metrics(spark: SparkSession, data_dir: str | ResultStore) -> DataFrame:
    """Per month and model, the stored metrics row with the highest split quantile."""
    return runs.latest_metrics(_metrics(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str | ResultStore, month: str = DEFAULT_MONTH) -> DataFrame:
    """Each model's latest RMSE for a month, rounded to 2 places (halves to even)."""
    m = normalise_month(month)
    latest = runs.latest_metrics(_metrics(spark, data_dir).where(F.col("month") == m))
    return latest.select("model", round_metric(F.col("rmse")).alias("rmse"))


def latest_run_predictions(spark: SparkSession, data_dir: str | ResultStore) -> DataFrame:
    """Only each month and model's chosen run, repeated rows once."""
    return runs.latest_run_predictions(_predictions(spark, data_dir))


def align_predictions(spark: SparkSession, data_dir: str | ResultStore) -> DataFrame:
    """Chosen forest and linear runs side by side per month, zone and hour."""
    return runs.align_predictions(_predictions(spark, data_dir))


def value_bounds(spark: SparkSession, data_dir: str | ResultStore) -> DataFrame:
    """Common axis range of each zone's comparison series."""
    return runs.value_bounds(align_predictions(spark, data_dir))


def zone_error_report(spark: SparkSession, data_dir: str | ResultStore) -> DataFrame:
    """Per month and zone, the chosen forest and linear runs' RMSE on their shared hours."""
    return runs.zone_errors(align_predictions(spark, data_dir))


def load_predictions(
    spark: SparkSession, data_dir: str | ResultStore, month: str = DEFAULT_MONTH, zone: int = DEFAULT_ZONE, model: str = "rf"
) -> DataFrame:
    """One model's stored predictions for a month and zone, every run, ordered by hour."""
    preds = require_columns(_predictions(spark, data_dir), ["ts_hour", "y", "y_hat"], "predictions store")
    m = normalise_month(month)
    rows = preds.where((F.col("month") == m) & (F.col("zone_id") == zone) & (F.col("model") == model))
    return rows.select("ts_hour", F.col("y").alias("y_true"), F.col("y_hat").alias("y_pred")).orderBy("ts_hour")


def _require_both_models(preds: DataFrame, month: str, zone: int) -> None:
    """Raise ValueError unless both models have rows for the month and zone."""
    found = {
        r["model"]
        for r in preds.where((F.col("month") == month) & (F.col("zone_id") == zone))
        .where(F.col("model").isin("rf", "lr"))
        .select("model")
        .distinct()
        .collect()
    }
    missing = sorted({"rf", "lr"} - found)
    if missing:
        raise ValueError(f"no stored predictions of {missing} for month {month}, zone {zone}")


def comparison_series(
    spark: SparkSession, data_dir: str | ResultStore, month: str = DEFAULT_MONTH, zone: int = DEFAULT_ZONE
) -> DataFrame:
    """One zone's actual and both models' predictions per hour for a month."""
    m = normalise_month(month)
    preds = _predictions(spark, data_dir)
    _require_both_models(preds, m, zone)
    # The runs are chosen for the whole month; a chosen run may lack the zone.
    aligned = runs.align_predictions(preds.where(F.col("month") == m)).where(F.col("zone_id") == zone)
    return aligned.select("ts_hour", "y_true", "y_pred_rf", "y_pred_lr").orderBy("ts_hour")


def rmse_by_run(spark: SparkSession, data_dir: str | ResultStore) -> DataFrame:
    """Each stored run's error recomputed from its predictions, per zone and overall."""
    return runs.rmse_by_run(_predictions(spark, data_dir))


def incomplete_runs(spark: SparkSession, data_dir: str | ResultStore) -> DataFrame:
    """Runs that wrote metrics but no predictions."""
    return runs.incomplete_runs(_metrics(spark, data_dir), _predictions(spark, data_dir))


def plot_report_data(
    spark: SparkSession, data_dir: str | ResultStore, month: str = "2016_02", zone: int = DEFAULT_ZONE
) -> DataFrame:
    """Everything the comparison report shows for a month and zone, as one tagged table.

    ``panel`` says which part a row feeds: ``series`` (actual and both
    predictions per hour, also the scatter of actual against predicted),
    ``bounds`` (common axis range) and ``leaderboard`` (latest RMSE per
    model, rounded).
    """
    m = normalise_month(month)
    series = comparison_series(spark, data_dir, m, zone)
    series_rows = series.select(
        F.lit("series").alias("panel"),
        "ts_hour",
        F.lit(None).cast("string").alias("model"),
        "y_true",
        "y_pred_rf",
        "y_pred_lr",
        F.lit(None).cast("double").alias("value"),
    )
    bounds = runs.value_bounds(series.withColumn("_g", F.lit(1)), ("_g",))
    bounds_rows = bounds.select(
        F.lit("bounds").alias("panel"),
        F.lit(None).cast("timestamp_ntz").alias("ts_hour"),
        F.explode(F.array(F.struct(F.lit("lo").alias("k"), F.col("lo").alias("v")), F.struct(F.lit("hi").alias("k"), F.col("hi").alias("v")))).alias("b"),
    ).select(
        "panel", "ts_hour", F.col("b.k").alias("model"),
        F.lit(None).cast("double").alias("y_true"),
        F.lit(None).cast("double").alias("y_pred_rf"),
        F.lit(None).cast("double").alias("y_pred_lr"),
        F.col("b.v").alias("value"),
    )
    board = leaderboard(spark, data_dir, m).select(
        F.lit("leaderboard").alias("panel"),
        F.lit(None).cast("timestamp_ntz").alias("ts_hour"),
        "model",
        F.lit(None).cast("double").alias("y_true"),
        F.lit(None).cast("double").alias("y_pred_rf"),
        F.lit(None).cast("double").alias("y_pred_lr"),
        F.col("rmse").alias("value"),
    )
    return series_rows.unionByName(bounds_rows).unionByName(board)
