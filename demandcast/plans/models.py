"""Model backtests: least squares and random forest on the lag features.

Per load month the model input is the gold_lag rows with all three lags
present. The month's cutoff puts a share ``q`` of those rows (all zones) in
training; the model is fitted on them and scores the rest one step ahead.
Zone is not a feature; hour and day of week are plain numbers.

The model input is written to the shared checkpoint folder before fitting:
fits read it several times, and a lost executor then recomputes from those
files instead of from the raw trips.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.months import normalise_month
from demandcast.operators import runs
from demandcast.operators.features import (
    ROLLING,
    lag_features,
    model_rows,
    present_features,
    uses_rolling,
)
from demandcast.operators.forecasters import (
    accumulate_equations,
    coefficient_rows,
    fit_forest,
    fit_linear,
    forest_importances,
    normal_equations,
    predict_linear,
    solve_equations,
)
from demandcast.operators.metrics import rmse
from demandcast.operators.split import temporal_split, time_cutoffs
from demandcast.plans.demand import hourly_demand
from demandcast.session import ensure_checkpoint_dir, new_workspace, shared_dir, stored
from demandcast.sources.results import ResultStore

PREDICTION_OUTPUT = ["zone_id", "ts_hour", "y", "y_hat", "month", "split_q", "model"]
# Model names as the metrics log records them (predictions use the short names).
METRICS_MODEL_NAMES = {"lr": "LinearRegression", "rf": "RandomForestRegressor"}
# Forest fits of different months submitted to Spark at the same time.
MAX_CONCURRENT_FITS = 4


@dataclass
class BacktestResult:
    """What one backtest run produced."""

    predictions: DataFrame
    metrics: DataFrame
    importances: DataFrame | None = None
    run_id: str | None = None


def prepare_model_input(
    gold_lag: DataFrame, q: float, features: Sequence[str] | None = None, months: Sequence[str] | None = None
):
    """Model rows with ``split_q`` and ``is_train``, written by month; and the feature list.

    Raises ValueError when a lag column is missing, or naming the months of
    ``months`` (if None, of ``gold_lag``) without a row with full history.
    """
    spark = gold_lag.sparkSession
    features = list(features) if features is not None else present_features(gold_lag)
    rows = model_rows(gold_lag, features)
    labelled = temporal_split(rows, time_cutoffs(rows, q))
    # Written by month: each month's fit then reads its own folder only. A large month is split over tasks.
    path = new_workspace(spark, "model-input")
    labelled.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    kept = spark.read.schema(labelled.schema).parquet(path).select(*labelled.columns)
    distinct = lambda df: {r["month"] for r in df.select("month").distinct().collect()}
    asked = distinct(gold_lag) if months is None else {normalise_month(m) for m in months}
    missing = sorted(asked - distinct(kept), key=str)
    if missing or not asked:
        raise ValueError(f"not enough history: no row has lag1, lag24 and lag168 present in {missing or 'any month'}")
    return kept, features


def _prediction_rows(scored: DataFrame, model: str) -> DataFrame:
    return scored.select(
        "zone_id",
        "ts_hour",
        F.col("label").alias("y"),
        F.col("y_hat").cast("double").alias("y_hat"),
        "month",
        "split_q",
        F.lit(model).alias("model"),
    )


def _metrics_rows(predictions: DataFrame, model: str, features: Sequence[str]) -> DataFrame:
    return predictions.groupBy("month", "split_q").agg(
        rmse().alias("rmse"), F.count(F.lit(1)).alias("n_test")
    ).select(
        "month",
        "split_q",
        "rmse",
        F.lit(METRICS_MODEL_NAMES.get(model, model)).alias("model"),
        F.lit(uses_rolling(features)).alias("used_rolling"),
        "n_test",
    )


def linear_predictions(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit one least-squares model per month on its train rows and score its test rows."""
    models = fit_linear(labelled.where("is_train"), features)
    test = labelled.where(~F.col("is_train"))
    return _prediction_rows(predict_linear(test, models, features), "lr")


def forest_predictions(labelled: DataFrame, features: Sequence[str], **params) -> tuple[DataFrame, DataFrame]:
    """Fit one MLlib forest per month; (predictions, importances).

    The loop runs over month keys only (one distributed fit each); no data
    passes through the driver.
    """
    spark = labelled.sparkSession
    months = sorted(r["month"] for r in labelled.select("month").distinct().collect())

    def fit(month: str):
        # Spread over all task slots, so that each fit uses the whole cluster.
        rows = labelled.where(F.col("month") == month).repartition(spark.sparkContext.defaultParallelism, "zone_id", "ts_hour")
        model = fit_forest(rows.where("is_train"), features, **params)
        scored = _prediction_rows(model.transform(rows.where(~F.col("is_train"))), "rf")
        return scored, [(month, *imp) for imp in forest_importances(model, features)]

    # Months are independent fits; a few run at once to keep all slots busy.
    with ThreadPoolExecutor(max_workers=max(1, min(len(months), MAX_CONCURRENT_FITS))) as pool:
        fitted = list(pool.map(fit, months))
    parts = [f[0] for f in fitted]
    importances = [imp for f in fitted for imp in f[1]]
    schema = "month string, position int, feature string, importance double"
    imp_df = spark.createDataFrame(importances, schema)
    return reduce(DataFrame.unionByName, parts), imp_df


def store_run(
    store: ResultStore,
    predictions: DataFrame,
    model: str,
    features: Sequence[str],
    run_id: str | None,
    run_ts: dt.datetime | None,
    importances: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, str]:
    """Write predictions, then the metrics row that marks the run complete; read them back.

    The metrics come from the stored predictions, so the test rows are scored once.
    """
    run_id = run_id or str(uuid.uuid4())
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    tag = {"run_id": F.lit(run_id), "run_ts": F.lit(run_ts).cast("timestamp")}
    store.append_predictions(predictions.withColumns(tag))
    if importances is not None:
        store.append_importances(importances.withColumns(tag))
    mine = (F.col("run_id") == run_id) & (F.col("model") == model)
    preds = store.predictions().where(mine).select(*PREDICTION_OUTPUT)
    store.append_metrics(_metrics_rows(preds, model, features).drop("n_test").withColumns(tag))
    mets = store.metrics().where((F.col("run_id") == run_id) & (F.col("model") == METRICS_MODEL_NAMES.get(model, model)))
    return preds, mets, run_id


def run_linear_backtest(
    gold_lag: DataFrame,
    q: float = 0.8,
    store: ResultStore | None = None,
    run_id: str | None = None,
    run_ts: dt.datetime | None = None,
) -> BacktestResult:
    """Linear backtest of every month of ``gold_lag``; stores the run when ``store`` is given."""
    labelled, features = prepare_model_input(gold_lag, q)
    preds = linear_predictions(labelled, features)
    if store is None:
        return BacktestResult(preds.select(*PREDICTION_OUTPUT), _metrics_rows(preds, "lr", features))
    p, m, rid = store_run(store, preds, "lr", features, run_id, run_ts)
    return BacktestResult(p, m, run_id=rid)


def run_forest_backtest(
    gold_lag: DataFrame,
    q: float = 0.8,
    store: ResultStore | None = None,
    run_id: str | None = None,
    run_ts: dt.datetime | None = None,
    **params,
) -> BacktestResult:
    """Forest backtest of every month of ``gold_lag``; stores the run when ``store`` is given."""
    labelled, features = prepare_model_input(gold_lag, q)
    preds, importances = forest_predictions(labelled, features, **params)
    if store is None:
        return BacktestResult(preds, _metrics_rows(preds, "rf", features), importances)
    p, m, rid = store_run(store, preds, "rf", features, run_id, run_ts, importances)
    return BacktestResult(p, m, importances, rid)


# ---------------------------------------------------------------- jobs


def results_dir(spark: SparkSession) -> str:
    """Where backtests store their results, and reports find them, unless told otherwise."""
    return f"{shared_dir(spark)}/results"


def gold_lag_rows(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Features of all months, or ``months``. The hourly counts are stored first: models read them several times, the trips once."""
    return lag_features(stored(hourly_demand(spark, data_dir, months), "panel"))


def backtest_linear(
    spark: SparkSession, data_dir: str, q: float = 0.8, store_dir: str | None = None, months: Sequence[str] | None = None
) -> DataFrame:
    """Linear model per load month (all, or ``months``): stores test predictions and metrics, returns the predictions."""
    store = ResultStore(spark, store_dir or results_dir(spark))
    return run_linear_backtest(gold_lag_rows(spark, data_dir, months), q, store).predictions


def backtest_forest(
    spark: SparkSession, data_dir: str, q: float = 0.8, store_dir: str | None = None, months: Sequence[str] | None = None, **params
) -> DataFrame:
    """Random forest per load month (all, or ``months``): stores predictions, importances and metrics, returns the predictions."""
    store = ResultStore(spark, store_dir or results_dir(spark))
    return run_forest_backtest(gold_lag_rows(spark, data_dir, months), q, store, **params).predictions


def backtest_and_report(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] | None = None,
    q: float = 0.8,
    store_dir: str | None = None,
    **forest_params,
) -> DataFrame:
    """Backtest the linear and forest models on the same rows, store both runs, and compare them from that store.

    Returns both models' predictions beside the actual counts, from each
    month's latest runs in the store: a rerun adds runs to the store and no rows
    to the report. The latest RMSE of each month and model is added to the
    store's leaderboard. Months without enough history raise ValueError.
    """
    store = ResultStore(spark, store_dir or new_workspace(spark, "results"))
    run_ts = dt.datetime.now(dt.timezone.utc)
    labelled, features = prepare_model_input(gold_lag_rows(spark, data_dir, months), q, months=months)
    store_run(store, linear_predictions(labelled, features), "lr", features, None, run_ts)
    predictions, importances = forest_predictions(labelled, features, **forest_params)
    store_run(store, predictions, "rf", features, None, run_ts, importances)
    chosen = labelled.select("month").distinct()
    latest = runs.latest_metrics(store.metrics()).join(chosen, "month", "left_semi").select("month", "model", "rmse")
    store.append_leaderboard(latest.withColumns({"run_id": F.lit(str(uuid.uuid4())), "run_ts": F.lit(run_ts).cast("timestamp")}))
    return runs.align_predictions(store.predictions().join(chosen, "month", "left_semi"))


def feature_importances(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """The forest's normalised importance of each feature per month, in feature order."""
    labelled, features = prepare_model_input(gold_lag_rows(spark, data_dir), q)
    return forest_predictions(labelled, features)[1]


def fit_linear_coefficients(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Least-squares coefficients per month and term (intercept first)."""
    labelled, features = prepare_model_input(gold_lag_rows(spark, data_dir), q)
    models = fit_linear(labelled.where("is_train"), features)
    return coefficient_rows(models, features)


def backtest_linear_without_rolling(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Linear backtest when the rolling means are absent: six features, ``used_rolling`` false."""
    gold = gold_lag_rows(spark, data_dir).drop(*ROLLING)
    result = run_linear_backtest(gold, q)
    return result.metrics.select("month", "split_q", F.lit("lr").alias("model"), "used_rolling", "n_test", "rmse")


def compare_to_baseline(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Naive, linear and forest RMSE on the same test rows per month, with gain over naive."""
    labelled, features = prepare_model_input(gold_lag_rows(spark, data_dir), q)
    test = labelled.where(~F.col("is_train"))
    naive = test.select("month", F.col("label").alias("y"), F.col("lag24").alias("y_hat"), F.lit("naive").alias("model"))
    lr = linear_predictions(labelled, features).select("month", "y", "y_hat", "model")
    rf = forest_predictions(labelled, features)[0].select("month", "y", "y_hat", "model")
    scores = naive.unionByName(lr).unionByName(rf).groupBy("month", "model").agg(
        F.count(F.lit(1)).alias("n_test"), rmse().alias("rmse")
    )
    base = scores.where(F.col("model") == "naive").select("month", F.col("rmse").alias("_naive"))
    return scores.join(base, "month", "left").select(
        "month", "model", "n_test", "rmse", (F.col("_naive") - F.col("rmse")).alias("gain")
    )


def _cross_month_rows(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None):
    """Model rows with history carried across months (each zone one series)."""
    fact = hourly_demand(spark, data_dir, months)
    gold = lag_features(fact, partition_by=("zone_id",), tie_break=("month",))
    features = present_features(gold)
    ensure_checkpoint_dir(spark)
    return model_rows(gold, features).checkpoint(), features


def backtest_cross_month(
    spark: SparkSession,
    data_dir: str,
    train_months: Sequence[str] = ("2016_01", "2016_02"),
    test_month: str = "2016_03",
) -> DataFrame:
    """Train on earlier months, test on a later one, with lag history crossing months."""
    rows, features = _cross_month_rows(spark, data_dir, list(train_months) + [test_month])
    rows = rows.withColumn(
        "fold",
        F.when(F.col("month").isin(list(train_months)), F.lit("train")).when(
            F.col("month") == test_month, F.lit("test")
        ),
    ).where(F.col("fold").isNotNull())
    train = rows.where(F.col("fold") == "train").withColumn("_g", F.lit(test_month))
    test = rows.where(F.col("fold") == "test").withColumn("_g", F.lit(test_month))
    models = fit_linear(train, features, group=("_g",))
    n_train = train.groupBy("_g").agg(F.count(F.lit(1)).alias("n_train"))
    lr = predict_linear(test, models, features, on=("_g",)).select("_g", F.col("label").alias("y"), "y_hat", F.lit("lr").alias("model"))
    naive = test.select("_g", F.col("label").alias("y"), F.col("lag24").alias("y_hat"), F.lit("naive").alias("model"))
    scores = naive.unionByName(lr).groupBy("_g", "model").agg(
        F.count(F.lit(1)).alias("n_test"), rmse().alias("rmse")
    )
    return scores.join(n_train, "_g").select("model", "n_train", "n_test", "rmse")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month after the first: refit on all earlier months, score that month.

    Every refit comes from one pass: per-month normal equations are summed
    once and accumulated over months, so adding a month adds one small row.
    """
    rows, features = _cross_month_rows(spark, data_dir)
    stats = normal_equations(rows, features, ["month"])
    cumulative = accumulate_equations(stats, "month")
    # Months are few and already reduced to one row each; the next month
    # is the one a cumulative fit through this month is tested on.
    next_month = F.lead("month", 1).over(Window.orderBy("month"))
    train_sets = cumulative.withColumn("test_month", next_month).where(F.col("test_month").isNotNull())
    models = solve_equations(train_sets.drop("month"), len(features) + 1).withColumnRenamed("n", "n_train")
    test = rows.withColumnRenamed("month", "test_month")
    lr = predict_linear(test, models, features, on=("test_month",)).select(
        "test_month", F.col("label").alias("y"), "y_hat", F.lit("lr").alias("model")
    )
    naive = test.join(models.select("test_month"), "test_month").select(
        "test_month", F.col("label").alias("y"), F.col("lag24").alias("y_hat"), F.lit("naive").alias("model")
    )
    scores = naive.unionByName(lr).groupBy("test_month", "model").agg(
        F.count(F.lit(1)).alias("n_test"), rmse().alias("rmse")
    )
    return scores.join(models.select("test_month", "n_train"), "test_month").select(
        "test_month", "model", "n_train", "n_test", "rmse"
    )
