"""Jobs over the hourly demand panel of all raw trips.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``trips.parquet`` and friends) and returns a lazy DataFrame. The panel is
keyed by the trip file's load month, so a stray pickup stays in the month of
the file it came in, and every series (zone within month) is ordered by hour
with a NULL hour first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.months import dash_month, normalise_month
from demandcast.operators.demand import fill_gaps as dense_series
from demandcast.operators.demand import hourly_demand as count_hourly
from demandcast.operators.features import (
    assemble_features as pack_features,
)
from demandcast.operators.features import (
    clock_lag_features as clock_features,
)
from demandcast.operators.features import (
    lag_features,
    row_lags,
    row_rolling_means,
    with_calendar,
)
from demandcast.operators.forecasters import naive_forecast as seasonal_naive
from demandcast.operators.metrics import count_where, rmse
from demandcast.operators.split import approx_time_cutoffs, time_cutoffs
from demandcast.operators.split import temporal_split as split_rows
from demandcast.sources.columns import pickups_source
from demandcast.sources.tables import read_table

KEY = ["month", "zone_id", "ts_hour"]
SPLITS = (0.5, 0.6, 0.7, 0.8, 0.9)
SEASONS = (1, 24, 168)


def hourly_demand(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Trips per load month (all, or ``months``), pickup zone and wall-clock hour, repeats counted."""
    trips = read_table(spark, data_dir, "trips")
    if months is not None:
        # Filtered by the stored column, so that the scan skips other months.
        trips = trips.where(F.col("load_month").isin([form(m) for m in months for form in (normalise_month, dash_month)]))
    return count_hourly(pickups_source(trips))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly panel with hour of day, day of week (1 Sunday) and weekend flag."""
    return with_calendar(hourly_demand(spark, data_dir))


def row_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's count 1, 24 and 168 rows earlier within the month."""
    return row_lags(hourly_demand(spark, data_dir)).select(*KEY, "pickups", "lag1", "lag24", "lag168")


def rolling_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's mean count over the preceding 24 and 168 rows within the month."""
    return row_rolling_means(hourly_demand(spark, data_dir)).select(
        *KEY, "pickups", "roll24_mean", "roll168_mean"
    )


def gold_lag_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, lag and rolling features for every load month of trips."""
    return lag_features(hourly_demand(spark, data_dir))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly series: zero-count hours between each zone's first and last hour."""
    return dense_series(hourly_demand(spark, data_dir))


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags and rolling means in real hours on the gap-filled series."""
    return clock_features(fill_gaps(spark, data_dir))


def naive_forecast(spark: SparkSession, data_dir: str, season: int = 24) -> DataFrame:
    """The count ``season`` rows earlier as forecast, on rows that have one."""
    return seasonal_naive(hourly_demand(spark, data_dir), season).select(*KEY, "y", "y_hat")


def time_cutoff(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Per month, the hour that puts a share ``q`` of forecastable rows in training."""
    return time_cutoffs(naive_forecast(spark, data_dir), q).select(
        "month", "split_q", "n", "cutoff", "n_train"
    )


def approx_time_cutoff(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Per month, a sketch-based cutoff with bounded rank error and the exact count."""
    return approx_time_cutoffs(naive_forecast(spark, data_dir), q)


def temporal_split(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Every forecastable row labelled train or test by its month's cutoff."""
    rows = naive_forecast(spark, data_dir)
    return split_rows(rows, time_cutoffs(rows, q)).select(*KEY, "y", "y_hat", "is_train")


def _score_split(rows: DataFrame, q: float | Sequence[float], group: Sequence[str] = ("month",)) -> DataFrame:
    """Per group and split: cutoff, train and test counts and test RMSE."""
    cut = time_cutoffs(rows, q, group)
    labelled = split_rows(rows, cut, group)
    test = ~F.col("is_train")
    return labelled.groupBy(*group, "split_q").agg(
        F.first("cutoff").alias("cutoff"),
        count_where(F.col("is_train")).alias("n_train"),
        count_where(test).alias("n_test"),
        rmse(where=test).alias("rmse"),
    )


def backtest_naive(spark: SparkSession, data_dir: str, q: float = 0.8, season: int = 24) -> DataFrame:
    """Seasonal-naive RMSE on each month's time-ordered holdout."""
    rows = naive_forecast(spark, data_dir, season)
    return _score_split(rows, q).select("month", "split_q", "cutoff", "n_train", "n_test", "rmse")


def split_sweep_naive(spark: SparkSession, data_dir: str, splits: Sequence[float] = SPLITS) -> DataFrame:
    """Naive RMSE per month at several split quantiles, all from one pass."""
    rows = naive_forecast(spark, data_dir)
    return _score_split(rows, list(splits)).select("month", "split_q", "n_test", "rmse")


def season_sweep_naive(spark: SparkSession, data_dir: str, seasons: Sequence[int] = SEASONS, q: float = 0.8) -> DataFrame:
    """Naive RMSE per month for forecasts repeating the count 1, 24 or 168 rows back."""
    fact = hourly_demand(spark, data_dir)
    lagged = row_lags(fact, seasons)
    # One row per (row, season) that has a forecast; the season is part of the group.
    per_season = lagged.select(
        *KEY,
        F.col("pickups").cast("double").alias("y"),
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("season"), F.col(f"lag{s}").cast("double").alias("y_hat")) for s in seasons])
        ).alias("f"),
    ).select(*KEY, "y", "f.season", "f.y_hat").where(F.col("y_hat").isNotNull())
    scored = _score_split(per_season, q, ("month", "season"))
    return scored.select("month", "season", "n_test", "rmse")


def rmse_by_zone_naive(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Naive RMSE per month and zone on the month's test rows."""
    rows = naive_forecast(spark, data_dir)
    test = split_rows(rows, time_cutoffs(rows, q)).where(~F.col("is_train"))
    return test.groupBy("month", "zone_id").agg(
        F.count(F.lit(1)).alias("n_test"), rmse().alias("rmse")
    )


def dense_backtest_naive(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Same-hour-yesterday RMSE per month on gap-filled series."""
    rows = seasonal_naive(fill_gaps(spark, data_dir), 24)
    return _score_split(rows, q).select("month", "n_test", "rmse")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input of every month: rows with full lag history and their eight features."""
    return pack_features(gold_lag_all_months(spark, data_dir))
