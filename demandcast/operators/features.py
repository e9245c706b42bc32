"""Calendar, lag and rolling-mean features of the hourly demand panel.

Row-based features (the default) count rows of each zone's series: on a
sparse series ``lag24`` is the 24th earlier row with trips, not the same hour
a day before. Clock-based features count real hours. All lags and rolling
means of one table share a single window specification, so Spark sorts each
partition once and evaluates every feature in one ``Window`` node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import calendar_columns
from demandcast.functions.timestamps import hour_index

LAG_OFFSETS = (1, 24, 168)
ROLL_LENGTHS = (24, 168)
# The model features, in the fixed order the models and reports use.
FEATURES = ["hour", "dow", "is_weekend", "lag1", "lag24", "lag168", "roll24_mean", "roll168_mean"]
REQUIRED_LAGS = ["lag1", "lag24", "lag168"]
ROLLING = ["roll24_mean", "roll168_mean"]


def series_window(partition_by: Sequence[str] = ("month", "zone_id"), tie_break: Sequence[str] = ()):
    """Each series ordered by hour, a NULL hour first."""
    order = [F.col("ts_hour").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie_break]
    return Window.partitionBy(*partition_by).orderBy(*order)


def with_calendar(df: DataFrame, ts: str = "ts_hour") -> DataFrame:
    """Add ``hour``, ``dow`` (1 Sunday) and ``is_weekend`` (0 for a NULL hour)."""
    return df.withColumns(calendar_columns(F.col(ts)))


def row_lags(
    df: DataFrame,
    offsets: Sequence[int] = LAG_OFFSETS,
    value: str = "pickups",
    partition_by: Sequence[str] = ("month", "zone_id"),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """``lag<k>``: the value ``k`` rows earlier in the series, NULL if none."""
    w = series_window(partition_by, tie_break)
    return df.withColumns({f"lag{k}": F.lag(value, k).over(w) for k in offsets})


def row_rolling_means(
    df: DataFrame,
    lengths: Sequence[int] = ROLL_LENGTHS,
    value: str = "pickups",
    partition_by: Sequence[str] = ("month", "zone_id"),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """``roll<k>_mean``: mean of up to ``k`` preceding rows, current row excluded."""
    w = series_window(partition_by, tie_break)
    return df.withColumns(
        {f"roll{k}_mean": F.avg(value).over(w.rowsBetween(-k, -1)) for k in lengths}
    )


def lag_features(
    fact: DataFrame,
    partition_by: Sequence[str] = ("month", "zone_id"),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """The gold_lag layer: calendar columns, row lags and rolling means."""
    w = series_window(partition_by, tie_break)
    cols = {f"lag{k}": F.lag("pickups", k).over(w) for k in LAG_OFFSETS}
    cols.update({f"roll{k}_mean": F.avg("pickups").over(w.rowsBetween(-k, -1)) for k in ROLL_LENGTHS})
    return with_calendar(fact).withColumns(cols)


def clock_lag_features(dense: DataFrame) -> DataFrame:
    """Lags and rolling means in real hours, per (month, zone).

    A range frame over the hour index makes ``lag24`` the value exactly 24
    hours earlier and ``roll24_mean`` the mean over the hours of the previous
    24 present in the series, whatever gaps the input has. On a dense series
    the values equal the row-based ones.
    """
    idx = dense.withColumn("_h", hour_index(F.col("ts_hour")))
    w = Window.partitionBy("month", "zone_id").orderBy("_h")
    cols = {f"lag{k}": F.max("pickups").over(w.rangeBetween(-k, -k)) for k in LAG_OFFSETS}
    cols.update({f"roll{k}_mean": F.avg("pickups").over(w.rangeBetween(-k, -1)) for k in ROLL_LENGTHS})
    return with_calendar(idx).withColumns(cols).drop("_h")


def present_features(df: DataFrame, candidates: Sequence[str] = FEATURES) -> list[str]:
    """The candidate features present in ``df``; the three lags are required."""
    missing = [c for c in REQUIRED_LAGS if c not in df.columns]
    if missing:
        raise ValueError(f"model input lacks required lag columns {missing}; build the lag layer first")
    return [c for c in candidates if c in df.columns]


def uses_rolling(features: Sequence[str]) -> bool:
    """True only when both rolling means are among the features."""
    return all(c in features for c in ROLLING)


def model_rows(gold_lag: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Rows with full lag history: ``month, zone_id, ts_hour, label`` and the features as doubles."""
    features = list(features) if features is not None else present_features(gold_lag)
    return gold_lag.dropna(subset=REQUIRED_LAGS).select(
        "month",
        "zone_id",
        "ts_hour",
        F.col("pickups").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in features],
    )


def assemble_features(gold_lag: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Model input with the features packed, in order, into ``features array<double>``."""
    features = list(features) if features is not None else present_features(gold_lag)
    rows = model_rows(gold_lag, features)
    return rows.select(
        "month", "zone_id", "ts_hour", "label", F.array(*[F.col(c) for c in features]).alias("features")
    )
