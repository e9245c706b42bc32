"""Forecasts of many hours ahead by a one-step model that feeds on its own output.

The least-squares model forecasts one hour from its lags and rolling means.
For the hour after, the forecast takes the place of the count that isn't known
yet, and so on. All series of a batch take each step together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.timestamps import hour_index
from demandcast.operators.features import FEATURES, LAG_OFFSETS, ROLL_LENGTHS

HISTORY = max(LAG_OFFSETS + ROLL_LENGTHS)  # hours that the features look back
WEEK = 168


def calendar_values(hours: np.ndarray) -> dict[str, np.ndarray]:
    """The calendar features of hours counted from 1970-01-01 00:00, which was a Thursday."""
    day = (hours // 24 + 4) % 7 + 1
    return {"hour": hours % 24, "dow": day, "is_weekend": np.isin(day, (1, 7)).astype(int)}


def continued(history: np.ndarray, first_hour: np.ndarray, coefficients: Sequence[float], steps: int = WEEK) -> np.ndarray:
    """The next ``steps`` values of each row of ``history``, unclipped.

    ``history`` holds at least ``HISTORY`` hourly counts a row, ``first_hour``
    the hour index of the first forecast, ``coefficients`` the intercept and
    the weights of ``FEATURES``.
    """
    known = np.asarray(history, float)[:, -HISTORY:]
    values = np.concatenate([known, np.zeros((len(known), steps))], axis=1)
    sums = np.concatenate([np.zeros((len(known), 1)), np.cumsum(values, axis=1)], axis=1)
    for at in range(HISTORY, HISTORY + steps):
        x = calendar_values(np.asarray(first_hour) + at - HISTORY)
        x |= {f"lag{k}": values[:, at - k] for k in LAG_OFFSETS}
        x |= {f"roll{k}_mean": (sums[:, at] - sums[:, at - k]) / k for k in ROLL_LENGTHS}
        values[:, at] = coefficients[0] + sum(c * x[f] for c, f in zip(coefficients[1:], FEATURES, strict=True))
        sums[:, at + 1] = sums[:, at] + values[:, at]
    return values[:, HISTORY:]


def week_ahead(history: Column, first_hour: Column, coefficients: Sequence[float]) -> Column:
    """``array<double>``: forecasts of the week that begins with hour index ``first_hour``, after the counts in ``history``."""
    coefficients = [float(c) for c in coefficients]

    @F.pandas_udf("array<double>")
    def forecast(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for counts, hours in batches:
            yield pd.Series(list(continued(np.stack(counts), hours.to_numpy(), coefficients)) if len(counts) else [])

    return forecast(history, first_hour)


def _series_errors(counts: np.ndarray, start: int, cutoff: int, coefficients: Sequence[float]) -> tuple[int, np.ndarray, np.ndarray]:
    """Test hours of one series, and the squared errors at 1 to 168 hours ahead of the model and the daily repeat."""
    ahead = np.arange(1, WEEK + 1)
    tests = np.arange(max(HISTORY + WEEK - 1, cutoff + 1 - start), len(counts))
    if not len(tests):
        return 0, np.zeros(WEEK), np.zeros(WEEK)
    origins = np.arange(tests[0] - WEEK, tests[-1])  # last known hours
    known = np.lib.stride_tricks.sliding_window_view(counts, HISTORY)[origins - HISTORY + 1]
    forecasts = continued(known, start + origins + 1, coefficients)
    model = forecasts[tests[:, None] - ahead - origins[0], ahead - 1]
    same_hour = counts[tests[:, None] - 24 * -(-ahead // 24)]
    actual = counts[tests][:, None]
    return len(tests), ((actual - model) ** 2).sum(axis=0), ((actual - same_hour) ** 2).sum(axis=0)


def horizon_errors(dense: DataFrame, models: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``month, model, horizon, n_test, rmse`` of forecasts 1 to 168 hours ahead.

    ``dense`` holds gap-free series per month and zone, ``models`` the month's
    ``coefficients`` and ``cutoffs`` its ``cutoff``. Hours after the cutoff with
    335 earlier ones in their series are test hours, so that every horizon has
    the same ones. 'lr' is the model, 'naive' the latest known count of the same
    hour of day. A series is a month of one zone, so it fits a task however many
    trips the zone has; only counts and error sums leave the tasks.
    """
    tasks = dense.sparkSession.sparkContext.defaultParallelism
    ordered = F.sort_array(F.collect_list(F.struct("ts_hour", "pickups")))
    series = dense.groupBy("month", "zone_id").agg(ordered.alias("s")).where(F.size("s") >= HISTORY + WEEK).select(
        "month", F.col("s.pickups").alias("counts"), hour_index(F.col("s")[0]["ts_hour"]).alias("start"), "zone_id"
    )
    series = series.join(models.select("month", "coefficients"), "month").join(cutoffs.select("month", hour_index(F.col("cutoff")).alias("cutoff")), "month")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, list] = {}
        for batch in batches:
            for r in batch.itertuples():
                found = _series_errors(np.asarray(r.counts, float), r.start, r.cutoff, r.coefficients)
                totals[r.month] = [a + b for a, b in zip(totals.get(r.month, (0, 0, 0)), found, strict=True)]
        for month, (n, *sums) in totals.items():
            for model, errors in zip(("lr", "naive"), sums, strict=True):
                yield pd.DataFrame({"month": month, "model": model, "horizon": np.arange(1, WEEK + 1), "n": n, "sse": errors})

    # The work lies in the forecasts, not in the few bytes of counts: deal the series to all slots.
    found = series.repartition(tasks, "month", "zone_id").drop("zone_id").mapInPandas(score, "month string, model string, horizon int, n bigint, sse double")
    summed = found.groupBy("month", "model", "horizon").agg(F.sum("n").alias("n_test"), F.sum("sse").alias("sse"))
    return summed.where("n_test > 0").select("month", "model", "horizon", "n_test", F.sqrt(F.col("sse") / F.col("n_test")).alias("rmse"))
