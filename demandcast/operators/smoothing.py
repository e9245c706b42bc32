"""Exponential smoothing with trend and daily season.

A series' level, trend and 24 seasonal values are updated after every hour by
shares of the last forecast error. The three shares are chosen for each series:
all combinations on a grid run through it side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON = 24
GRID = np.stack(np.meshgrid(*[np.arange(11) / 10] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
OUTPUT = "month string, zone_id bigint, alpha double, beta double, gamma double, train_rmse double, n_test bigint, rmse double, rmse_naive double"


def smoothing_errors(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Forecast errors from the 25th hour on (rows) for each row (alpha, beta, gamma) of ``shares`` (columns).

    The first day gives the start: its mean as level, no trend, and each hour's
    difference from the mean as its season.
    """
    alpha, beta, gamma = shares.T
    level, trend = np.full(len(shares), counts[:SEASON].mean()), np.zeros(len(shares))
    season = np.repeat((counts[:SEASON] - counts[:SEASON].mean())[:, None], len(shares), axis=1)
    errors = np.empty((len(counts) - SEASON, len(shares)))
    with np.errstate(over="ignore", invalid="ignore"):  # some combinations swing ever wider
        for t, actual in enumerate(counts[SEASON:]):
            hour = t % SEASON
            error = errors[t] = actual - (level + trend + season[hour])
            level = level + trend + alpha * error
            trend = trend + beta * error
            season[hour] += gamma * error
    return errors


def smoothing_backtest(dense: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per month and zone: the best shares on the hours up to the cutoff, and the errors before and after it.

    ``dense`` holds gap-free series, ``cutoffs`` each month's ``cutoff``. Series
    without hours on both sides of it, from their 25th hour on, give no row.
    """
    tasks = dense.sparkSession.sparkContext.defaultParallelism
    series = dense.join(cutoffs.select("month", "cutoff"), "month").groupBy("month", "zone_id").agg(
        F.sort_array(F.collect_list(F.struct("ts_hour", "pickups")))["pickups"].alias("counts"),
        F.count(F.when(F.col("ts_hour") <= F.col("cutoff"), 1)).alias("known"),
    ).where((F.col("known") > SEASON) & (F.col("known") < F.size("counts")))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rms = lambda x: float(np.sqrt(np.mean(np.square(x))))
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                counts, n = np.asarray(r.counts, float), r.known - SEASON
                with np.errstate(over="ignore", invalid="ignore"):
                    total = np.square(smoothing_errors(counts[: r.known], GRID)).sum(axis=0)
                best = GRID[np.argmin(np.where(np.isfinite(total), total, np.inf))]
                errors = smoothing_errors(counts, best[None])[:, 0]
                naive = (counts[SEASON:] - counts[:-SEASON])[n:]
                rows.append((r.month, r.zone_id, *best, rms(errors[:n]), len(errors) - n, rms(errors[n:]), rms(naive)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in OUTPUT.split(", ")])

    return series.repartition(tasks, "month", "zone_id").mapInPandas(fit, OUTPUT)
