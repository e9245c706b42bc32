"""What a zone's whole series shows: lasting changes of its level, and its cycles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SHORTEST = 7  # days in a segment
CHANCE = 0.05  # probability that pure noise shows any cycle


def without_weekdays(days: np.ndarray) -> np.ndarray:
    """Daily counts minus the series' mean on the same day of the week."""
    weekday = np.arange(len(days)) % 7
    means = np.bincount(weekday, days) / np.maximum(np.bincount(weekday), 1)
    return np.round(days - means[weekday], 9)  # equal days stay equal


def segments(x: np.ndarray, penalty: float, shortest: int = SHORTEST) -> list[int]:
    """First positions of the segments with the least squared deviation from their means plus ``penalty`` each.

    Goes through all ends of a last segment and remembers the best start for
    each. A start that is beaten by a later one, even without a penalty, stays
    beaten, and is dropped as soon as the later one may be used. Of equally good
    splits the one with the fewest segments is taken.
    """
    n = len(x)
    x = x - x.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (x, x * x))
    same = 1e-9 * (squares[-1] + 1e-300)  # rounding of the sums
    best, parts, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0
    until = np.full(n + 1, n + shortest)  # last end for which a start is still looked at
    starts = np.zeros(0, int)
    for end in range(min(shortest, n), n + 1):
        new = max(end - shortest, 0)
        starts = np.append(starts[until[starts] >= end], new if np.isfinite(best[new]) else []).astype(int)
        within = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        cost = best[starts] + within + penalty
        good = starts[cost <= cost.min() + same]
        start[end] = good[np.argmin(parts[good])]
        best[end], parts[end] = cost.min(), parts[start[end]] + 1
        until[starts[cost - penalty > best[end] + same]] = np.minimum(until[starts[cost - penalty > best[end] + same]], end + shortest - 1)
    found = [n]
    while found[-1] > 0:
        found.append(int(start[found[-1]]))
    return found[:0:-1]


def level_changes(series: DataFrame, first_day: dt.date) -> DataFrame:
    """``zone_id, first_day, last_day, mean_pickups`` of each stretch of a week or more with one level.

    ``series`` holds hourly ``counts`` from the start of ``first_day``. A further
    segment must save more than twice the noise between successive days, times
    the logarithm of the number of days.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for zone, counts in zip(batch["zone_id"], batch["counts"], strict=True):
                days = np.asarray(counts, float).reshape(-1, 24).sum(axis=1)
                x = without_weekdays(days)
                noise = np.mean(np.diff(x) ** 2) / 2
                cuts = segments(x, 2 * noise * np.log(len(x)))
                for lo, hi in zip(cuts, [*cuts[1:], len(days)], strict=True):
                    rows.append((zone, first_day + dt.timedelta(days=lo), first_day + dt.timedelta(days=hi - 1), days[lo:hi].mean()))
            yield pd.DataFrame(rows, columns=["zone_id", "first_day", "last_day", "mean_pickups"])

    return series.select("zone_id", "counts").mapInPandas(find, "zone_id bigint, first_day date, last_day date, mean_pickups double")


def cycle_shares(counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Share of each number of cycles (1, 2, ...) in the series' variation, and the share that noise rarely exceeds."""
    m = (len(counts) - 1) // 2
    power = np.abs(np.fft.rfft(counts - counts.mean())[1 : m + 1]) ** 2
    limit = 1 - (CHANCE / m) ** (1 / (m - 1)) if m > 1 else 1.0
    return power / power.sum() if np.ptp(counts) else power * 0, limit


def cycles(series: DataFrame) -> DataFrame:
    """``zone_id, cycles, period_hours, share`` of the cycles that stand out from noise in hourly ``counts``."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for zone, counts in zip(batch["zone_id"], batch["counts"], strict=True):
                share, limit = cycle_shares(np.asarray(counts, float))
                k = np.flatnonzero(share > limit) + 1
                yield pd.DataFrame({"zone_id": zone, "cycles": k, "period_hours": len(counts) / k, "share": share[k - 1]})

    return series.select("zone_id", "counts").mapInPandas(find, "zone_id bigint, cycles int, period_hours double, share double")
