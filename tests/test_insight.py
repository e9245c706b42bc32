"""Ranges, reconciliation, smoothing, significance, change points and cycles against plain versions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.operators import patterns, reconcile, significance, smoothing
from demandcast.operators.calibration import with_ranges
from demandcast.plans import insight
from tests.test_horizons import START, features, fitted, made_up, write_trips

HOUR = dt.timedelta(hours=1)


def plain_width(errors):
    k = -(-9 * (len(errors) + 1) // 10)
    return sorted(errors)[k - 1] if k <= len(errors) else None


def test_widths_come_from_the_zone_else_from_the_month(spark):
    rng = np.random.default_rng(1)
    errors = {("a", 1): rng.random(30) * 4, ("a", None): rng.random(9), ("a", 2): rng.random(8) * 9, ("b", 1): rng.random(5), ("c", 3): np.repeat([1.0, 2.0], [3, 9])}
    rows = [(m, z, float(e)) for (m, z), es in errors.items() for e in es]
    zones = [*errors, ("a", 7), ("d", 1)]
    forecasts = spark.createDataFrame([(m, z, 3.0, 1.0) for m, z in zones], "month string, zone_id bigint, y double, y_hat double")
    found = {(r.month, r.zone_id): r for r in with_ranges(forecasts, spark.createDataFrame(rows, "month string, zone_id bigint, error double")).collect()}
    assert len(found) == len(zones)
    for key in zones:
        w, r = plain_width(errors.get(key, [])), found[key]
        if w is None:
            w = plain_width([e for m, _, e in rows if m == key[0]])
        assert (r.lo, r.hi, r.outside) == ((None,) * 3 if w is None else (pytest.approx(1 - w), pytest.approx(1 + w), w < 2))


def test_ranges_hold_about_nine_in_ten(spark, data_root):
    found = insight.forecast_intervals(spark, str(data_root / "sf0.01")).groupBy("month").agg(F.avg(F.col("outside").cast("int")).alias("out")).collect()
    assert len(found) == 3 and all(0.02 < r.out < 0.2 for r in found)


def test_reconciled_values_are_the_nearest_that_add_up(spark):
    rng = np.random.default_rng(2)
    rows, want = [], {}
    for h in range(4):
        y, v = rng.random(4) * 9, rng.random(4) + 0.1
        y[3] = y[:3].sum() if h == 0 else y[3]
        # Least squares on the parts alone: the total is their sum.
        a, w = np.vstack([np.eye(3), np.ones(3)]), 1 / np.sqrt(v)
        parts = np.linalg.lstsq(a * w[:, None], y * w, rcond=None)[0]
        for z, value in enumerate([*parts, parts.sum()]):
            level = "city" if z == 3 else "zone"
            rows.append(("m", level, None if z == 3 else z, h, float(y[z]), float(v[z])))
            want[h, rows[-1][2]] = float(y[z]) if h == 0 else value
    found = reconcile.reconciled(spark.createDataFrame(rows, "month string, level string, zone_id bigint, ts_hour int, y_hat double, variance double")).collect()
    assert {(r.ts_hour, r.zone_id): pytest.approx(r.y_reconciled) for r in found} == want


def test_reconciled_demand_of_whole_months(spark, tmp_path):
    series = {1: made_up(1, 744), 2: made_up(2, 500, START + 50 * HOUR)}
    write_trips(spark, tmp_path, series)
    found = {(r.level, r.zone_id, r.ts_hour): r for r in insight.reconcile_forecasts(spark, str(tmp_path)).collect()}
    whole = {1: series[1][1], 2: [0] * 50 + series[2][1] + [0] * 194}
    whole[None] = [a + b for a, b in zip(whole[1], whole[2])]
    cut = 168 + math.ceil(0.8 * 2 * 576) // 2 - 1
    tests = range(cut + 1, 744)
    assert len(found) == 3 * len(tests)
    for zones, level in (((1, 2), "zone"), ((None,), "city")):
        weights = fitted([(START, whole[z], START + cut * HOUR) for z in zones])
        for z in zones:
            for i in tests[::20]:
                r = found[level, z, START + i * HOUR]
                assert r.y == whole[z][i] and r.y_hat == pytest.approx(float(features(whole[z][:i], r.ts_hour) @ weights), abs=1e-6)
    for i in tests:
        at = START + i * HOUR
        assert found["zone", 1, at].y_reconciled + found["zone", 2, at].y_reconciled == pytest.approx(found["city", None, at].y_reconciled)


def plain_smoothing(y, alpha, beta, gamma):
    level, trend = sum(y[:24]) / 24, 0.0
    season, errors = [v - level for v in y[:24]], []
    for t in range(24, len(y)):
        errors.append(y[t] - (level + trend + season[t - 24]))
        level, trend = level + trend + alpha * errors[-1], trend + beta * errors[-1]
        season.append(season[t - 24] + gamma * errors[-1])
    return errors


def test_smoothing_equals_the_plain_recursion(spark):
    y = made_up(7, 200)[1]
    dense = spark.createDataFrame([("m", z, START + i * HOUR, n) for z, m in ((1, 200), (2, 60)) for i, n in enumerate(y[:m])], "month string, zone_id bigint, ts_hour timestamp_ntz, pickups bigint")
    cutoffs = spark.createDataFrame([("m", START + 149 * HOUR)], "month string, cutoff timestamp_ntz")
    (r,) = smoothing.smoothing_backtest(dense, cutoffs).collect()
    errors = plain_smoothing(y, r.alpha, r.beta, r.gamma)
    rms = lambda x: math.sqrt(sum(e * e for e in x) / len(x))
    assert (r.zone_id, r.n_test) == (1, 50)
    assert [r.train_rmse, r.rmse, r.rmse_naive] == pytest.approx([rms(errors[:126]), rms(errors[126:]), rms([y[t] - y[t - 24] for t in range(150, 200)])])
    grid = [rms(plain_smoothing(y[:150], a / 5, b / 5, c / 5)) for a in range(6) for b in range(6) for c in range(6)]
    assert r.train_rmse <= min(grid) * (1 + 1e-12)


def test_difference_test_equals_numpy(spark):
    rng = np.random.default_rng(4)
    rows, want = [], {}
    for z, n, shift in ((1, 100, 1.5), (2, 60, 0.0), (3, 24, 1.0), (4, 30, None)):
        y = rng.random((n, 3)) + [0, 0, shift or 0] if shift is not None else np.tile([1.0, 2.0, 3.0], (n, 1))
        rows += [("m", z, START + (i + i // 9) * HOUR, *map(float, v)) for i, v in enumerate(y)]
        y = np.array([v[3:] for v in sorted(r for r in rows if r[1] == z)])
        d = (y[:, 0] - y[:, 2]) ** 2 - (y[:, 0] - y[:, 1]) ** 2
        e = d - d.mean()
        v = e @ e / n + 2 * sum((1 - k / 25) * (e[k:] @ e[:-k]) / n for k in range(1, min(25, n)))
        stat = None if n <= 24 or shift is None else d.mean() / math.sqrt(v / n)
        want[z] = (n, pytest.approx(d.mean()), stat and pytest.approx(stat), None if stat is None or abs(stat) <= 1.96 else "rf" if stat > 0 else "lr")
    schema = "month string, zone_id bigint, ts_hour timestamp_ntz, y_true double, y_pred_rf double, y_pred_lr double"
    rows += [("m", None, START, 1.0, 1.0, 1.0), ("m", 9, START, 1.0, 1.0, None)]
    found = significance.error_difference(spark.createDataFrame(rows, schema)).collect()
    assert {r.zone_id: tuple(r)[2:] for r in found} == want and want[1][3] == "rf"


def cheapest(x, penalty, shortest):
    """Cost and number of segments of the best split, by looking at every start for every end."""
    best = [(0.0, 0)] + [(math.inf, 0)] * len(x)
    for end in range(shortest, len(x) + 1):
        cost = lambda s: np.square(x[s:end] - x[s:end].mean()).sum() + penalty
        best[end] = min((round(best[s][0] + cost(s), 8), best[s][1] + 1) for s in range(end - shortest + 1) if best[s][0] < math.inf)
    return best[-1]


@pytest.mark.parametrize("seed", range(12))
def test_pruned_segments_equal_a_full_search(seed):
    rng = np.random.default_rng(seed)
    x = np.repeat(rng.integers(0, 4, 9), rng.integers(2, 14, 9)) + rng.standard_normal(1) * (seed % 3) * rng.standard_normal(1)
    x = x + rng.standard_normal(len(x)) * (seed % 4) * 0.5
    penalty = [0.5, 3.0, 0.0][seed % 3] if seed % 4 else 1.0
    cuts = patterns.segments(x, penalty)
    pieces = np.split(x, cuts[1:])
    assert cuts[0] == 0 and min(map(len, pieces)) >= 7
    cost = sum(np.square(p - p.mean()).sum() + penalty for p in pieces)
    assert (cost, len(cuts)) == (pytest.approx(cheapest(x, penalty, 7)[0], abs=1e-6), cheapest(x, penalty, 7)[1])


def test_planted_changes_and_cycles_are_found(spark):
    t = np.arange(60 * 24)
    daily = 5 + np.round(4 * np.cos(2 * np.pi * t / 24)).astype(int)
    jump = np.where(t < 20 * 24, 2, 9)
    rows = [(1, daily.tolist()), (2, jump.tolist()), (3, [0] * len(t))]
    series = spark.createDataFrame(rows, "zone_id bigint, counts array<bigint>")
    changes = sorted(map(tuple, patterns.level_changes(series, START.date()).collect()))
    day = lambda i: START.date() + dt.timedelta(days=i)
    assert changes == [(1, day(0), day(59), daily.reshape(-1, 24).sum(axis=1).mean()), (2, day(0), day(19), 48.0), (2, day(20), day(59), 216.0), (3, day(0), day(59), 0.0)]
    found = patterns.cycles(series).where("zone_id <> 2").collect()
    assert max(found, key=lambda r: r.share)[:3] == (1, 60, 24.0) and {r.zone_id for r in found} == {1}
    y = jump - jump.mean()
    power = [abs(sum(y * np.exp(-2j * np.pi * k * t / len(t)))) ** 2 for k in range(1, 720)]
    share, limit = patterns.cycle_shares(jump.astype(float))
    np.testing.assert_allclose(share, np.array(power) / sum(power), atol=1e-9)
    assert limit == 1 - (0.05 / 719) ** (1 / 718)


def test_series_patterns_over_all_files(spark, data_root):
    for folder in ("sf0.01", "odd"):
        changes = insight.demand_change_points(spark, str(data_root / folder)).toPandas()
        changes["days"] = [(b - a).days + 1 for a, b in zip(changes.first_day, changes.last_day)]
        assert set(changes.groupby("zone_id").days.sum()) == {91} and changes.first_day.min() == dt.date(2016, 1, 1)
        assert insight.demand_cycles(spark, str(data_root / folder)).where("zone_id = 237 and cycles = 91").count() == 1
