"""Forecasts of up to a week ahead against a plain hour-by-hour loop, on series made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from demandcast.plans import horizons
from demandcast.sources.results import ResultStore

START = dt.datetime(2016, 1, 1)
TRIPS = "load_month string, PULocationID bigint, tpep_pickup_datetime timestamp_ntz"


def features(values, hour):
    """Intercept and the eight features of the hour that follows ``values``."""
    day = hour.isoweekday() % 7 + 1
    return np.array([1, hour.hour, day, day in (1, 7), values[-1], values[-24], values[-168], np.mean(values[-24:]), np.mean(values[-168:])], float)


def loop(values, hour, weights, steps):
    values = list(values)
    for _ in range(steps):
        values.append(float(features(values, hour) @ weights))
        hour += dt.timedelta(hours=1)
    return values[-steps:]


def fitted(series):
    """Least squares over all hours with a week of history of some (first hour, counts, last train hour)."""
    rows = [(features(y[:i], s + dt.timedelta(hours=i)), y[i]) for s, y, end in series for i in range(168, len(y)) if s + dt.timedelta(hours=i) <= end]
    return np.linalg.lstsq(np.array([x for x, _ in rows]), np.array([y for _, y in rows]), rcond=None)[0]


def write_trips(spark, folder, series, extra=()):
    rows = [("2016-01", z, s + dt.timedelta(hours=i, minutes=7)) for z, (s, y) in series.items() for i, n in enumerate(y) for _ in range(n)]
    spark.createDataFrame(rows + list(extra), TRIPS).write.parquet(f"{folder}/trips.parquet")


def made_up(seed, n, start=START):
    t = np.arange(n)
    y = np.random.default_rng(seed).poisson(2 + np.cos(t * np.pi / 12) + (t % 168 < 48))
    y[0] = y[-1] = 1
    return start, y.tolist()


def test_errors_by_horizon_equal_a_plain_loop(spark, tmp_path):
    series = {1: made_up(1, 500), 2: made_up(2, 420, START + dt.timedelta(hours=30)), 3: made_up(3, 100)}
    write_trips(spark, tmp_path, series, [("2016-01", None, START), ("2016-02", 1, dt.datetime(2016, 2, 3))])
    found = {(r.model, r.horizon): r for r in horizons.forecast_horizon_backtest(spark, str(tmp_path)).collect()}
    kept = sorted(s + dt.timedelta(hours=i) for s, y in series.values() for i in range(168, len(y)))
    cutoff = kept[-(-8 * len(kept) // 10) - 1]
    weights = fitted([(s, y, cutoff) for s, y in series.values()])
    assert {m for m, _ in found} == {"lr", "naive"} and len(found) == 336 and {r.month for r in found.values()} == {"2016_01"}
    tests = [(s, y, i) for s, y in series.values() for i in range(335, len(y)) if s + dt.timedelta(hours=i) > cutoff]
    assert {r.n_test for r in found.values()} == {len(tests)}
    for h in (1, 2, 24, 25, 100, 168):
        lr = [y[i] - loop(y[:i - h + 1], s + dt.timedelta(hours=i - h + 1), weights, h)[-1] for s, y, i in tests]
        naive = [y[i] - next(y[i - k] for k in range(24, 200, 24) if k >= h) for s, y, i in tests]
        assert found["lr", h].rmse == pytest.approx(np.sqrt(np.mean(np.square(lr))), rel=1e-6)
        assert found["naive", h].rmse == pytest.approx(np.sqrt(np.mean(np.square(naive))), rel=1e-12)


def test_next_week_equals_a_plain_loop_and_is_stored(spark, tmp_path):
    hours = 31 * 24
    series = {1: made_up(4, hours), 2: made_up(5, hours - 168, START + dt.timedelta(hours=168)), 3: made_up(6, 20, START + dt.timedelta(hours=600))}
    # A trip in a later file's month counts there; one outside all loaded months, or without a zone, nowhere.
    late, end = dt.datetime(2016, 2, 20, 5, 30), dt.datetime(2016, 2, 29, 23)
    extra = [("2016-01", 4, late), ("2016-02", None, late), ("2016-02", 1, dt.datetime(2041, 1, 1)), ("2016-02", 4, dt.datetime(2016, 2, 25))]
    write_trips(spark, tmp_path, series, extra)
    found = horizons.forecast_next_week(spark, str(tmp_path), store_dir=f"{tmp_path}/store", run_id="007").collect()
    total = int((end - START) / dt.timedelta(hours=1)) + 1
    whole = {z: (s, y + [0] * (total - len(y) - int((s - START) / dt.timedelta(hours=1)))) for z, (s, y) in series.items()}
    four = [0] * (int((end - late.replace(minute=0)) / dt.timedelta(hours=1)) + 1)
    four[0] = four[-24 * 5] = 1
    whole[4] = (late.replace(minute=0), four)
    weights = fitted([(s, y, end) for s, y in whole.values()])
    want = {(z, end + dt.timedelta(hours=i + 1)): v for z, (_, y) in whole.items() for i, v in enumerate(loop(y, end + dt.timedelta(hours=1), weights, 168))}
    assert {(r.zone_id, r.ts_hour) for r in found} == set(want)
    np.testing.assert_allclose([r.y_hat for r in found], [want[r.zone_id, r.ts_hour] for r in found], rtol=1e-6, atol=1e-7)
    assert {r.run_id for r in ResultStore(spark, f"{tmp_path}/store").forecasts().collect()} == {"007"}


def test_every_month_is_scored_at_every_horizon(spark, data_root):
    found = horizons.forecast_horizon_backtest(spark, str(data_root / "sf0.01")).toPandas()
    assert (found.groupby(["month", "model"]).size() == 168).all() and (found.groupby("month").n_test.nunique() == 1).all()
    assert horizons.forecast_next_week(spark, str(data_root / "odd")).where("y_hat is null").count() == 0
