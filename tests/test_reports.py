"""Reports read what the backtests stored, and stored runs are chosen per month and model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from demandcast.plans import models, report
from demandcast.sources.layers import SILVER, LayerStore
from demandcast.sources.results import ResultStore

MONTH = "2016_02"


def test_reports_of_a_month_with_stored_runs(spark, data_root):
    folder = str(data_root / "sf0.01")
    aligned = report.align_predictions(spark, folder).where((F.col("month") == MONTH) & (F.col("zone_id") == 237))
    assert report.comparison_series(spark, folder, MONTH).count() == aligned.count() > 0
    assert {r.panel for r in report.plot_report_data(spark, folder, MONTH).collect()} == {"series", "bounds", "leaderboard"}
    with pytest.raises(ValueError, match="no stored predictions"):
        report.comparison_series(spark, folder, "2015_06")


def test_a_redone_month_replaces_only_that_month(spark, tmp_path):
    hour = dt.datetime(2016, 2, 1)
    rows = [("a", 1, 7, hour, 5.0, 4.0, m, 0.8, x) for m in ("2016_01", "2016_02") for x in ("lr", "rf")]
    rows += [("b", 2, 8, hour, 5.0, 3.0, "2016_02", 0.8, x) for x in ("lr", "rf")]
    schema = "run_id string, at int, zone_id bigint, ts_hour timestamp_ntz, y double, y_hat double, month string, split_q double, model string"
    store = ResultStore(spark, str(tmp_path))
    store.append_predictions(spark.createDataFrame(rows, schema).withColumn("run_ts", F.timestamp_seconds("at")))
    chosen = report.latest_run_predictions(spark, store).select("month", "run_id", "model").collect()
    assert sorted(map(tuple, chosen)) == [(m, r, x) for m, r in (("2016_01", "a"), ("2016_02", "b")) for x in ("lr", "rf")]
    # The chosen run of February lacks zone 7: the older run's hours must not appear for it.
    assert report.comparison_series(spark, store, "2016_02", 7).count() == 0


def test_months_without_history_are_named(spark):
    hours = [("2016_01", 1, dt.datetime(2016, 1, 1) + dt.timedelta(hours=h), h % 9) for h in range(200)]
    hours += [("2016_02", 1, dt.datetime(2016, 2, 1) + dt.timedelta(hours=h), h % 9) for h in range(50)]
    fact = spark.createDataFrame(hours, "month string, zone_id bigint, ts_hour timestamp_ntz, pickups bigint")
    with pytest.raises(ValueError, match="2016_02"):
        models.run_linear_backtest(models.lag_features(fact))


def test_a_stop_before_the_switch_leaves_the_old_month(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    old = spark.createDataFrame([(1, "2016_01"), (2, None)], "x int, month string")
    store.overwrite_months(old, SILVER)
    store.write_version(old.withColumn("x", F.lit(9)), SILVER, ("month",), "99")
    assert sorted(r.x for r in store.read(SILVER).collect()) == [1, 2]
    store.switch(SILVER, ("month",), "99")
    assert sorted(r.x for r in store.read(SILVER).collect()) == [9, 9]


def test_loading_predictions_of_a_month_with_rows(spark, data_root):
    folder = str(data_root / "sf0.01")
    rows = report.load_predictions(spark, folder, "2016-02", 237, "lr").collect()
    stored = spark.read.parquet(f"{folder}/forecast_predictions.parquet")
    want = stored.where("month = '2016_02' and zone_id = 237 and model = 'lr'")
    assert len(rows) == want.count() > 0
    assert [r.ts_hour for r in rows] == sorted(r.ts_hour for r in rows)
    assert sorted((r.ts_hour, r.y_true, r.y_pred) for r in rows) == sorted(map(tuple, want.select("ts_hour", "y", "y_hat").collect()))


def test_the_leaderboard_rounds_halves_to_the_even_digit(spark, tmp_path):
    rows = [(f"r{i}", i, "2016_02", 0.8, rmse, model, True) for i, (rmse, model) in enumerate([(0.125, "a"), (0.375, "b"), (2.5, "c")])]
    metrics = spark.createDataFrame(rows, "run_id string, at int, month string, split_q double, rmse double, model string, used_rolling boolean")
    store = ResultStore(spark, str(tmp_path))
    store.append_metrics(metrics.withColumn("run_ts", F.timestamp_seconds("at")))
    assert {r.model: r.rmse for r in report.leaderboard(spark, store, "2016-02").collect()} == {"a": 0.12, "b": 0.38, "c": 2.5}


def test_backtest_and_report_reads_what_it_stored(spark, data_root, tmp_path):
    folder, forest = str(data_root / "sf0.01"), {"numTrees": 3, "maxDepth": 3}
    run = lambda: models.backtest_and_report(spark, folder, ["2016-01", MONTH], store_dir=str(tmp_path), **forest).collect()
    first = run()
    linear = models.backtest_linear(spark, folder, store_dir=f"{tmp_path}/other", months=["2016_01", MONTH]).collect()
    key = lambda r: (r.month, r.zone_id or 0, r.ts_hour)
    assert [(*key(r), r.y_true, r.y_pred_lr) for r in sorted(first, key=key)] == [(*key(r), r.y, pytest.approx(r.y_hat)) for r in sorted(linear, key=key)]
    assert all(r.y_pred_rf is not None for r in first)
    second, store = run(), ResultStore(spark, str(tmp_path))
    assert sorted(map(key, second)) == sorted(map(key, first))
    assert store.predictions().select("run_id").distinct().count() == 4 and store.metrics().count() == 8
    assert store.importances().count() == 2 * 2 * 8
    latest = {(r.month, r.model): r.rmse for r in report.latest_metrics(spark, store).collect()}
    board = store.leaderboard().orderBy("run_ts").collect()[-4:]
    assert {(r.month, r.model): r.rmse for r in board} == latest and len(latest) == 4
    with pytest.raises(ValueError, match="2017_05"):
        models.backtest_and_report(spark, folder, [MONTH, "2017_05"], **forest)


def test_comparison_to_the_baseline_scores_the_same_rows(spark, data_root, monkeypatch):
    monkeypatch.setattr(models, "forest_predictions", lambda rows, features: (models.linear_predictions(rows, features).withColumn("model", F.lit("rf")), None))
    found = {(r.month, r.model): r for r in models.compare_to_baseline(spark, str(data_root / "sf0.01")).collect()}
    assert len(found) == 9
    for (month, model), r in found.items():
        naive = found[month, "naive"]
        assert r.n_test == naive.n_test and r.gain == pytest.approx(naive.rmse - r.rmse)
    assert all(found[m, "naive"].gain == 0 < found[m, "lr"].gain for m, _ in found)
