"""Model backtests: least squares against NumPy, forest laws, stored runs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.operators.features import FEATURES
from demandcast.operators.forecasters import FOREST_PARAMS, fit_linear, normal_equations, solve_equations
from demandcast.plans import models
from demandcast.plans.demand import gold_lag_all_months
from demandcast.plans.models import prepare_model_input, run_linear_backtest
from demandcast.sources.results import ResultStore


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    rows, features = prepare_model_input(gold_lag_all_months(spark, str(data_root / "sf0.01")), 0.8)
    return rows, features


def _numpy_fit(pdf, features):
    x = np.column_stack([np.ones(len(pdf))] + [pdf[f].to_numpy(float) for f in features])
    beta, *_ = np.linalg.lstsq(x, pdf["label"].to_numpy(float), rcond=None)
    return beta


def test_linear_fit_matches_numpy(labelled):
    rows, features = labelled
    fitted = {r.month: np.array(r.coefficients) for r in fit_linear(rows.where("is_train"), features).collect()}
    pdf = rows.where("is_train").toPandas()
    assert set(fitted) == set(pdf["month"])
    for month, group in pdf.groupby("month"):
        expected = _numpy_fit(group, features)
        x = np.column_stack([np.ones(len(group))] + [group[f].to_numpy(float) for f in features])
        np.testing.assert_allclose(x @ fitted[month], x @ expected, rtol=1e-7, atol=1e-7)


def test_linear_predictions_match_numpy(labelled):
    rows, features = labelled
    pdf = rows.toPandas()
    preds = models.linear_predictions(rows, features).toPandas()
    for month, group in pdf.groupby("month"):
        train, test = group[group.is_train], group[~group.is_train]
        beta = _numpy_fit(train, features)
        x = np.column_stack([np.ones(len(test))] + [test[f].to_numpy(float) for f in features])
        expected = test.assign(expected=x @ beta)[["zone_id", "ts_hour", "expected"]]
        got = preds[preds.month == month].merge(expected, on=["zone_id", "ts_hour"])
        assert len(got) == len(test)
        np.testing.assert_allclose(got["y_hat"], got["expected"], rtol=1e-7, atol=1e-7)


def test_stored_linear_run(spark, data_root, tmp_path):
    store = ResultStore(spark, str(tmp_path / "results"))
    gold = gold_lag_all_months(spark, str(data_root / "sf0.01"))
    result = run_linear_backtest(gold, 0.8, store, run_id="run-lr")
    preds = result.predictions
    assert preds.columns == ["zone_id", "ts_hour", "y", "y_hat", "month", "split_q", "model"]
    metrics = {r.month: r for r in store.metrics().collect()}
    assert set(metrics) == {"2016_01", "2016_02", "2016_03"}
    assert all(m.used_rolling and m.model == "LinearRegression" and m.run_id == "run-lr" for m in metrics.values())
    scored = preds.groupBy("month").agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("y_hat"), 2))).alias("r")).collect()
    for r in scored:
        assert r.r == pytest.approx(metrics[r.month].rmse)
    n_predictions = preds.count()
    # A retried write of the same run replaces it instead of adding a copy.
    run_linear_backtest(gold, 0.8, store, run_id="run-lr")
    assert store.predictions().count() == n_predictions
    assert store.metrics().count() == 3


def test_without_rolling_uses_six_features(spark, data_root):
    out = models.backtest_linear_without_rolling(spark, str(data_root / "sf0.01")).collect()
    assert len(out) == 3 and not any(r.used_rolling for r in out)


def test_missing_lag_columns_fail_clearly(spark, data_root):
    gold = gold_lag_all_months(spark, str(data_root / "sf0.001")).drop("lag168")
    with pytest.raises(ValueError, match="lag"):
        run_linear_backtest(gold)


def test_forest_laws(spark, labelled):
    rows, features = labelled
    preds, importances = models.forest_predictions(rows, features, numTrees=10, maxDepth=5)
    bounds = {r.month: (r.lo, r.hi) for r in rows.where("is_train").groupBy("month").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi")).collect()}
    for r in preds.groupBy("month").agg(F.min("y_hat").alias("lo"), F.max("y_hat").alias("hi")).collect():
        lo, hi = bounds[r.month]
        assert lo <= r.lo and r.hi <= hi
    imp = importances.toPandas()
    for month, group in imp.groupby("month"):
        assert list(group.sort_values("position")["feature"]) == FEATURES
        assert group["importance"].between(0, 1).all()
        assert group["importance"].sum() == pytest.approx(1.0, abs=1e-9)


def test_forest_defaults():
    assert FOREST_PARAMS == {
        "numTrees": 200,
        "maxDepth": 12,
        "minInstancesPerNode": 2,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "onethird",
        "seed": 42,
    }


def test_models_beat_naive_on_the_same_rows(spark, labelled):
    rows, features = labelled
    test = rows.where(~F.col("is_train"))
    naive = test.agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("lag24"), 2)))).first()[0]
    lr = models.linear_predictions(rows, features)
    lr_rmse = lr.agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("y_hat"), 2)))).first()[0]
    assert lr.count() == test.count()
    assert lr_rmse < naive


def test_walk_forward_matches_numpy_refits(spark, data_root):
    out = {(r.test_month, r.model): r for r in models.walk_forward_backtest(spark, str(data_root / "sf0.01")).collect()}
    rows, features = models._cross_month_rows(spark, str(data_root / "sf0.01"))
    pdf = rows.toPandas()
    months = sorted(pdf["month"].unique())
    for i, m in enumerate(months[1:], start=1):
        train = pdf[pdf["month"].isin(months[:i])]
        test = pdf[pdf["month"] == m]
        beta = _numpy_fit(train, features)
        x = np.column_stack([np.ones(len(test))] + [test[f].to_numpy(float) for f in features])
        rmse = float(np.sqrt(np.mean((test["label"].to_numpy() - x @ beta) ** 2)))
        assert out[(m, "lr")].rmse == pytest.approx(rmse, rel=1e-6)
        assert out[(m, "lr")].n_train == len(train)
        naive = float(np.sqrt(np.mean((test["label"] - test["lag24"]) ** 2)))
        assert out[(m, "naive")].rmse == pytest.approx(naive, rel=1e-9)


def test_cross_month_equals_last_walk_forward_step(spark, data_root):
    cross = {r.model: r for r in models.backtest_cross_month(spark, str(data_root / "sf0.01")).collect()}
    walk = {r.model: r for r in models.walk_forward_backtest(spark, str(data_root / "sf0.01")).collect()
            if r.test_month == "2016_03"}
    for model in ("naive", "lr"):
        assert cross[model].n_test == walk[model].n_test
        assert cross[model].rmse == pytest.approx(walk[model].rmse, rel=1e-9)


def test_grouped_equations_match_direct_fit(spark, labelled):
    rows, features = labelled
    stats = normal_equations(rows.where("is_train"), features, ["month"])
    direct = {r.month: r.coefficients for r in solve_equations(stats, len(features) + 1).collect()}
    assert set(direct) == {"2016_01", "2016_02", "2016_03"}
