"""Physical plan shape of the feature build: pruned scan, one window, JVM only."""

from __future__ import annotations

from demandcast.operators.demand import hourly_demand
from demandcast.operators.features import lag_features
from demandcast.plans.demand import hourly_demand as monthly_demand
from demandcast.sources.columns import pickups_source


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_feature_build_plan(spark, data_root, capsys):
    raw = spark.read.parquet(str(data_root / "sf0.01" / "trips.parquet"))
    plan = _plan(lag_features(hourly_demand(pickups_source(raw))), capsys)
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,PULocationID:bigint,load_month:string>" in plan
    initial = plan.split("== Initial Plan ==")[-1].split("\n\n")[0]
    assert initial.count("Window ") == 1
    assert initial.count("Exchange ") == 2
    assert "partial_count" in plan
    assert "Python" not in plan


def test_month_filter_reaches_the_scan(spark, data_root, capsys):
    raw = spark.read.parquet(str(data_root / "sf0.01" / "trips.parquet"))
    plan = _plan(raw.where("load_month = '2016-02'").select("PULocationID"), capsys)
    assert "PushedFilters: [IsNotNull(load_month), EqualTo(load_month,2016-02)]" in plan


def test_asked_months_reach_the_scan(spark, data_root, capsys):
    plan = _plan(monthly_demand(spark, str(data_root / "sf0.01"), ["2016_02"]), capsys)
    assert "In(load_month, [2016-02,2016_02])" in plan
