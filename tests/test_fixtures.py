"""Hand-computed edge cases of parsing, grouping, lags, cutoffs and run choice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from demandcast.operators.demand import fill_gaps, hourly_demand
from demandcast.operators.features import lag_features, model_rows, present_features
from demandcast.operators.forecasters import naive_forecast
from demandcast.operators.metrics import rmse
from demandcast.operators.split import temporal_split, time_cutoffs
from demandcast.plans.etl import with_month
from demandcast.operators.quality import reject_reason
from demandcast.sources.columns import pickups_source, resolve_columns

H = dt.timedelta(hours=1)


def _legacy_rows(spark):
    rows = [
        ("junk", 237),
        ("2015-01-03 23:10:00", 237),
        ("2015-01-03 23:59:59", 237),
        ("2015-01-04 00:00:00", 237),
        ("2015-01-05 08:30:00", 237),
        ("2015-01-05 08:45:00", None),
        ("2014-12-31 23:30:00", 230),
    ]
    df = spark.createDataFrame(rows, "pickup_datetime string, pu_location_id int")
    return df.withColumn("load_month", F.lit("2015-01"))


def test_text_times_nulls_and_stray_rows(spark):
    gold = lag_features(hourly_demand(pickups_source(_legacy_rows(spark))))
    got = {
        (r.zone_id, r.ts_hour): r
        for r in gold.collect()
    }
    assert len(got) == 6
    null_zone = got[(None, dt.datetime(2015, 1, 5, 8))]
    assert (null_zone.pickups, null_zone.hour, null_zone.dow, null_zone.is_weekend, null_zone.lag1) == (1, 8, 2, 0, None)
    stray = got[(230, dt.datetime(2014, 12, 31, 23))]
    assert (stray.pickups, stray.hour, stray.dow, stray.is_weekend) == (1, 23, 4, 0)
    null_hour = got[(237, None)]
    assert (null_hour.pickups, null_hour.hour, null_hour.dow, null_hour.is_weekend) == (1, None, None, 0)
    a = got[(237, dt.datetime(2015, 1, 3, 23))]
    assert (a.pickups, a.dow, a.is_weekend, a.lag1, a.roll24_mean) == (2, 7, 1, 1, 1.0)
    b = got[(237, dt.datetime(2015, 1, 4, 0))]
    assert (b.pickups, b.hour, b.dow, b.lag1, b.roll24_mean) == (1, 0, 1, 2, 1.5)
    c = got[(237, dt.datetime(2015, 1, 5, 8))]
    assert c.lag1 == 1 and c.roll24_mean == pytest.approx(4 / 3)


def test_clean_rows_and_gap_filling(spark):
    raw = _legacy_rows(spark)
    pickups = pickups_source(raw)
    reason = reject_reason(F.col("zone_id"), F.col("pickup_ts"), F.col("month"))
    assert pickups.where(reason.isNull()).count() == 4
    dense = fill_gaps(hourly_demand(pickups)).where("zone_id = 237").collect()
    assert len(dense) == 34
    assert sum(1 for r in dense if r.pickups == 0) == 31
    assert sum(r.pickups for r in dense) == 4


def _ramp(spark, n=200):
    start = dt.datetime(2015, 1, 1)
    rows = [("2015_01", 1, start + i * H, i + 1) for i in range(n)]
    return spark.createDataFrame(rows, "month string, zone_id bigint, ts_hour timestamp_ntz, pickups bigint")


def test_ramp_lags_and_rolling_means(spark):
    gold = lag_features(_ramp(spark))
    r = gold.where(F.col("ts_hour") == dt.datetime(2015, 1, 1) + 168 * H).first()
    assert (r.lag1, r.lag24, r.lag168) == (168, 145, 1)
    assert r.roll24_mean == pytest.approx(156.5)
    assert r.roll168_mean == pytest.approx(84.5)


def test_ramp_naive_split(spark):
    rows = naive_forecast(_ramp(spark))
    assert rows.count() == 176
    cut = time_cutoffs(rows, 0.8).first()
    assert cut.cutoff == dt.datetime(2015, 1, 1) + 164 * H
    test = temporal_split(rows, time_cutoffs(rows, 0.8)).where(~F.col("is_train"))
    scored = test.agg(F.count(F.lit(1)).alias("n"), rmse().alias("rmse")).first()
    assert scored.n == 35
    assert scored.rmse == pytest.approx(24.0)


def test_ramp_model_rows_and_history_error(spark):
    gold = lag_features(_ramp(spark))
    rows = model_rows(gold)
    assert rows.count() == 32
    labelled = temporal_split(rows, time_cutoffs(rows, 0.8))
    counts = {r.is_train: r["count"] for r in labelled.groupBy("is_train").count().collect()}
    assert counts == {True: 26, False: 6}
    from demandcast.plans.models import prepare_model_input

    with pytest.raises(ValueError, match="not enough history"):
        prepare_model_input(lag_features(_ramp(spark, 168)), 0.8)


def test_ties_at_the_cutoff_go_to_train(spark):
    start = dt.datetime(2015, 1, 1)
    rows = spark.createDataFrame(
        [("m", z, start + h * H, 1.0, 1.0) for z in (1, 2) for h in range(3)],
        "month string, zone_id bigint, ts_hour timestamp_ntz, y double, y_hat double",
    )
    half = time_cutoffs(rows, 0.5).first()
    assert (half.cutoff, half.n_train, half.n) == (start + H, 4, 6)
    full = temporal_split(rows, time_cutoffs(rows, 1.0))
    assert full.where(~F.col("is_train")).count() == 0


def _metrics(spark):
    t0 = dt.datetime(2016, 4, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("r1", t0, "2016_01", 0.9, 11.0, "lr", True),
        ("r2", t0 + H, "2016_01", 0.8, 10.0, "lr", True),
        ("r3", t0 + 2 * H, "2016_01", 0.8, 9.0, "rf", True),
        ("r4", t0 + 3 * H, "2016_01", 0.8, 0.125, "rf", True),
        ("r4", t0 + 3 * H, "2016_01", 0.8, 0.125, "rf", True),
    ]
    return spark.createDataFrame(
        rows, "run_id string, run_ts timestamp, month string, split_q double, rmse double, model string, used_rolling boolean"
    )


def _predictions(spark, copies=1, rerun=False):
    t0 = dt.datetime(2016, 4, 1, tzinfo=dt.timezone.utc)
    base = dt.datetime(2016, 1, 20)
    rows = []
    for _ in range(copies):
        rows += [("rf1", t0, 237, base + h * H, 5.0, 4.0 + h, "2016_01", 0.8, "rf") for h in (1, 2)]
        rows += [("lr1", t0, 237, base + h * H, 5.0, 6.0 + h, "2016_01", 0.8, "lr") for h in (2, 3)]
    if rerun:
        rows += [("rf2", t0 + H, 237, base + h * H, 5.0, 1.0, "2016_01", 0.8, "rf") for h in (1, 2)]
    return spark.createDataFrame(
        rows,
        "run_id string, run_ts timestamp, zone_id bigint, ts_hour timestamp_ntz, y double, y_hat double, "
        "month string, split_q double, model string",
    )


def test_time_alias_order_and_case_sensitive_zone(spark):
    both = spark.createDataFrame(
        [(dt.datetime(2015, 1, 1, 5), "2015-01-01 07:00:00", 1, "2015-01")],
        "tpep_pickup_datetime timestamp_ntz, pickup_datetime string, PULocationID bigint, load_month string",
    )
    assert resolve_columns(both)[0] == "tpep_pickup_datetime"
    assert hourly_demand(pickups_source(both)).first().ts_hour.hour == 5
    lower = spark.createDataFrame([("2015-01-01 07:00:00", 1)], "pickup_datetime string, pulocationid int")
    with pytest.raises(ValueError, match="zone"):
        resolve_columns(lower)


def test_feature_guards(spark):
    gold = lag_features(_ramp(spark))
    with pytest.raises(ValueError, match="lag168"):
        present_features(gold.drop("lag168"))
    features = present_features(gold.drop("roll168_mean"))
    assert len(features) == 7 and "roll24_mean" in features


def test_session_time_zone_does_not_move_wall_clock_hours(spark, data_root):
    raw = spark.read.parquet(str(data_root / "sf0.001" / "trips.parquet"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = sorted(hourly_demand(pickups_source(raw)).collect(), key=str)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        ist = sorted(hourly_demand(pickups_source(raw)).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = sorted(hourly_demand(pickups_source(raw)).collect(), key=str)
    assert ny == utc == ist


def test_spring_forward_hour_stays_in_its_bucket(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2016, 3, 13, 2, 30), 1, "2016-03")],
        "tpep_pickup_datetime timestamp_ntz, PULocationID bigint, load_month string",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = hourly_demand(pickups_source(df)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.ts_hour == dt.datetime(2016, 3, 13, 2)


def test_month_tag_keeps_rows(spark):
    raw = _legacy_rows(spark)
    assert with_month(raw).where("month = '2015_01'").count() == 7
