"""Stored features follow late trips and streamed batches as if built anew."""

from __future__ import annotations

import datetime as dt

import pytest

from demandcast.operators.features import lag_features
from demandcast.operators.live_features import LIVE_FEATURES, put_counts
from demandcast.plans.etl import GOLD_LAG_COLUMNS
from demandcast.plans.late_trips import add_batch
from demandcast.sources.layers import LayerStore
from demandcast.streaming import jobs as streaming
from tests.conftest import normalised_rows

COUNTS = "month string, zone_id bigint, ts_hour timestamp_ntz, pickups bigint"


def series(month, zone, hours, pickups=2):
    start = dt.datetime(int(month[:4]), int(month[5:]), 1)
    return [(month, zone, None if h is None else start + dt.timedelta(hours=h), pickups + (h or 0) % 5) for h in hours]


@pytest.fixture
def base():
    return series("2016_01", 1, range(0, 800, 2)) + series("2016_01", None, [None, 3]) + series("2016_02", 1, range(300))


def stored_rows(store):
    return normalised_rows(store.read(LIVE_FEATURES).select(*GOLD_LAG_COLUMNS).collect())


def test_late_batch_equals_a_rebuild_and_is_added_once(spark, tmp_path, base):
    store = LayerStore(spark, str(tmp_path))
    assert add_batch(store, spark.createDataFrame(base, COUNTS), "files").where("change = 'new'").count() == len(base)
    folders = lambda: {f for f in store.read(LIVE_FEATURES).inputFiles()}
    before = folders()
    late = series("2016_01", 1, [101]) + series("2016_01", 2, [5])
    changes = add_batch(store, spark.createDataFrame(late, COUNTS), "late").collect()
    assert stored_rows(store) == normalised_rows(lag_features(spark.createDataFrame(base + late, COUNTS)).collect())
    new = [(r.zone_id, r.ts_hour) for r in changes if r.change == "new"]
    assert sorted(new) == [(1, late[0][2]), (2, late[1][2])]
    moved = [r for r in changes if r.change == "changed"]
    assert {(r.month, r.zone_id) for r in moved} == {("2016_01", 1)} and 0 < len(moved) <= 168
    # The other month and the rows without a zone are still read from the files they were first written to.
    assert {f for f in before if "month=2016_02" in f} <= folders() and len(before & folders()) >= 2
    now = folders()
    assert add_batch(store, spark.createDataFrame(late, COUNTS), "late").isEmpty()
    assert folders() == now


def test_no_rows_change_nothing(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    none = spark.createDataFrame([], COUNTS)
    assert put_counts(store, none) == []
    assert add_batch(store, none, "empty").columns == [*GOLD_LAG_COLUMNS, "change"]


def test_streamed_features_do_not_depend_on_batches_or_stops(spark, tmp_path):
    """Trips of one zone arrive in files that are out of order, with a stop between them."""
    start = dt.datetime(2016, 1, 1)
    trips = [("2016-01", 7, start + dt.timedelta(minutes=50 * i)) for i in range(500)] + [("2016-01", None, None)]
    schema = "load_month string, PULocationID bigint, tpep_pickup_datetime timestamp_ntz"
    store, landing = LayerStore(spark, str(tmp_path / "store")), tmp_path / "landing"
    for part in (1, 0, 2):
        spark.createDataFrame(trips[part::3], schema).write.parquet(str(landing / f"trips_{part}.parquet"))
        source = streaming.table_stream(spark, str(landing), "trips")
        streaming.stream_lag_features(spark, source, store, str(tmp_path / "progress"))
    from demandcast.operators.demand import hourly_demand
    from demandcast.sources.columns import pickups_source

    whole = lag_features(hourly_demand(pickups_source(spark.createDataFrame(trips, schema))))
    assert stored_rows(store) == normalised_rows(whole.select(*GOLD_LAG_COLUMNS).collect())
