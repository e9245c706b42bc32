"""Models are refitted for the months that newly landed trip files touch, and for no others."""

from __future__ import annotations

import datetime as dt

from demandcast.sources.layers import LayerStore
from demandcast.sources.results import ResultStore
from demandcast.streaming import jobs as streaming

SCHEMA = "tpep_pickup_datetime timestamp_ntz, PULocationID bigint, load_month string"


def trips(month: int) -> list[tuple]:
    """Made-up trips of ten days: one to four an hour in two zones."""
    first = dt.datetime(2016, month, 1)
    hours = [first + dt.timedelta(hours=h) for h in range(240)]
    return [(t, zone, f"2016-{month:02}") for t in hours for zone in (1, 2) for _ in range(1 + (t.hour * zone + t.day) % 4)]


def test_each_landed_month_is_fitted_once(spark, tmp_path):
    landing = tmp_path / "landing"
    layers, results = LayerStore(spark, str(tmp_path / "layers")), ResultStore(spark, str(tmp_path / "results"))
    spark.createDataFrame(trips(5), SCHEMA).write.parquet(str(landing / "trips_rejected.parquet"))  # another table
    for month in (1, 2):
        spark.createDataFrame(trips(month), SCHEMA).write.parquet(str(landing / f"trips_2016-0{month}.parquet"))
        for _ in range(2):  # the second run finds nothing new
            source = streaming.table_stream(spark, str(landing), "trips")
            streaming.stream_model_refresh(spark, source, layers, results, str(tmp_path / "progress"), numTrees=3, maxDepth=3)
    runs = sorted((r.run_id, r.month, r.model) for r in results.metrics().collect())
    assert runs == [
        ("refresh-0-lr", "2016_01", "LinearRegression"), ("refresh-0-rf", "2016_01", "RandomForestRegressor"),
        ("refresh-1-lr", "2016_02", "LinearRegression"), ("refresh-1-rf", "2016_02", "RandomForestRegressor"),
    ]
