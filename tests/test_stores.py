"""Layer writes, batch merges and streams: reruns converge, nothing is counted twice."""

from __future__ import annotations

import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from demandcast.operators.demand import hourly_demand
from demandcast.plans import etl
from demandcast.sources.columns import pickups_source
from demandcast.sources.layers import SILVER, LayerStore
from demandcast.streaming import jobs as streaming
from tests.conftest import normalised_rows


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def _counts(df):
    return {r.month: r["count"] for r in df.groupBy("month").count().collect()}


def test_ingest_rerun_keeps_one_copy(spark, small, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    raw = spark.read.parquet(f"{small}/trips.parquet")
    etl.ingest(store, raw, "2016-01")
    etl.ingest(store, raw, "2016_01")
    assert _counts(store.read(SILVER)) == {"2016_01": raw.where("load_month = '2016-01'").count()}
    with pytest.raises(FileNotFoundError):
        etl.ingest(store, raw, "2015_06")


def test_overwrite_month_leaves_other_months(spark, small, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    raw = spark.read.parquet(f"{small}/trips.parquet")
    etl.ingest_all(store, raw)
    before = _counts(store.read(SILVER))
    clean = etl.clean_trips(spark, small).where("month = '2016_02'")
    n_clean = clean.count()
    store.overwrite_months(clean, SILVER)
    store.overwrite_months(clean, SILVER)
    after = _counts(store.read(SILVER))
    assert after["2016_02"] == n_clean < before["2016_02"]
    assert {k: v for k, v in after.items() if k != "2016_02"} == {k: v for k, v in before.items() if k != "2016_02"}


def test_ingest_new_months_skips_loaded_ones(spark, small, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    raw = spark.read.parquet(f"{small}/trips.parquet")
    etl.ingest(store, raw, "2016_01")
    assert etl.ingest_new(store, raw, ["2016_01", "2016_02", "2016_03", "2017_01"]) == ["2016_02", "2016_03"]
    assert etl.ingest_new(store, raw, ["2016_01", "2016_02", "2016_03"]) == []
    assert _counts(store.read(SILVER)) == _counts(etl.with_month(raw))


def test_batch_merge_is_idempotent(spark, small, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    trips = etl.trip_pickups(spark, small)
    legacy = etl.legacy_pickups(spark, small)
    etl.merge_fact_batch(store, trips, "trips")
    assert etl.merge_fact_batch(store, legacy, "legacy") == ["2015_12"]
    once = normalised_rows(etl.merged_fact(store).collect())
    etl.merge_fact_batch(store, legacy, "legacy")
    assert normalised_rows(etl.merged_fact(store).collect()) == once
    both = normalised_rows(hourly_demand(trips.unionByName(legacy)).collect())
    assert once == both
    assert sorted(r.batch_id for r in etl.merged_batches(store).collect()) == ["legacy", "trips"]


def _landing(small, folder, months):
    """Write one trips file per load month into a landing folder."""
    table = pq.read_table(f"{small}/trips.parquet")
    frame = table.to_pandas()
    for m in months:
        part = pa.Table.from_pandas(frame[frame.load_month == m], schema=table.schema, preserve_index=False)
        pq.write_table(part, f"{folder}/trips_{m}.parquet")


def test_stream_resumes_without_double_counting(spark, small, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _landing(small, landing, ["2016-01", "2016-02"])
    store = LayerStore(spark, str(tmp_path / "store"))
    ckpt = str(tmp_path / "ckpt")
    streaming.stream_hourly_demand(spark, streaming.table_stream(spark, str(landing), "trips"), store, ckpt)
    # Stopped; the same batches are not processed again, and a new file is.
    streaming.stream_hourly_demand(spark, streaming.table_stream(spark, str(landing), "trips"), store, ckpt)
    _landing(small, landing, ["2016-03"])
    streaming.stream_hourly_demand(spark, streaming.table_stream(spark, str(landing), "trips"), store, ckpt)
    got = normalised_rows(store.read("fact").select("month", "zone_id", "ts_hour", "pickups").collect())
    want = normalised_rows(hourly_demand(pickups_source(spark.read.parquet(f"{small}/trips.parquet"))).collect())
    assert got == want


def test_silver_stream_is_exactly_once(spark, small, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _landing(small, landing, ["2016-01"])
    silver, ckpt = str(tmp_path / "silver"), str(tmp_path / "ckpt")
    streaming.stream_silver(spark, streaming.table_stream(spark, str(landing), "trips"), silver, ckpt)
    _landing(small, landing, ["2016-02", "2016-03"])
    streaming.stream_silver(spark, streaming.table_stream(spark, str(landing), "trips"), silver, ckpt)
    streaming.stream_silver(spark, streaming.table_stream(spark, str(landing), "trips"), silver, ckpt)
    raw = spark.read.parquet(f"{small}/trips.parquet")
    assert _counts(spark.read.parquet(silver)) == _counts(etl.with_month(raw))


def test_latest_metrics_stream_matches_batch(spark, data_root, tmp_path):
    folder = str(data_root / "odd")
    out = streaming.streaming_latest_metrics(spark, folder, str(tmp_path))
    from demandcast.plans.report import latest_metrics

    assert normalised_rows(out.collect()) == normalised_rows(latest_metrics(spark, folder).collect())


def test_month_filter_is_pruned_to_its_folder(spark, small, tmp_path, capsys):
    store = LayerStore(spark, str(tmp_path))
    etl.ingest_all(store, spark.read.parquet(f"{small}/trips.parquet"))
    store.read(SILVER, ["2016_02"]).select("PULocationID").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "month=2016_02" in plan and "month=2016_01" not in plan
    assert "ReadSchema: struct<PULocationID:bigint>" in plan


def _watching(folder, known=0, patience=20):
    """Two batches of made-up trips of two months; the second says how many new files ``folder`` had before it came.

    ``known`` files are old ones. If none is new, the second batch comes after ``patience`` seconds.
    """

    def rows(batches):
        for _ in batches:
            pass
        batch = lambda n: pa.RecordBatch.from_pydict({"load_month": ["2016-01", "2016-02"] * 20_000, "files": [n] * 40_000})
        yield batch(0)
        end = time.time() + patience
        while not (files := len(list(Path(folder).rglob("*.parquet"))) - known) and time.time() < end:
            time.sleep(0.1)
        yield batch(files)

    return rows


def test_a_layer_is_written_while_its_rows_arrive(spark, tmp_path):
    raw = spark.range(1).coalesce(1).mapInArrow(_watching(str(tmp_path)), "load_month string, files long")
    store = LayerStore(spark, str(tmp_path))
    etl.ingest_all(store, raw)
    stored = store.read(SILVER)
    assert stored.agg({"files": "max"}).first()[0] > 0
    assert _counts(stored) == {"2016_01": 40_000, "2016_02": 40_000}


def test_an_overwritten_month_is_written_while_its_rows_arrive(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    old = spark.createDataFrame([("2016-02", 0), ("2016-03", 0)], "load_month string, files long")
    etl.ingest_all(store, old)
    known = len(list(tmp_path.rglob("*.parquet")))
    raw = spark.range(1).coalesce(1).mapInArrow(_watching(str(tmp_path), known), "load_month string, files long")
    assert store.overwrite_months(etl.with_month(raw).where("month = '2016_02'"), SILVER) == ["2016_02"]
    stored = store.read(SILVER)
    assert stored.agg({"files": "max"}).first()[0] > 0
    assert _counts(stored) == {"2016_02": 40_000, "2016_03": 1}


def test_new_months_are_written_while_their_rows_arrive(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    etl.ingest_all(store, spark.createDataFrame([("2016-01", 0)], "load_month string, files long"))
    known = len(list(tmp_path.rglob("*.parquet")))
    raw = spark.range(1).coalesce(1).mapInArrow(_watching(str(tmp_path), known), "load_month string, files long")
    assert etl.ingest_new(store, raw, ["2016_01", "2016_02"]) == ["2016_02"]
    stored = store.read(SILVER)
    assert stored.agg({"files": "max"}).first()[0] > 0
    assert _counts(stored) == {"2016_01": 1, "2016_02": 40_000}


def test_clean_trips_are_written_while_their_rows_arrive(spark, tmp_path, monkeypatch):
    # The months are looked up first, without a write: that scan waits in vain.
    raw = spark.range(1).coalesce(1).mapInArrow(_watching(str(tmp_path), patience=5), "load_month string, files long").selectExpr(
        "*",
        "CASE load_month WHEN '2016-01' THEN 7L END AS PULocationID",
        "CAST(load_month || '-05' AS TIMESTAMP_NTZ) AS tpep_pickup_datetime",
    )
    monkeypatch.setattr(etl, "_trips", lambda *_: raw)
    labelled = etl.quarantine_bad_trips(spark, "", str(tmp_path))
    assert labelled.where("reason IS NULL").agg({"files": "max"}).first()[0] > 0
    assert _counts(labelled.where("reason IS NULL")) == {"2016_01": 40_000}
    assert _counts(labelled.where("reason = 'null_zone'")) == {"2016_02": 40_000}


def test_streamed_silver_is_written_while_its_rows_arrive(spark, tmp_path):
    pq.write_table(pa.table({"n": [1]}), tmp_path / "landed.parquet")
    landed = spark.readStream.schema("n long").parquet(f"{tmp_path}/landed*")
    silver = f"{tmp_path}/out/silver"
    streaming.stream_silver(spark, landed.mapInArrow(_watching(silver), "load_month string, files long"), silver, f"{tmp_path}/progress")
    stored = spark.read.parquet(silver)
    assert stored.agg({"files": "max"}).first()[0] > 0
    assert _counts(stored) == {"2016_01": 40_000, "2016_02": 40_000}
