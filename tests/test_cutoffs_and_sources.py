"""Sketch cutoffs stay inside their rank bound; raw tables resolve their columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandcast.plans import demand, etl
from demandcast.sources.columns import pickups_source


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_cutoff_within_rank_bound(spark, data_root, scale):
    folder = str(data_root / scale)
    rows = demand.naive_forecast(spark, folder)
    approx = demand.approx_time_cutoff(spark, folder).collect()
    exact = {r.month: r for r in demand.time_cutoff(spark, folder).collect()}
    for a in approx:
        month_rows = rows.where(F.col("month") == a.month)
        rank = month_rows.where(F.col("ts_hour") <= a.cutoff).count()
        ties = month_rows.where(F.col("ts_hour") == a.cutoff).count()
        assert ties > 0
        assert a.n == exact[a.month].n
        assert abs(rank - a.split_q * a.n) <= 0.001 * a.n + ties


def test_resolved_source_columns(spark, data_root):
    out = {r.source: r for r in etl.resolve_source_columns(spark, str(data_root / "sf0.001")).collect()}
    assert (out["trips"].time_column, out["trips"].zone_column, out["trips"].time_is_text) == (
        "tpep_pickup_datetime", "PULocationID", False)
    assert (out["legacy_trips"].time_column, out["legacy_trips"].zone_column, out["legacy_trips"].time_is_text) == (
        "pickup_datetime", "pu_location_id", True)


def test_table_without_time_alias_is_rejected(spark):
    df = spark.createDataFrame([(1, "2016-01")], "PULocationID bigint, load_month string")
    with pytest.raises(ValueError, match="pickup time"):
        pickups_source(df)


def test_month_without_raw_rows_fails(spark, data_root, tmp_path):
    with pytest.raises(FileNotFoundError):
        etl.run_etl_month(spark, str(data_root / "sf0.001"), "2015_06", store_dir=str(tmp_path))
