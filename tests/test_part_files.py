"""A table stored as a folder of part files streams in full, like a single file."""

from __future__ import annotations

from demandcast.streaming import jobs as streaming
from tests.conftest import normalised_rows


def test_folder_of_part_files_streams_in_full(spark, data_root, tmp_path):
    small = str(data_root / "sf0.001")
    trips = spark.read.parquet(f"{small}/trips.parquet")
    trips.repartition(3).write.parquet(f"{tmp_path}/tables/trips.parquet")
    whole = streaming.streaming_hourly_demand(spark, small, str(tmp_path / "one"))
    parts = streaming.streaming_hourly_demand(spark, f"{tmp_path}/tables", str(tmp_path / "many"))
    assert normalised_rows(parts.collect()) == normalised_rows(whole.collect()) != []
