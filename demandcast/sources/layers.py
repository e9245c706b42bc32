"""Month-partitioned layer store (silver, fact, gold, gold_lag and others).

A layer's rows lie in ``<root>/<layer>/version=.../month=...``. A write adds a
new version with the months it holds and then records, in one small file below
``<root>/<layer>.current``, that these months are read from there. So

- months not in the written data are never touched;
- a stop before the record is written leaves the old months whole, and a stop
  after it the new ones;
- the job that writes may read the months it replaces.

Replaced versions stay on disk until someone removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import unsorted_writes

SILVER = "silver"
LEGACY_SILVER = "legacy_silver"  # the older layout has columns of its own, so it is a layer of its own
FACT = "fact"
GOLD = "gold"
GOLD_LAG = "gold_lag"
QUARANTINE = "quarantine"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # where Spark writes the rows without a month


def month_of(part: str) -> str | None:
    """The month of a folder such as ``month=2016_01/batch_id=7``."""
    value = part.split("/", 1)[0].removeprefix("month=")
    return None if value == NULL_FOLDER else unquote(value)


class LayerStore:
    """Layers below one root folder, each partitioned by ``month``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def overwrite_months(
        self, df: DataFrame, layer: str, partition_by: tuple[str, ...] = ("month",), also: Iterable[str] = ()
    ) -> list[str]:
        """Replace the partitions present in ``df`` with its rows; keep all others. Returns the months replaced.

        Months in ``also`` are replaced even if ``df`` has no row of them: they are then empty.
        """
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        self.write_version(df, layer, partition_by, version)
        return self.switch(layer, partition_by, version, also)

    def write_version(self, df: DataFrame, layer: str, partition_by: tuple[str, ...], version: str) -> None:
        """Write ``df`` beside what is read now."""
        with unsorted_writes(df.sparkSession):
            df.write.format(self.fmt).partitionBy(*partition_by).save(f"{self.path(layer)}/version={version}")

    def switch(self, layer: str, partition_by: tuple[str, ...], version: str, also: Iterable[str] = ()) -> list[str]:
        """Read the partitions of ``version`` from now on."""
        written = self._load(f"{self.path(layer)}/version={version}")
        # The folders are known from the listing that every read starts with: no row is read.
        files = [] if written is None else written.inputFiles()
        parts = sorted({unquote(f).split(f"version={version}/", 1)[1].rsplit("/", 1)[0] for f in files})
        rows = [(month_of(p), p, version, False) for p in parts]
        rows += [(m, f"month={m}", version, True) for m in sorted(set(also) - {r[0] for r in rows})]
        if rows:
            records = self.spark.createDataFrame(rows, "month string, part string, version string, empty boolean")
            records.coalesce(1).write.mode("append").parquet(f"{self.path(layer)}.current")
        return sorted({r[0] for r in rows}, key=str)

    def _load(self, *paths: str, base: str | None = None) -> DataFrame | None:
        reader = self.spark.read.format(self.fmt)
        try:
            return (reader.option("basePath", base) if base else reader).load(list(paths))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def read(self, layer: str, months: Iterable[str] | None = None) -> DataFrame | None:
        """The layer, or only ``months`` of it (only their folders are read); None if there are none."""
        try:
            records = self.spark.read.parquet(f"{self.path(layer)}.current")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise
        if months is not None:
            records = records.where(F.col("month").isin(list(months)))
        latest = records.groupBy("part").agg(F.max(F.struct("version", "empty")).alias("now"))
        paths = [f"{self.path(layer)}/version={r.now.version}/{r.part}" for r in latest.collect() if not r.now.empty]
        found = self._load(*sorted(paths), base=self.path(layer)) if paths else None
        return None if found is None else found.drop("version")

    def months(self, layer: str) -> DataFrame:
        """Distinct months stored in a layer, as a one-column DataFrame."""
        df = self.read(layer)
        if df is None:
            return self.spark.createDataFrame([], "month string")
        return df.select("month").distinct()

    def has_month(self, layer: str, month: str) -> bool:
        df = self.read(layer, [month])
        return df is not None and not df.isEmpty()


def scan_month(store: LayerStore, layer: str, month: str) -> DataFrame:
    """One month of a layer; FileNotFoundError if the layer has no rows for it."""
    df = store.read(layer, [month])
    if df is None or df.isEmpty():
        raise FileNotFoundError(f"layer {layer} has no month {month} under {store.root}")
    return df
