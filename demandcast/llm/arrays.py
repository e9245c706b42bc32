"""Sums of equally long NumPy arrays that tasks make, one small array whatever the number of tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ADDERS = 8


def sums(rows: DataFrame, kind: type) -> DataFrame:
    """``part, data``: the sum of all arrays of ``rows`` (``part int, data binary``) that have the same ``part``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("data"), strict=True):
                found[part] = found.get(part, 0) + np.frombuffer(data.as_buffer(), kind)
        data = pa.array([x.tobytes() for x in found.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), data], ["part", "data"])

    schema = "part int, data binary"
    return rows.select("part", "data").repartition(ADDERS).mapInArrow(add, schema).repartition(1).mapInArrow(add, schema)


def summed(rows: DataFrame, kind: type) -> dict[int, np.ndarray]:
    """The arrays of ``sums`` by their ``part``."""
    return {row.part: np.frombuffer(row.data, kind) for row in sums(rows, kind).toLocalIterator()}
