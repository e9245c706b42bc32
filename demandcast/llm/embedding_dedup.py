"""Embeddings that are nearly the same, found through binary codes with confidence bounds.

Vectors are turned by fixed random rotations; the signs of the turned
components are their binary code. Runs of code bits (bands) bring similar
vectors into the same cell. Within a cell the code and its stored correction
factor give an unbiased estimate of every inner product, and a bound on its
error; only pairs whose bound reaches the threshold are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.components import components
from demandcast.session import stored
from demandcast.sources.tables import read_table

BANDS = 24
BAND_BITS = 16
TILE = 2048  # vectors of one cell that are compared at once; larger cells are cut into blocks
CONFIDENCE = 5.0  # standard errors that an estimate may be off before a pair is given up


@lru_cache(maxsize=8)
def rotations(dim: int, seed: int = 7) -> np.ndarray:
    """Random orthogonal matrices, stacked, with a row for every code bit of all bands."""
    rng = np.random.default_rng([seed, dim])
    needed = -(-max(dim, BANDS * BAND_BITS) // dim)
    return np.concatenate([np.linalg.qr(rng.standard_normal((dim, dim)))[0] for _ in range(needed)])


def band_codes(vectors: np.ndarray) -> np.ndarray:
    """The sign bits of unit vectors, as one 16-bit number for each band."""
    bits = (vectors @ rotations(vectors.shape[1])[: BANDS * BAND_BITS].T > 0).reshape(len(vectors), BANDS, BAND_BITS)
    return (bits * (1 << np.arange(BAND_BITS))).sum(axis=2).astype(np.uint16)


def _unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Which unit vectors of ``x`` and ``y`` have an inner product of ``least`` or more.

    The code of y is the corner ``s`` of the cube nearest to the rotated y, and
    ``f = <s, y>`` its correction factor: ``<x, s> / f`` estimates ``<x, y>``
    without bias, with an error of about ``sqrt((1 - f*f) / (f*f * (dim - 1)))``.
    """
    dim = x.shape[1]
    turn = rotations(dim)[:dim].T
    turned = y @ turn
    corner = np.where(turned > 0, 1.0, -1.0) / np.sqrt(dim)
    factor = (corner * turned).sum(axis=1)
    error = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factor**2) / (factor**2 * max(1, dim - 1)))
    open_pairs = np.nonzero((x @ turn) @ corner.T / factor + error >= least)
    out = np.zeros((len(x), len(y)), bool)
    for at in range(0, len(open_pairs[0]), 1 << 18):
        i, j = open_pairs[0][at : at + (1 << 18)], open_pairs[1][at : at + (1 << 18)]
        out[i, j] = np.einsum("ij,ij->i", x[i], y[j]) >= least
    return out


def _compare(band: int, left: dict, right: dict | None, least: float) -> Iterator[tuple]:
    """``unit, links, other`` rows of one tile: copies that each vector links with, and one link of its component."""
    other = right or left
    near = linked(left["x"], other["x"], least)
    if right is None:
        np.fill_diagonal(near, False)
    i, j = np.nonzero(near)
    if not len(i):
        return
    # A pair that meets in several bands counts in the first of them.
    first = (left["code"][i, :band] != other["code"][j, :band]).all(axis=1)
    links = np.bincount(i[first], other["copies"][j[first]], len(left["unit"]))
    back = np.bincount(j[first], left["copies"][i[first]], len(other["unit"])) if right else None
    names = np.concatenate([left["unit"], right["unit"]]) if right else left["unit"]
    j = j + (len(left["unit"]) if right else 0)
    total = np.concatenate([links, back]) if right else links
    root = np.arange(len(names))
    while True:  # the smallest position that links lead to
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    some = np.union1d(i, j)
    yield from zip(names[some].tolist(), total[some].astype(np.int64).tolist(), names[root[some]].tolist(), strict=True)


def _tiles(vectors: DataFrame) -> DataFrame:
    """Each vector once for every tile it has company in: cells of up to ``TILE`` vectors, or pairs of blocks of larger ones."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in set(batch.column("dim").to_pylist()):
                part = batch.filter(pa.compute.equal(batch.column("dim"), dim))
                codes = band_codes(_unit(part.column("embedding")))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, BANDS, dtype=np.int32)), pa.array(codes.reshape(-1).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("unit"), part.column("label"), part.column("dim"), lists], ["unit", "label", "dim", "code"])

    codes = vectors.select("unit", "label", "dim", "embedding").mapInArrow(cells, "unit bigint, label string, dim int, code array<int>")
    spread = codes.select("unit", "label", "dim", F.posexplode("code").alias("band", "bits"))
    spread = spread.select("unit", "band", F.xxhash64("label", "dim", "band", "bits").alias("cell"))
    spread = spread.withColumn("members", F.count("*").over(Window.partitionBy("cell"))).where("members > 1")
    blocks = F.ceil(F.col("members") / TILE).cast("int")
    spread = spread.withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("unit"), blocks).cast("int")})
    spread = spread.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return spread.select("unit", "band", "cell", "block", F.least("block", "with").alias("lo"), F.greatest("block", "with").alias("hi"))


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Rows link when their labels are equal and the cosine of their vectors is at
    least ``least``. Vectors that are null, all zero or hold a null, NaN or
    infinity, and rows without a label, link with nothing; vectors of different
    lengths don't link either. Equal vectors are compared once and counted as
    often as they occur. ``component_id`` is the smallest ``vec_id`` that links
    lead to. At a cosine of 0.98 a pair meets in one of the bands with a
    probability above 0.9999, and closer pairs miss more rarely still.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("unit", F.when(sound, F.xxhash64("label", "embedding")))
    units = rows.where("unit is not null").groupBy("unit").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least")
    )
    units = stored(units.withColumn("dim", F.size("embedding")), "vectors")
    tiles = _tiles(units).join(units.select("unit", "embedding", "copies", "dim"), "unit")
    key = ["cell", "lo", "hi"]
    tiles = tiles.repartition(*key).sortWithinPartitions(*key, "block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows_out: list[tuple] = []

        def flush(table: pa.Table) -> None:
            """Compare the whole tiles of ``table``, which is sorted by tile."""
            names = np.stack([table.column(c).to_numpy().astype(np.int64) for c in (*key, "block", "band")], axis=1)
            x_all = {}
            for dim in set(table.column("dim").to_pylist()):
                at = np.flatnonzero(table.column("dim").to_numpy() == dim)
                x = _unit(table.column("embedding").take(pa.array(at)).combine_chunks())
                x_all[dim] = (at, x, band_codes(x))
            unit, copies, dims = (table.column(c).to_numpy() for c in ("unit", "copies", "dim"))
            cuts = np.flatnonzero((names[1:, :3] != names[:-1, :3]).any(axis=1)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(names)], strict=True):
                at, x, code = x_all[dims[lo]]
                p = np.searchsorted(at, np.arange(lo, hi))
                tile = {"unit": unit[lo:hi], "copies": copies[lo:hi], "x": x[p], "code": code[p]}
                mine = names[lo:hi, 3] == names[lo, 1]
                pick = lambda m, t=tile: {k: v[m] for k, v in t.items()}
                two = names[lo, 1] != names[lo, 2]
                if two and mine.all() or two and not mine.any():
                    continue
                rows_out.extend(_compare(int(names[lo, 4]), pick(mine), pick(~mine) if two else None, least))

        def out() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in zip(*rows_out, strict=True)] or [pa.array([], pa.int64())] * 3
            rows_out.clear()
            return pa.RecordBatch.from_arrays(columns, ["unit", "links", "other"])

        for batch in batches:  # a tile may go on in the next batch: keep back the last one
            table = pa.Table.from_batches([*held, batch])
            names = np.stack([table.column(c).to_numpy().astype(np.int64) for c in key], axis=1)
            differs = np.flatnonzero((names != names[-1]).any(axis=1))
            whole = int(differs[-1]) + 1 if len(differs) else 0
            if whole:
                flush(table.slice(0, whole))
                yield out()
            held = table.slice(whole).to_batches()
        if held:
            flush(pa.Table.from_batches(held))
            yield out()

    found = stored(tiles.mapInArrow(compare, "unit bigint, links bigint, other bigint"), "near-vectors")
    joined = components(found.select("unit", "other"))
    links = found.groupBy("unit").agg(F.sum("links").alias("links"))
    placed = units.select("unit", "copies", "least").join(links, "unit", "left").join(joined, F.col("unit") == F.col("node"), "left")
    placed = placed.withColumn("root", F.coalesce("root", "unit"))
    heads = placed.groupBy("root").agg(F.min("least").alias("head"))
    placed = placed.join(heads, "root").select(
        F.col("unit").alias("of"), "head", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    own = rows.select("vec_id", "unit").join(placed, F.col("unit") == F.col("of"), "left")
    component = F.when(F.col("unit").isNull(), F.col("vec_id")).otherwise(F.col("head"))
    return own.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), least=0.98)
