"""Vectors as short codes: every part of a vector is replaced by the nearest entry of a small codebook.

Vectors are cut into equal parts, and each part position learns its own
codebook: assign all parts to their nearest entries, replace each entry by the
mean of its parts, repeat. All arithmetic is on integers, so results are exact
and don't depend on how the rows are spread.

The parts are stored once, in the order of a Hilbert curve, so that neighbours
in a block lie close together. A block keeps the smallest box around its parts
and their sum. In each round the distances between a box and the entries leave
only a few entries that can be nearest to anything in the box. If one is left,
the block's sum is added to it unread; otherwise the few are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.session import stored
from demandcast.sources.tables import read_table

BLOCK = 64  # parts in a block
EXACT = 1 << 26  # up to this size squared distances fit 64 bits; larger components are compared as Python integers


@dataclass
class Codes:
    """Codes of all vectors, and the codebooks by part position, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order in which a Hilbert curve passes the rows of ``points``."""
    n, dims = points.shape
    used = min(dims, 62)
    bits = max(1, min(10, 62 // used))
    x = points[:, :used].astype(float)
    low, span = x.min(axis=0), np.ptp(x, axis=0)
    x = ((x - low) / np.where(span > 0, span, 1) * ((1 << bits) - 1)).astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):  # turn each cell so that the curve enters where it left the last one
        below = (1 << bit) - 1
        for axis in x:
            high = (axis >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swap)
            axis ^= swap
    for i in range(1, used):
        x[i] ^= x[i - 1]
    flip = np.zeros(n, np.int64)
    for bit in range(1, bits):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros(n, np.int64)
    for bit in reversed(range(bits)):
        for axis in x:
            key = key << 1 | (axis >> bit) & 1
    return np.argsort(key, kind="stable")


@dataclass
class _Part:
    """One part position of a chunk of vectors: components in curve order, and each block's box and sum."""

    order: np.ndarray
    x: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> _Part:
        order = hilbert_order(x)
        x = x[order]
        starts = np.arange(0, len(x), BLOCK)
        return cls(order.astype(np.int64), x, *(f.reduceat(x, starts, axis=0) for f in (np.minimum, np.maximum, np.add)))

    def to_bytes(self) -> bytes:
        return b"".join(np.ascontiguousarray(a, np.int64).tobytes() for a in (self.order, self.x, self.low, self.high, self.total))

    @classmethod
    def from_bytes(cls, data: bytes, n: int) -> _Part:
        flat, blocks = np.frombuffer(data, np.int64), -(-n // BLOCK)
        dims = (len(flat) - n) // (n + 3 * blocks)
        cuts = np.cumsum([n, n * dims, blocks * dims, blocks * dims])
        order, *rest = np.split(flat, cuts)
        return cls(order, *(a.reshape(-1, dims) for a in rest))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block, which entries may be nearest to one of its parts (ties included)."""
        low, high = self.low[:, None] - entries, entries - self.high[:, None]
        zero = low * 0
        nearest = (np.maximum(np.maximum(low, high), zero) ** 2).sum(axis=2)
        farthest = (np.maximum(abs(low), abs(high)) ** 2).sum(axis=2)
        return nearest <= farthest.min(axis=1)[:, None]

    def compared(self, entries: np.ndarray, blocks: np.ndarray, shortlists: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts in ``blocks`` (positions), their nearest entries and squared distances."""
        block = np.arange(len(self.x)) // BLOCK
        at = np.flatnonzero(blocks[block])
        x, listed = self.x[at].astype(entries.dtype), shortlists[block[at]]
        best, code = np.full(len(at), -1, entries.dtype), np.zeros(len(at), np.int64)
        for k, entry in enumerate(entries):
            some = np.flatnonzero(listed[:, k])
            distance = ((x[some] - entry) ** 2).sum(axis=1)
            closer = (best[some] < 0) | (distance < best[some])
            best[some[closer]], code[some[closer]] = distance[closer], k
        return at, code, best


def _fitting_type(part: _Part, entries: np.ndarray) -> tuple[_Part, np.ndarray]:
    """Python integers instead of 64-bit ones where squares might not fit."""
    if max(abs(part.low).max(), abs(part.high).max(), abs(entries).max()) <= EXACT:
        return part, entries
    return _Part(part.order, *(a.astype(object) for a in (part.x, part.low, part.high, part.total))), entries.astype(object)


def _chunks(rows: DataFrame, keep: list[str], parts: int, dims: int) -> DataFrame:
    """One row per Arrow batch of vectors: the kept columns as lists, and the parts by position."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            lists, column = pa.array([0, n], pa.int32()), batch.column("whole")
            if len(column.flatten()) != n * dims or (pa.compute.list_value_length(column).to_numpy() != dims).any():
                raise ValueError(f"vectors differ in length: {dims} components expected")
            x = column.flatten().to_numpy().reshape(n, parts, dims // parts)
            data = pa.array([[_Part.of(x[:, j]).to_bytes() for j in range(parts)]], pa.list_(pa.binary()))
            kept = [pa.ListArray.from_arrays(lists, batch.column(c)) for c in keep]
            yield pa.RecordBatch.from_arrays([*kept, data], [*keep, "data"])

    fields = [T.StructField(c, T.ArrayType(rows.schema[c].dataType)) for c in keep]
    schema = T.StructType([*fields, T.StructField("data", T.ArrayType(T.BinaryType()))])
    return stored(rows.select(*keep, "whole").mapInArrow(pack, schema), "vector-blocks")


def _next_codebooks(chunks: DataFrame, books: np.ndarray, size: str) -> np.ndarray:
    """The entries' means over all parts nearest to them; entries without parts stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, object), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for n, data in zip(batch.column("n").to_pylist(), batch.column("data").to_pylist(), strict=True):
                for j, blob in enumerate(data):
                    part, entries = _fitting_type(_Part.from_bytes(blob, n), books[j])
                    lists = part.shortlists(entries)
                    sure = lists.sum(axis=1) == 1
                    lengths = np.minimum(BLOCK, n - BLOCK * np.arange(len(sure)))
                    only = lists.argmax(axis=1)
                    at, code, _ = part.compared(entries, ~sure, lists)
                    for k in range(len(entries)):
                        whole, single = sure & (only == k), at[code == k]
                        sums[j, k] += part.total[whole].sum(axis=0) + part.x[single].sum(axis=0)
                        counts[j, k] += lengths[whole].sum() + len(single)
        j, k, i = (a.reshape(-1) for a in np.indices(books.shape))
        columns = [pa.array(a, pa.int32()) for a in (j, k, i)] + [pa.array(sums.reshape(-1).tolist(), pa.int64()), pa.array(counts[j, k])]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "i", "total", "n"])

    found = chunks.select(F.size(size).alias("n"), "data").mapInArrow(add, "part int, entry int, i int, total bigint, n bigint")
    means = found.groupBy("part", "entry", "i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    books = books.copy()
    for r in means.where("n > 0").collect():  # one row for each component of the codebooks
        books[r.part, r.entry, r.i] = int(r.total) // r.n
    return books


def _coded(chunks: DataFrame, keep: list[str], books: np.ndarray) -> DataFrame:
    """The kept columns of every vector with its ``code`` and ``error``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                kept = [batch.column(c).slice(row, 1).flatten() for c in keep]
                n = len(kept[0])
                codes, errors = np.zeros((n, len(books)), np.uint8), np.zeros(n, object)
                for j, blob in enumerate(batch.column("data")[row].as_py()):
                    part, entries = _fitting_type(_Part.from_bytes(blob, n), books[j])
                    lists = part.shortlists(entries)
                    at, code, distance = part.compared(entries, np.ones(len(lists), bool), lists)
                    codes[part.order[at], j] = code
                    errors[part.order[at]] += distance
                text, width = codes.tobytes().hex(), 2 * len(books)
                out = [pa.array([text[i : i + width] for i in range(0, n * width, width)]), pa.array(errors.tolist(), pa.int64())]
                yield pa.RecordBatch.from_arrays([*kept, *out], [*keep, "code", "error"])

    fields = [T.StructField(c, chunks.schema[c].dataType.elementType) for c in keep]
    schema = T.StructType([*fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return chunks.mapInArrow(assign, schema)


def compress(
    vectors: DataFrame, vector: str, order: str, keep: tuple[str, ...] = (), parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> Codes:
    """``order`` and the ``keep`` columns of every vector with its ``code`` and ``error``, and the codebooks.

    Components count as ``floor(scale * x)``. Codebooks start from the vectors
    first in ``order`` (equal ones by their components); with fewer than
    ``entries`` vectors they have as many entries as there are vectors. Of
    equally near entries the first is taken. ``code`` has two hexadecimal digits
    for each part, ``error`` is the squared distance to the coded vector.

    Vectors that are null or empty or hold null, NaN or infinite components are
    left out; repeated rows are coded each. All other vectors must have the
    same length, a multiple of ``parts``, or ValueError is raised. Sums and
    errors beyond 64 bits are an error, too.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    exact = F.col(vector).cast("array<double>")
    rows = vectors.where((F.size(vector) > 0) & F.forall(exact, finite))
    rows = rows.withColumn("whole", F.transform(exact, lambda x: F.floor(x * F.lit(float(scale)))))
    names = [order, *(c for c in keep if c != order)]
    rows = rows.select(*[F.col(c).alias(f"kept{i}") for i, c in enumerate(names)], "whole")
    inner = rows.columns[:-1]
    first = [r.whole for r in rows.orderBy(inner[0], "whole").select("whole").limit(entries).collect()]
    dims = len(first[0]) if first else parts
    if dims % parts or any(len(x) != dims for x in first):
        raise ValueError(f"vectors need one length, a multiple of {parts}")
    books = np.array(first, np.int64).reshape(-1, parts, dims // parts).swapaxes(0, 1)
    if not first:
        empty = rows.select(*inner, F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"))
        return Codes(empty.toDF(*names, "code", "error"), books)
    chunks = _chunks(rows, inner, parts, dims)
    for _ in range(rounds):
        books = _next_codebooks(chunks, books, inner[0])
    return Codes(stored(_coded(chunks, inner, books), "vector-codes").toDF(*names, "code", "error"), books)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, its label's total error and the digest of the codebooks."""
    found = compress(read_table(spark, data_dir, "embeddings"), vector="embedding", order="vec_id", keep=("label",))
    totals = found.rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    books = F.sha2(F.lit(",".join(map(str, found.codebooks.reshape(-1).tolist()))), 256)
    return found.rows.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", books.alias("codebooks_sha256")
    )
