"""Exact top-k search by inner product over an impact-ordered index.

The index holds integer vectors in blocks. Within a block, postings (component,
value, vector) are split into segments of falling magnitude: the impact that a
posting can have on a score. A search adds up one segment after the other and
bounds what the segments still to come can change. It stops once that proves
that few vectors can be among the best, and scores those exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.session import stored
from demandcast.sources.tables import read_table

BLOCK = 8192  # vectors of an index block
QUERIES = 512  # queries that are searched together
FEW = 0.05  # share of a block that is scored exactly rather than bounded further


def segments(x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Postings of ``x`` by falling magnitude, a factor of two at a time, and the norms of what is left."""
    size = np.abs(x)
    top = int(size.max(initial=0)).bit_length()
    above = np.inf
    for bit in range(top - 1, -1, -1):
        low = 1 << bit if bit > max(0, top - 4) else 1
        here = (size >= low) & (size < above)
        above = low
        if here.any():
            left = np.where(size < low, x, 0).astype(np.float64)
            yield np.where(here, x, 0), np.sqrt((left * left).sum(axis=1))
        if low == 1:
            return


def best(queries: np.ndarray, own: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its best ``k`` rows of ``x`` and their exact scores; ties go to the smaller id.

    ``own``: the query's own row in ``x``, which is no candidate, or -1.
    """
    most = np.abs(queries).sum(axis=1).max(initial=0) * float(np.abs(x).max(initial=0))
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    q = queries.astype(kind)
    norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    ruled_out = np.zeros((len(q), len(x)), bool)
    ruled_out[np.flatnonzero(own >= 0), own[own >= 0]] = True
    k = min(k, len(x))
    so_far = np.zeros((len(q), len(x)), kind)
    maybe = ~ruled_out
    for part, rest in segments(x):
        so_far += q @ part.astype(kind).T
        slack = norms[:, None] * rest[None, :] * (1 + 1e-6)
        low = np.where(ruled_out, -np.inf, so_far - slack)
        sure = np.partition(low, len(x) - k, axis=1)[:, len(x) - k]
        maybe = ~ruled_out & (so_far + slack >= sure[:, None])
        if maybe.sum() <= FEW * maybe.size:
            break
    whole = x.astype(np.int64)
    for i in range(len(q)):
        at = np.flatnonzero(maybe[i])
        scores = (whole[at].astype(kind) @ q[i]).astype(np.int64)
        order = np.lexsort((ids[at], -scores))[:k]
        yield i, at[order], scores[order]


def _index(vectors: DataFrame, scale: float) -> DataFrame:
    """Blocks of the index: ``block, dim, ids, x``, the integer vectors laid end to end."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        task, made = TaskContext.get().partitionId(), 0

        def block(dim: int) -> pa.RecordBatch:
            nonlocal made
            ids, x = (np.concatenate(c) for c in zip(*held.pop(dim), strict=True))
            made += 1
            columns = [[(task << 32) + made], [dim], [ids.tobytes()], [x.tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)], ["block", "dim", "ids", "x"])

        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims).tolist():
                part = batch.filter(pa.array(dims == dim))
                x = np.floor(scale * part.column("embedding").flatten().to_numpy().reshape(-1, dim)).astype(np.int64)
                ids = part.column("vec_id").to_numpy()
                for at in range(0, len(x), BLOCK):
                    held.setdefault(dim, []).append((ids[at : at + BLOCK], x[at : at + BLOCK]))
                    if sum(len(i) for i, _ in held[dim]) >= BLOCK:
                        yield block(dim)
        for dim in list(held):
            yield block(dim)

    return vectors.mapInArrow(pack, "block bigint, dim bigint, ids binary, x binary")


def top_k(vectors: DataFrame, every: int = 20, k: int = 20, scale: float = 64.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best matches of every query among all other rows.

    Components are turned into ``floor(scale * x)``; a score is the inner
    product of two such vectors. Queries are the rows whose ``vec_id`` is
    divisible by ``every``; a row never matches itself, but matches its exact
    repeats, and a repeated query is answered once for each row. Ties go to the
    smaller ``vec_id``. Vectors that are null, empty or hold a null, NaN or
    infinity take no part, nor do rows without a ``vec_id``; vectors of
    different lengths don't match. Fewer than ``k`` candidates are all returned.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
    index = stored(_index(rows.withColumn("dim", F.size("embedding")).coalesce(_tasks(vectors)), scale), "impact-index")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                at = np.flatnonzero(ids % every == 0)
                x = np.frombuffer(row["x"], np.int64).reshape(len(ids), -1)
                for part in (at[i : i + QUERIES] for i in range(0, len(at), QUERIES)):
                    columns = [[row["block"]], [row["dim"]], [part.astype(np.int64).tobytes()], [ids[part].tobytes()], [x[part].tobytes()]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["home", "dim", "own", "asked", "q"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, own, asked = (np.frombuffer(row[c], np.int64) for c in ("ids", "own", "asked"))
                x, q = (np.frombuffer(row[c], np.int64).reshape(-1, row["dim"]) for c in ("x", "q"))
                found = list(best(q, own if row["home"] == row["block"] else np.full(len(q), -1), x, ids, k))
                n = [len(at) for _, at, _ in found]
                columns = [
                    np.full(sum(n), row["home"]), np.repeat(own, n), np.repeat(asked, n),
                    np.concatenate([ids[at] for _, at, _ in found]), np.concatenate([s for _, _, s in found]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["home", "own", "query_id", "vec_id", "score"])

    # Every block of queries meets every block of the index: each pair is a task's work of fixed size.
    blocks = index.select("block", "dim").distinct().withColumnRenamed("block", "at")
    asked = stored(index.mapInArrow(ask, "home bigint, dim bigint, own binary, asked binary, q binary"), "queries")
    pairs = asked.join(blocks, "dim").repartition("at", "home").join(index.drop("dim"), F.col("at") == F.col("block")).drop("at")
    found = pairs.mapInArrow(search, "home bigint, own bigint, query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("home", "own").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _tasks(vectors: DataFrame) -> int:
    """So few tasks that their index blocks fill up."""
    return max(1, -(-vectors.count() // BLOCK))


def search_every_twentieth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k(read_table(spark, data_dir, "embeddings"))
