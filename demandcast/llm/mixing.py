"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a share of all words by its weight. A source below its share
repeats its documents, above it leaves some out: each document is taken a whole
number of times, plus once more with the probability that is left over. The
cube method makes these last choices together: it moves the probabilities of a
few documents at a time, along directions that change neither the expected
number of documents nor that of words, until all but a few are 0 or 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.session import stored
from demandcast.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST = 3  # times that a document may be taken
GROUP = 5_000  # documents that are balanced together
SPARE = 200  # documents of each group that the landing may still choose from
MERGED = 200  # groups whose open documents are balanced together next


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target``: each source's words and its share of all of them.

    Sources weigh 1, 2, 3, 1, 2, 3, ... in the order of their code points, null
    last. A target stops at ``MOST`` times the source's words; what is over is
    shared out again by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", (place % 3 + 1).cast("double")).withColumn("cap", (MOST * F.col("source_size")).cast("double"))
    # The sources that reach their cap are those with the lowest cap per weight.
    line = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    here, before = line.rowsBetween(0, Window.unboundedFollowing), line.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(here)
    free = weighed.withColumn("level", level).withColumn("below", F.col("cap") < F.col("level") * F.col("weight"))
    shared = F.min(F.when(~F.col("below"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    return free.withColumn("shared", shared).select(
        "source", "source_size", F.when(F.col("below") | F.col("shared").isNull(), F.col("cap")).otherwise(F.col("shared") * F.col("weight")).alias("target")
    )


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move ``chance`` until at most two entries lie between 0 and 1; its sum and its sum weighted by ``size`` stay."""
    p, z, draws = chance.tolist(), size.tolist(), rng.random(len(chance) + 3).tolist()
    open_rows: list[int] = []
    for i in range(len(p)):
        if 0 < p[i] < 1:
            open_rows.append(i)
        if len(open_rows) < 3:
            continue
        a, b, c = open_rows
        u = (z[b] - z[c], z[c] - z[a], z[a] - z[b])  # at right angles to (1, 1, 1) and to the sizes
        if u == (0, 0, 0):
            u = (1, -1, 0)
        up = min((1 - p[k]) / d if d > 0 else p[k] / -d for k, d in zip(open_rows, u, strict=True) if d)
        down = min(p[k] / d if d > 0 else (1 - p[k]) / -d for k, d in zip(open_rows, u, strict=True) if d)
        step = up if draws[i] * (up + down) < down else -down
        for k, d in zip(open_rows, u, strict=True):
            x = p[k] + step * d
            p[k] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        open_rows = [k for k in open_rows if 0 < p[k] < 1]
    return np.array(p)


def _balance(table: pa.Table) -> pa.Table:
    """Balance one group, the longest documents first, but for some of middle length that are left for the landing."""
    table, chance, size, rng = _arranged(table)
    middle = np.arange(len(chance))
    spare = (middle >= len(middle) // 2) & (middle < len(middle) // 2 + SPARE)
    chance[~spare] = flight(chance[~spare], size[~spare], rng)
    return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))


def _land(table: pa.Table) -> pa.Table:
    """Decide what the groups of one source leave open: first the rest of their flights, then the spare documents.

    The words that rounding the rest adds or removes are made up for by the spare ones.
    """
    table, chance, size, rng = _arranged(table)
    times = table.column("times").to_numpy()
    spare = chance == times - np.floor(times)
    rest = flight(chance[~spare], size[~spare], rng)
    chance[~spare] = rng.random(len(rest)) < rest
    owed = (size[~spare] * (rest - chance[~spare])).sum()
    p, z = chance[spare], size[spare]
    for _ in range(8):  # an entry that reaches 0 or 1 leaves its part to the others
        room = z * ((p < 1) if owed > 0 else (p > 0))
        if abs(owed) < 1 or not room.sum():
            break
        moved = np.clip(p + owed / room.sum() * (room > 0), 0, 1)
        owed -= (z * (moved - p)).sum()
        p = moved
    p = flight(p, z, rng)
    chance[spare] = rng.random(len(p)) < p
    return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))


def _arranged(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.random.Generator]:
    """A group in a fixed order, with random numbers that depend on its rows alone."""
    size, tie = table.column("size").to_numpy(), table.column("tie").to_numpy()
    order = np.lexsort((tie, -size))
    table = table.take(pa.array(order))
    rng = np.random.default_rng([len(order), int(tie[order[0]]) & 0xFFFFFFFF])
    return table, table.column("chance").to_numpy().copy(), size[order].astype(np.float64), rng


def balanced_copies(rows: DataFrame) -> DataFrame:
    """``rows`` (``source``, ``size``, and any others but ``chance``) with ``source_size``, ``target`` and ``copies``.

    ``copies`` is 0 to 3: how often the mix takes the row. The words taken from
    a source come within a few documents of its target. Rows with the same
    values are told apart by nothing, so reruns agree. A null source is a
    source of its own; rows without words follow their source's probability.
    Groups of ``GROUP`` documents are balanced first. What they leave open, a
    bounded number of documents each, is balanced again for ``MERGED`` groups at a
    time until so few groups of a source are left that one task can decide the rest.
    """
    names = rows.columns
    rows = stored(rows, "sizes")  # targets, groups and the balancing read them; words are counted once
    targets = source_targets(rows.select("source", "size")).withColumnRenamed("source", "of")
    counted = rows.groupBy("source").agg(F.ceil(F.count("*") / GROUP).alias("groups")).withColumnRenamed("source", "of2")
    plan = targets.join(counted, F.col("of").eqNullSafe(F.col("of2"))).drop("of2")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = placed.withColumns({"times": times, "tie": F.xxhash64(*names)})
    placed = placed.withColumns({"chance": F.col("times") - F.floor("times"), "part": F.pmod("tie", "groups")})
    placed = placed.drop("groups")
    first = stored(placed.groupBy("source", "part").applyInArrow(_balance, placed.schema), "balanced")
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided, left = first.where(~is_open), first.where(is_open)
    groups = (first.agg(F.max("part")).first()[0] or 0) + 1
    while groups > MERGED:
        merged = left.withColumn("part", F.floor(F.col("part") / MERGED))
        again = stored(merged.groupBy("source", "part").applyInArrow(_balance, first.schema), "balanced")
        decided, left = decided.unionByName(again.where(~is_open)), again.where(is_open)
        groups = -(-groups // MERGED)
    landed = left.groupBy("source").applyInArrow(_land, first.schema)
    copies = (F.floor("times") + F.col("chance")).cast("int")
    return decided.unionByName(landed).select(*names, "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source`` and others) as the mix takes them: repeated or left out.

    Equal rows share one decision, which counts for all of them.
    """
    key = F.xxhash64("doc_id", "source", "text")
    units = docs.select(key.alias("row"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    taken = balanced_copies(units.groupBy("row", "source").agg(F.sum("size").alias("size"))).select("row", "copies").where("copies > 0")
    found = docs.withColumn("_row", key).join(taken.toDF("_of", "_copies"), F.col("_row") == F.col("_of"))
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 1, 2, 3 takes."""
    docs = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    taken = balanced_copies(docs.select("doc_id", "source", size.alias("size")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
