"""Documents that share most of their word n-grams, found by a grouped prefix join.

Shingles are put in one order for all documents, rarest first. If two documents
are similar enough, their first few shingles (their prefixes) have one in
common. Documents with the same prefix and size form a group; groups that share
a prefix shingle are candidates, and their members are compared in full.

Only the components are wanted, so pairs that are already connected need no
comparison: each group is first compared with the most typical group of each
of its shingles, and all remaining candidate pairs only between the components
that this leaves. Large groups of near copies then cost a few comparisons per
document, and no link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.arrays import sums
from demandcast.llm.components import components
from demandcast.llm.words import find_words, mix, shingles, slices
from demandcast.session import stored
from demandcast.sources.tables import read_table

SLOTS = 1 << 21  # counters of the shingle order; two shingles in one slot share a rank
BROADCAST_IDS = 1_000_000
BITS = 512  # of a set's parity sketch


def _shingle_order(texts: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each slot are, on a scale of 256 steps: 2 MB whatever the input.

    The order only has to be the same for all documents, so sharing slots or
    steps costs some pruning and no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, np.uint32)
        for batch in slices(batches, "text"):
            _, found = shingles(find_words(batch.column("text")), size)
            seen += np.bincount((found % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([seen.tobytes()], pa.binary())], ["part", "data"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = [np.minimum(255, np.rint(8 * np.log2(1.0 + np.frombuffer(x.as_buffer(), np.uint32)))) for x in batch.column("data")]
            yield pa.RecordBatch.from_arrays([pa.array([x.astype(np.uint8).tobytes() for x in steps], pa.binary())], ["data"])

    ranks = sums(texts.mapInArrow(count, "part int, data binary"), np.uint32).mapInArrow(rank, "data binary")
    return np.frombuffer(ranks.first().data, np.uint8)


def _set_hash(items: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash per non-empty run of ``items``, whatever the order within it."""
    return mix(np.add.reduceat(mix(items), starts) + sizes.astype(np.uint64)).view(np.int64)


def _parity(text: np.ndarray, items: np.ndarray, n_texts: int) -> pa.Array:
    """For each set, which of ``BITS`` slots hold an odd number of its items.

    Two sets differ in at least as many items as their sketches differ in bits.
    """
    slot = ((items >> np.uint64(24)) % np.uint64(BITS)).astype(np.int64)
    odd = np.bincount(text * BITS + slot, minlength=n_texts * BITS).astype(np.uint8) & 1
    words = np.packbits(odd.reshape(n_texts, BITS), axis=1).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, words.size + 1, BITS // 64, dtype=np.int32)), pa.array(words.reshape(-1)))


def _may_match(x: str, y: str, n: str, m: str, percent: int) -> Column:
    """Whether sets with sketches ``x`` and ``y`` and sizes ``n`` and ``m`` can be similar enough."""
    differ = sum((F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(BITS // 64)), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (F.col(n) + F.col(m))


def _needed(sizes, percent: int):
    """Shingles that a document of ``sizes`` shares at least with any similar one."""
    return -(-sizes * percent // 100)


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n, unit, grp, prefix, bits``: the set's size and hash, its group, first shingles and sketch."""
    order = docs.sparkSession.sparkContext.broadcast(_shingle_order(docs.select("text"), size))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, found = shingles(find_words(batch.column("text")), size)
            by_rank = np.lexsort((found, order.value[(found % np.uint64(SLOTS)).astype(np.int64)], text))
            found = found[by_rank]
            n = np.bincount(text, minlength=batch.num_rows)
            some, starts = n > 0, np.cumsum(n) - n
            length = np.where(some, n - _needed(n, percent) + 1, 0)
            place = np.arange(len(found)) - starts[text]
            first = found[place < length[text]]
            unit, grp = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
            if some.any():
                unit[some] = _set_hash(found, starts[some], n[some])
                grp[some] = _set_hash(first, (np.cumsum(length) - length)[some], n[some])
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(offsets), pa.array(first.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(unit), pa.array(grp), prefix, _parity(text, found, len(n))],
                ["doc_id", "n", "unit", "grp", "prefix", "bits"],
            )

    found = docs.mapInArrow(cut, "doc_id bigint, n bigint, unit bigint, grp bigint, prefix array<bigint>, bits array<bigint>")
    found = stored(found, "prefixes")
    order.destroy()
    return found


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``unit, items``: the whole shingle sets of ``wanted`` (``unit`` and the ``doc_id`` of one holder)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, found = shingles(find_words(batch.column("text")), size)
            n = np.bincount(text, minlength=batch.num_rows)
            some, starts = n > 0, np.cumsum(n) - n
            if some.any():
                items = pa.ListArray.from_arrays(
                    pa.array(np.append(starts[some], len(found)).astype(np.int32)), pa.array(found.view(np.int64))
                )
                yield pa.RecordBatch.from_arrays([pa.array(_set_hash(found, starts[some], n[some])), items], ["unit", "items"])

    ids = wanted.select(F.col("doc_id").alias("id"))
    ids = F.broadcast(ids) if wanted.count() <= BROADCAST_IDS else ids
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
    found = texts.mapInArrow(build, "unit bigint, items array<bigint>")
    return found.join(wanted.select("unit"), "unit", "left_semi").dropDuplicates(["unit"])


def _links(docs: DataFrame, units: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of units that are similar enough, by their whole sets; sketches rule out most others first."""
    x, y = (units.select(F.col("unit").alias(u), F.col("n").alias(n), F.col("bits").alias(b)) for u, n, b in (("a", "n", "x"), ("b", "m", "y")))
    pairs = stored(pairs.join(x, "a").join(y, ["b"]).where(_may_match("x", "y", "n", "m", percent)).select("a", "b"), "pairs")
    named = pairs.select("a").union(pairs.select("b")).distinct().toDF("unit")
    wanted = stored(units.join(named, "unit", "left_semi").select("unit", "doc_id"), "wanted")
    sets = stored(_sets(docs, wanted, size), "shingle-sets")
    left = sets.select(F.col("unit").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("unit").alias("b"), F.col("items").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("both"), (F.size("x") + F.size("y")).alias("sum"))
    return compared.where(100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select("a", "b")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("a", "b").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def jaccard_classes(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, unit, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``percent`` hundredths; ``component_id``
    is the smallest ``doc_id`` that links lead to, the own included. Equal sets
    have the same ``unit``. A text of fewer words is one shingle; an empty or
    null text has none and links with nothing. Null ids take part; a component
    of null ids only has a null id. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = _prefixes(docs, size, percent)
    full = rows.where("n > 0")
    units = full.groupBy("unit").agg(F.min("grp").alias("grp"), F.min("doc_id").alias("doc_id"), F.min("n").alias("n"), F.first("bits").alias("bits"))
    units = stored(units, "units")

    groups = full.groupBy("grp").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    tokens = groups.select("grp", "n", F.posexplode("prefix").alias("place", "token"))
    per_token = tokens.withColumn("holders", F.count("*").over(Window.partitionBy("token"))).where("holders > 1")
    postings = stored(per_token, "postings")

    # First pass: each group against the most typical group of its tokens, and its neighbour there.
    typical = postings.groupBy("grp").agg(F.sum("holders").alias("support"))
    line = Window.partitionBy("token").orderBy(F.desc("support"), "grp")
    near = postings.join(typical, "grp").select(
        "grp", "n", F.first(F.struct("grp", "n")).over(line).alias("top"), F.lag(F.struct("grp", "n")).over(line).alias("next")
    )
    near = near.select("grp", "n", F.explode(F.array("top", "next")).alias("other")).select("grp", "n", "other.*").toDF("g", "n", "h", "m")
    fits = F.least("n", "m") * 100 >= percent * F.greatest("n", "m")
    near = near.where(fits & (F.col("g") != F.col("h"))).select("g", "h").distinct()
    heads = units.groupBy("grp").agg(F.min("unit").alias("head"))
    members = units.select("grp", "unit", "bits")
    first = near.join(members, F.col("g") == F.col("grp")).drop("grp").join(heads, F.col("h") == F.col("grp")).select("unit", "head")
    first = stored(_ordered(first.union(members.join(heads, "grp").select("unit", "head"))), "first-pairs")
    links = stored(_links(docs, units, first, size, percent), "first-links")
    found = components(links)

    # Second pass: every candidate pair that lies between two components.
    placed = members.join(found, F.col("unit") == F.col("node"), "left").select("grp", "unit", "bits", F.coalesce("root", "unit").alias("root"))
    placed = stored(placed, "placed")
    alone = F.when(F.count("*") == 1, F.first("bits"))  # a sketch speaks for a group of one set
    spans = placed.groupBy("grp").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), alone.alias("bits"))
    token = Window.partitionBy("token")
    mixed = postings.join(spans, "grp").withColumns({"least": F.min("lo").over(token), "most": F.max("hi").over(token)})
    mixed = mixed.where("least < most").select("token", "place", "grp", "n", "lo", "hi", "bits")  # still dealt by token, as the join needs it
    # Of two similar sets the smaller shares one of even fewer first shingles with the other's prefix.
    early = lambda place, n: F.col(place) <= F.col(n) - F.ceil(F.col(n) * 2 * percent / (100 + percent))
    meet = mixed.join(
        mixed.select(*(F.col(c).alias(f"{c}2") for c in mixed.columns)),
        (F.col("token") == F.col("token2")) & (F.col("grp") < F.col("grp2")) & (F.least("lo", "lo2") < F.greatest("hi", "hi2"))
        & (F.least("n", "n2") * 100 >= percent * F.greatest("n", "n2"))
        & F.when(F.col("n") >= F.col("n2"), early("place2", "n2")).otherwise(early("place", "n"))
        & F.coalesce(_may_match("bits", "bits2", "n", "n2", percent), F.lit(True)),
    ).select("grp", "grp2").distinct()
    meet = meet.union(spans.where("lo < hi").select("grp", "grp"))
    second = (
        meet.join(placed.select("grp", F.col("unit").alias("a"), "root"), "grp").join(placed.select(F.col("grp").alias("grp2"), F.col("unit").alias("b"), F.col("root").alias("root2")), "grp2").where("root <> root2").select("a", "b")
    )
    second = stored(_ordered(second).join(first, ["a", "b"], "left_anti"), "second-pairs")
    more = second if second.isEmpty() else stored(_links(docs, units, second, size, percent), "second-links")
    found = found if more.isEmpty() else components(found.union(more))

    own = rows.select("doc_id", "n", "unit").join(found, F.col("unit") == F.col("node"), "left")
    own = own.select("doc_id", "n", "unit", F.coalesce("root", "unit").alias("root"))
    least = own.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("least")).withColumnRenamed("root", "of")
    return own.join(least, (F.col("root") == F.col("of")) & (F.col("n") > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), "unit", F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_per_class(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component of ``jaccard_classes``; texts without words all stay.

    The document with the smallest ``doc_id`` stays, with all its columns. Where
    several rows have that id, one row of each distinct text stays.
    """
    found = stored(jaccard_classes(docs, size, percent), "classes")
    stays = (F.col("n_shingles") == 0) | F.col("doc_id").eqNullSafe(F.col("component_id"))
    per_id = stored(found.groupBy(F.col("doc_id").alias("id")).agg(F.max(stays).alias("stays"), F.count("*").alias("rows")), "ids")
    gone, repeated = per_id.where("not stays").select("id"), per_id.where("stays and rows > 1").select("id")
    same = lambda ids: docs["doc_id"].eqNullSafe(ids["id"])
    small = lambda ids: F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    kept = docs.join(small(gone), same(gone), "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(small(repeated), same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(small(repeated), same(repeated), "left_anti").unionByName(once)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of 4-word shingles are at least 85% alike."""
    found = jaccard_classes(read_table(spark, data_dir, "documents"), size=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")
