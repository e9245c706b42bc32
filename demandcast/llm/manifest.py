"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

The rows of each tree (a source, say) are leaves in a fixed order. Runs of
``FAN_OUT`` neighbours are hashed into one node, level by level, until one node
is left, the tree's root. The trees' roots are the leaves of a last tree, whose
root stands for the whole dataset.

A row's proof lists what its own digest must be joined with on every level. No
task walks up the trees for it. Every inner node first holds one step: its
siblings, and its parent as its known ancestor. A join of the table with itself
then appends the ancestor's steps to the node's own and takes over the
ancestor's ancestor, which doubles the distance; a few such joins reach the
root. An ancestor at distance ``d`` is asked for by ``FAN_OUT ** d`` nodes, so
no key grows hot with a large source. Leaves share their run's steps and
therefore travel only once, within their run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.session import stored
from demandcast.sources.tables import read_table

FAN_OUT = 16
_TOP = "^"  # the tree of the trees' roots; other trees' keys are empty or begin with "="
_STEP = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts' UTF-8 bytes, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values, each as its byte count, a colon and its text; ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def recomputed_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["left"], below, step["right"]))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``place`` (from 0) in their ``tree`` and the tree's ``size``.

    A range sort puts the rows in order over all tasks. Each task numbers its
    own, and the counts of the tasks before it, one row per task and tree, are added.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-nodes")
    ordered = ordered.withColumn("task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows")).select(
        "tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")
    )
    return ordered.join(starts, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _runs(nodes: DataFrame, *more: str) -> DataFrame:
    """``tree, place, size, digest`` of the parents, and their children in order (``run``)."""
    run = F.sort_array(F.collect_list(F.struct("place", "digest", *more))).alias("run")
    runs = nodes.groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place"), "size").agg(run)
    joined = digest(F.array_join("run.digest", ""))
    only = F.col("run")[0]["digest"]
    parent = F.when(F.col("size") == 1, only).otherwise(joined)  # a lone node is its tree's root as it is
    return runs.select("tree", "place", F.ceil(F.col("size") / FAN_OUT).alias("size"), parent.alias("digest"), "run", (F.col("size") == 1).alias("lone"))


def _step(run: Column, i: Column) -> Column:
    """What stands left and right of child ``i`` in its run."""
    joined = lambda start, length: F.array_join(F.slice(run["digest"], start, length), "")
    return F.struct(joined(F.lit(1), i).alias("left"), joined(i + 2, F.lit(FAN_OUT)).alias("right"))


def _node(tree: Column, level: int, place: Column) -> Column:
    return F.struct(tree.alias("tree"), F.lit(level).alias("level"), place.cast("bigint").alias("place"))


def _climb(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash ``nodes`` up to their trees' roots: each node's step to its parent, and the roots with their ``level``."""
    steps, roots = [], []
    while True:
        here = F.lit(level).alias("level")
        roots.append(nodes.where("size = 1").select("tree", "digest", here))
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            return steps, reduce(DataFrame.unionByName, roots)
        runs = stored(_runs(nodes), "manifest-level")
        kids = runs.select("tree", F.col("place").alias("parent"), "run", F.posexplode("run").alias("i", "kid"))
        steps.append(kids.select(
            _node(F.col("tree"), level, F.col("kid.place")).alias("node"),
            _node(F.col("tree"), level + 1, F.col("parent")).alias("up"),
            F.array(_step(F.col("run"), F.col("i"))).cast(_STEP).alias("steps"),
            F.lit(None).cast("string").alias("subroot"),
        ))
        nodes, level = runs.select("tree", "place", "size", "digest"), level + 1


def _to_the_root(steps: DataFrame, depth: int) -> DataFrame:
    """Append ancestors' steps, doubling the distance with every join, until all nodes have theirs up to the root."""
    distance = 1
    while distance < depth:
        above = steps.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("further"), F.col("subroot").alias("passed"))
        jumped = steps.where("up is not null").join(above, "up").select(
            "node", F.col("next").alias("up"), F.concat("steps", "further").alias("steps"), F.coalesce("subroot", "passed").alias("subroot")
        )
        steps = stored(jumped.unionByName(steps.where("up is null")), "manifest-steps")
        distance *= 2
    return steps


def proofs(leaves: DataFrame, tree: str, order: str, leaf: str) -> DataFrame:
    """The rows of ``leaves`` as struct ``row``, with ``subroot``, ``root`` and ``proof``.

    Rows with equal values of ``tree`` form a tree (nulls one of their own, the
    first of all), in ascending ``order`` (nulls first, equal values by digest);
    ``leaf`` holds the rows' digests. ``proof`` lists the digests to the left
    and right on every level, as ``recomputed_root`` takes them. Repeated rows
    are leaves of their own. A tree of one leaf has that leaf as its root. No
    rows give no proofs.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    rows = leaves.select(key.alias("tree"), F.col(order).alias("rank"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    runs = stored(_runs(_numbered(rows, "rank", "digest"), "row"), "manifest-leaves")
    steps, roots = _climb(runs.select("tree", "place", "size", "digest"), 1)
    roots = _numbered(stored(roots, "manifest-roots").select("tree", "digest", "level", F.col("tree").alias("of")).withColumn("tree", F.lit(_TOP)), "of")
    roots = stored(roots, "manifest-top")
    last_steps, last = _climb(roots.select("tree", "place", "size", "digest"), 0)
    found = last.first()
    root = F.lit(found.digest if found else None).cast("string")
    # A tree's root is the same node as its leaf in the last tree: a way up without a step.
    bridges = roots.select(
        F.struct(F.col("of").alias("tree"), "level", F.lit(0).cast("bigint").alias("place")).alias("node"),
        _node(F.col("tree"), 0, F.col("place")).alias("up"), F.array().cast(_STEP).alias("steps"), F.col("digest").alias("subroot"),
    )
    top = last.select(_node(F.col("tree"), found.level if found else 0, F.lit(0)).alias("node"))
    end = top.select("node", F.lit(None).cast("struct<tree:string,level:int,place:bigint>").alias("up"), F.array().cast(_STEP).alias("steps"), F.lit(None).cast("string").alias("subroot"))
    known = stored(reduce(DataFrame.unionByName, [*steps, bridges, *last_steps, end]), "manifest-steps")
    ways = _to_the_root(known, len(steps) + len(last_steps) + 2)
    own = F.when(F.col("lone"), F.array().cast(_STEP))
    proven = runs.withColumn("node", _node(F.col("tree"), 1, F.col("place"))).join(ways.select("node", "steps", "subroot"), "node")
    each = F.transform("run", lambda kid, i: F.struct(
        kid["row"].alias("row"), F.concat(F.coalesce(own, F.array(_step(F.col("run"), i)).cast(_STEP)), F.col("steps")).alias("proof")
    ))
    return proven.select("subroot", F.inline(each)).select("row", "subroot", root.alias("root"), "proof")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's leaf, its source's root, the corpus root and the digest of its proof.

    A fifth of the documents, chosen by a checksum of their ids, is checked
    with lower-cased text: ``folded_root`` is what the checked leaf and the proof
    lead to, and ``verified`` tells whether that is the corpus root. A change
    of case is found wherever it changes the text.
    """
    docs = read_table(spark, data_dir, "documents")
    values = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, values(lower))
    leaves = stored(docs.select("doc_id", "source", values(F.col("text")).alias("leaf"), altered.alias("altered")), "leaves")
    proven = proofs(leaves, tree="source", order="doc_id", leaf="leaf").select("row.*", "subroot", "root", "proof")
    folded = proven.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), ""), 256).alias("proof_sha256"),
        recomputed_root(F.coalesce("altered", "leaf"), F.col("proof")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
