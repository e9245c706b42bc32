"""Targets against a plain version, and balancing that takes several rounds of merged groups."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from demandcast.llm import mixing


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share all words by weight; take what is over from capped sources and share it again, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    capped: set[str | None] = set()
    while True:
        free = [s for s in order if s not in capped]
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        shares = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if shares[s] > 3 * sizes[s]}
        if not above:
            return shares | {s: 3.0 * sizes[s] for s in capped}
        capped |= above


def test_targets_equal_plain_ones(spark):
    for sizes in ({"a": 10, "b": 1000, "B": 3, "é": 400, None: 7}, {"x": 5}, {"a": 100, "b": 100, "c": 1, "d": 0}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
        found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
        want = plain_targets(sizes)
        assert found.keys() == want.keys() and all(math.isclose(found[s], want[s], abs_tol=1e-6) for s in want)


def test_many_groups_are_merged_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 500)
    monkeypatch.setattr(mixing, "MERGED", 4)
    source = F.when(F.col("id") % 10 == 0, "small").otherwise("large")
    rows = spark.range(12_000).select("id", source.alias("source"), (F.pmod(F.xxhash64("id"), F.lit(90)) + 10).alias("size"))
    taken = mixing.balanced_copies(rows)
    assert taken.select("id").distinct().count() == taken.count() == 12_000
    for r in taken.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("words"), F.max("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.words - r.target) <= 300 and r.most <= 3
