"""The language model against plain counts, and its seatings by their laws."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from demandcast.llm.language_model import score_texts, seated


def test_counts_and_base_score_equal_plain_ones_on_any_partitioning(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "Ab", "aB"]
    rows = [(i, " \t".join(rng.choices(words, k=rng.randrange(40))), i % 7 == 2) for i in range(120)]
    rows += [(200, None, False), (201, "", True), (202, "w1 never-seen", True), (203, "w1 w2 " * 3000, False)]
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]
    seen = Counter(t for _, text, held_out in rows if not held_out for t in tokens(text))
    total, distinct = sum(seen.values()), len(seen)
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = {r.doc_id: r for r in score_texts(docs.repartition(1)).collect()}
    for i, text, _ in rows:
        mine = tokens(text)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(mine), sum(seen[t] > 0 for t in mine), total)
        assert math.isclose(found[i].base_score, sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in mine), rel_tol=1e-9)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r.doc_id: r.score for r in score_texts(docs.repartition(5)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert all(math.isclose(again[i], found[i].score, rel_tol=1e-5) for i in again)


def test_tables_grow_with_customers():
    customers = np.repeat([0, 1, 2, 50, 5_000, 500_000], 200)
    tables = seated(customers, np.full(len(customers), 2.0), 0.5, np.random.default_rng(3)).reshape(6, 200)
    assert (tables[0] == 0).all() and (tables[1] == 1).all() and set(tables[2]) == {1, 2}
    means = tables.mean(axis=1)
    assert all(low < high for low, high in zip(means, means[1:]))


def test_groups_of_customers_seat_like_single_ones():
    rng = np.random.default_rng(4)
    plain = []
    for _ in range(400):
        tables = 1
        for here in range(1, 300):
            tables += rng.random() < 3.0 / (3.0 + here - 0.6 * tables)
        plain.append(tables)
    quick = seated(np.full(400, 300), np.full(400, 3.0), 0.6, rng)
    assert abs(np.mean(plain) - quick.mean()) < 0.08 * np.mean(plain)
