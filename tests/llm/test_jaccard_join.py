"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from demandcast.llm import components as stars
from demandcast.llm.jaccard_join import SLOTS, _shingle_order, jaccard_classes, keep_one_per_class


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = [shingle_set(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def invented_texts():
    """Groups of edited copies, shared passages, exact repeats and odd texts, all made up."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(50)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(20, 150))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(passage + [word() for _ in range(30)]))
    return [*texts, *texts[:5], None, "", " \t\n", "one", "One", "two words", "a b c d", "a b c d e " * 300]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_classes_match_all_pairs(spark, size, percent):
    rows = list(enumerate(invented_texts()))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, unit int, grp int")
    found = jaccard_classes(docs, size, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected(rows, size, percent)


def test_one_row_of_each_class_stays(spark):
    text = "these words are long enough to make several shingles of five words each"
    rows = [(1, text, "x"), (2, text, "y"), (3, "another", "z"), (3, "another", "z"), (4, None, "n"), (5, None, "n"), (None, text, "w")]
    kept = keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(((r.doc_id or 0), r.source) for r in kept.collect()) == [(1, "x"), (3, "z"), (4, "n"), (5, "n")]


def test_empty_table(spark):
    assert jaccard_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_the_driver_gets_one_byte_for_each_slot_of_the_shingle_order(spark):
    docs = spark.createDataFrame([("often seen",)] * 40 + [("seen once",)], "text string")
    order = _shingle_order(docs, 4)
    assert order.nbytes == SLOTS
    assert sorted(order[order > 0]) == [8, 43]


def test_components_of_stars_take_one_round(spark, monkeypatch):
    written, stored = [], stars.stored
    monkeypatch.setattr(stars, "stored", lambda df, name: written.append(name) or stored(df, name))
    links = [(10 * i + k, 10 * i) for i in range(5) for k in range(1, 4)]
    found = stars.components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(links)
    assert len(written) == 3


def test_components_of_long_paths_and_rings(spark):
    rng = random.Random(8)
    path, ring = rng.sample(range(100, 200), 60), rng.sample(range(200, 300), 30)
    links = [*zip(path, path[1:]), *zip(ring, ring[1:] + ring[:1]), (1, 1), (5, None)]
    found = stars.components(spark.createDataFrame(links, "a long, b long"))
    want = [(x, min(group)) for group in (path, ring) for x in group if x != min(group)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
