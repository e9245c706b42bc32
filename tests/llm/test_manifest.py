"""Merkle manifests against a plain walk up the trees, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from demandcast.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climbed(digests):
    """The root of some leaves, and each leaf's siblings as one text per level."""
    ways, here, at = [[] for _ in digests], list(digests), list(range(len(digests)))
    while len(here) > 1:
        for way, i in zip(ways, at):
            lo = i - i % 16
            way.append(("".join(here[lo:i]), "".join(here[i + 1:lo + 16])))
        here = [h(*here[i:i + 16]) for i in range(0, len(here), 16)]
        at = [i // 16 for i in at]
    return here[0], ways


def plain(rows):
    """``doc_id`` to the columns of the manifest, by definition."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: h(*map(field, (r[0], r[3], r[2], r[4], text)))
    trees = {}
    for r in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(r[3], []).append(r)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subs = [climbed([leaf(r, r[1]) for r in trees[s]]) for s in names]
    root, tops = climbed([s for s, _ in subs])
    out = {}
    for name, (sub, ways), top in zip(names, subs, tops):
        for r, way in zip(trees[name], ways):
            text = r[1]
            if text is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            now = leaf(r, text)
            for left, right in way + top:
                now = h(left, now, right)
            out[r[0]] = (leaf(r, r[1]), sub, root, h(*(a + b for a, b in way + top)), now, now == root)
    return out


def written(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.document_manifest(spark, str(tmp_path)).collect()
    return {r.doc_id: tuple(r)[1:] for r in found}


def test_manifest_equals_a_walk_up_the_trees(spark, tmp_path):
    rows = [(i * 7, f"Text {i}" if i % 11 else None, None if i % 5 == 0 else "en", "big", i, "x") for i in range(600)]
    rows += [(5000 + i, "É Ä" * i, "de", None, None, "x") for i in range(17)]
    rows += [(6000 + i, "", "fr", f"s{i:02}", 0, None) for i in range(20)]
    want = plain(rows)
    assert written(spark, tmp_path, rows) == want
    assert {v[-1] for v in want.values()} == {True, False}


@pytest.mark.parametrize("n", [0, 1, 2, 16, 17])
def test_small_datasets(spark, tmp_path, n):
    rows = [(i, "A", "en", "s", 1, "x") for i in range(n)]
    assert written(spark, tmp_path, rows) == (plain(rows) if n else {})


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(1, "a", h("a")), (1, "a", h("a")), (None, "a", h("b"))]
    found = manifest.proofs(spark.createDataFrame(rows, "id long, tree string, proof string"), "tree", "id", "proof")
    folded = found.select(manifest.recomputed_root(found["row"]["proof"], found["proof"]).alias("r"), "root").collect()
    assert [r.r for r in folded] == [h(h("b"), h("a"), h("a"))] * 3 == [r.root for r in folded]
