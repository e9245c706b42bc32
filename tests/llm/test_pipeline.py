"""The whole corpus pipeline, and toxic segments, on documents made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

import corpus_pipeline
from demandcast.llm import byte_bpe, toxicity

CLEAN = [f"word{i}" for i in range(400)]
RUDE = [f"insult{i}" for i in range(8)]  # stands for abusive language


def documents():
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(400):
        rude = i % 8 == 0
        words = [rng.choice(CLEAN) for _ in range(60)]
        if rude:
            words[20:40] = [rng.choice(RUDE) for _ in range(20)]
        rows.append([i, " ".join(words), "en", f"source{i % 3}", 0])
        labels.append((i, 1, int(rude)))
    rows[9][1] += " mail ann@example.org now"
    rows += [[1000 + i, rows[9][1] + " end", "en", "source0", 0] for i in range(5)]
    rows += [[2000, None, None, None, None], [2001, "", "en", "source1", 0], [2001, "", "en", "source1", 0]]
    return [(*r, f"id {r[0]}", ["x"]) for r in rows], labels


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """The rows after each stage, by its name."""
    folder = str(tmp_path_factory.mktemp("pipeline"))
    rows, labels = documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string, spans array<string>")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {"start": rows}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert name == "tokens" or out.columns == docs.columns
        out.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        found[name] = docs.collect()
    return found


def test_toxic_documents_go_and_clean_ones_stay(staged):
    left = {r.doc_id for r in staged["toxicity"]}
    assert left == {r[0] for r in staged["start"] if r[0] >= 400 or r[0] % 8}


def test_one_near_copy_stays(staged):
    left = [r.doc_id for r in staged["near copies"]]
    assert {i for i in left if i >= 1000} == {2000, 2001} and 9 in left
    assert len({i for i in left if i < 1000}) == 350


def test_personal_data_is_replaced_and_other_columns_stay(staged):
    text = {r.doc_id: r for r in staged["personal data"]}
    before = {r.doc_id: r for r in staged["near copies"]}
    assert text[9].text == before[9].text.replace("ann@example.org", "[EMAIL]") and text[2000].text is None
    assert all(r.id == f"id {i}" and r.spans == ["x"] for i, r in text.items())
    assert all(text[i].text == r.text for i, r in before.items() if i != 9)


def test_the_mix_is_encoded_whole(spark, staged):
    mix = sorted((r.doc_id, r.text or "") for r in staged["source mix"])
    known = {(r.doc_id, r.text or "") for r in staged["personal data"]}
    assert set(mix) <= known
    decoded = byte_bpe.decode(spark.createDataFrame(staged["tokens"]))
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in decoded.collect()) == mix


def plain_segments(score):
    """Maximal scoring segments by definition: the best one, then the same to its left and right."""
    best = max(((sum(score[a:b]), a - b, -a) for a in range(len(score)) for b in range(a + 1, len(score) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    a = -best[2]
    b = a - best[1]
    return [*plain_segments(score[:a]), (a, b - 1, best[0]), *((x + b, y + b, s) for x, y, s in plain_segments(score[b:]))]


def test_segments_equal_a_search_of_all_spans():
    rng = np.random.default_rng(6)
    for _ in range(300):
        score = np.round(rng.standard_normal(rng.integers(0, 14)), 3) + 0.0001
        found = toxicity.segments(np.arange(len(score)), score)
        want = plain_segments(score.tolist())
        assert [f[:2] for f in found] == [w[:2] for w in want]
        assert [f[2] for f in found] == pytest.approx([w[2] for w in want])


def test_many_segments_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        assert len(toxicity.segments(np.arange(0, n * 50, 50), np.ones(n))) == n
        return time.process_time() - start

    few = min(seconds(20_000) for _ in range(3))
    assert min(seconds(80_000) for _ in range(3)) < 10 * few
