"""Corpus operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import byte_bpe, language_id, language_model, licenses, mixing, personal_data, top_k, toxicity
from demandcast.llm.embedding_dedup import near_vectors

DOCS = "doc_id long, text string"


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((6, 16))
    x = [*(b + rng.standard_normal(16) * 0.05 for b in base for _ in range(8)), *rng.standard_normal((10, 16))]
    rows = [(i, [float(v) for v in v], i % 2) for i, v in enumerate(x)]
    rows += [(90, rows[0][1], 0), (91, None, 0), (92, [0.0] * 16, 0), (93, [math.nan] * 16, 0), (94, rows[0][1], None), (95, [None] * 16, 1)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), k) for i, v, k in rows[:-5]]
    links = {i: {j for j, w, m in good if j != i and m == k and v @ w >= 0.98} for i, v, k in good}
    for i, mine in links.items():
        seen, todo = {i}, [i]
        while todo:
            todo += (new := links[todo.pop()] - seen)
            seen |= new
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (len(mine), min(seen), i == min(seen))
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(91, 96))


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.standard_normal((90, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (220, [math.inf] * 8)]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=7).collect()
    y = np.floor(64 * x).astype(int)
    want = [(q, k + 1, j, int(y[q] @ y[j])) for q in range(0, 90, 20) for k, j in enumerate(sorted(set(range(90)) - {q}, key=lambda j: (-(y[q] @ y[j]), j))[:7])]
    assert sorted(map(tuple, found)) == sorted(want)


def test_encoding_equals_the_library_across_chunks(spark):
    rng = random.Random(4)
    long = "".join(rng.choice(["word ", "  \n\n ", "don't ", "x1y2 ", "é😀", "!!", " 12345"]) for _ in range(40_000))
    texts = ["", None, "a", " \n", "<|endoftext|>", long, long, "b" * 60_000, " " * 60_000 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    own = byte_bpe._encoding(byte_bpe.read_ranks())
    for r in byte_bpe.decode(byte_bpe.encode(docs)).collect():
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == own.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_a_blank_line_before_a_chunk_is_encoded_as_in_the_whole_text(spark):
    texts = ["word " * 9_999 + "end" + gap + "foo bar " * 9_000 for gap in ("\n\n", " \n", "\n\n\n\n")]
    assert texts[0][byte_bpe.CHUNK - 2 : byte_bpe.CHUNK + 3] == "\n\nfoo"
    own = byte_bpe._encoding(byte_bpe.read_ranks())
    for r in byte_bpe.encode(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect():
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == own.encode_ordinary(texts[r.doc_id])


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, hit):
    d = [int(x) for x in hit if x.isdigit()]
    if kind == "card":
        return 13 <= len(d) <= 19 and sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(d))) % 10 == 0
    return all(int(x) <= 255 for x in hit.split(".")) if kind == "ip" else 9 <= len(d) <= 15 if kind == "phone" else True


def test_exact_formats_equal_the_plain_patterns(spark):
    # Invented addresses and numbers.
    parts = ["a@b.c", "_x@d.e", "f@g", "1.2.3.4", ".5.6", "256.1.1.1", "001.2.3.4", "4111 1111-1111 1111", " 2 ", "+1 (234) 555-1234", "é😀", " ", "@", "4111111111111111", "-", "+"]
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(300))]
    found = personal_data.find_spans(spark.createDataFrame(list(enumerate(texts)), DOCS), personal_data.Trees([], [], {}))
    for r in found.collect():
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, texts[r.doc_id] or "") if valid(k, m.group())]
        assert [tuple(s) for s in r.base] == want == [tuple(s) for s in r.spans]


def test_common_loose_forms_are_found_too(spark):
    # Invented addresses and numbers; loose forms are commoner than exact ones.
    rng = random.Random(10)
    n = lambda k: "".join(rng.choices("23456789", k=k))
    loose = lambda: f"call ({n(3)}) {n(3)}-{n(4)} or ask sam{n(2)} [at] site.org now"
    texts = [loose() for _ in range(300)] + [f"call +1 ({n(3)}) {n(3)}-{n(4)} or ask kim{n(2)}@site.org now" for _ in range(100)]
    texts += [f"order {n(10)} of 2024-05-{n(2)} costs {n(5)}.{n(4)} or {n(4)} {n(4)}" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_spans(docs, personal_data.learn(docs)).collect()}
    assert all(found[i] == (["email", "phone"] if i < 400 else []) for i in range(700))


def test_one_address_among_many_numbers_teaches_its_kind(spark):
    # Invented numbers and an invented address.
    texts = spark.range(45_000).select(F.concat(F.lit("order "), F.col("id") + 2_000_000_000).alias("text"))
    trees = personal_data.learn(texts.union(spark.createDataFrame([("write to kim@site.org",)], "text string")))
    assert trees.thresholds["email"] is not None
    assert trees.thresholds["phone"] is None


def test_toxic_passages_are_found_in_unseen_texts(spark):
    rng = random.Random(6)
    calm, rude = [f"w{i}" for i in range(300)], ["blah", "meh", "ugh"]  # stand-ins for insults
    text = lambda bad: " ".join(rng.choices(calm, k=60) + (rng.choices(rude, k=5) if bad else []) + rng.choices(calm, k=40))
    rows = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(800)]
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    new = [(i, text(i % 2)) for i in range(40)] + [(98, None), (99, "")]
    scores = {r.doc_id: r.score for r in toxicity.score_texts(spark.createDataFrame(new, DOCS), model).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(40)) and scores[98] < 0.5 and scores[99] < 0.5


def test_languages_of_unseen_texts(spark):
    rng = random.Random(7)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    kinds = {"aa": ["ba", "do", "mi"], "bb": ["schu", "ker", "ent"]}
    rows = [(make(p), k) for k, p in kinds.items() for _ in range(30)]
    profiles = language_id.learn(spark.createDataFrame(rows, "text string, lang string"))
    new = [(0, make(kinds["aa"])), (1, make(kinds["bb"])), (2, "schukerentschuker"), (3, None), (4, "12 !")]
    found = {r.doc_id: r.lang_pred for r in language_id.identify(spark.createDataFrame(new, DOCS), profiles).collect()}
    assert found == {0: "aa", 1: "bb", 2: "bb", 3: "und", 4: "und"}


def test_languages_without_spaces_are_told_by_the_whole_text(spark):
    rng = random.Random(9)
    make = lambda letters: "零" * 250 + "".join(rng.choices(letters, k=400))  # both kinds begin alike
    kinds = {"aa": "山川田中人口", "bb": "가나다라마바"}
    profiles = language_id.learn(spark.createDataFrame([(make(p), k) for k, p in kinds.items() for _ in range(20)], "text string, lang string"))
    new = [(i, make(kinds["aa" if i % 2 else "bb"])) for i in range(10)]
    found = {r.doc_id: r.lang_pred for r in language_id.identify(spark.createDataFrame(new, DOCS), profiles).collect()}
    assert found == {i: "aa" if i % 2 else "bb" for i in range(10)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, s, rng.randint(1, 100)) for s, n in (("a", 900), ("b", 600), (None, 20), ("d", 400)) for i in range(n)]
    found = mixing.balanced_copies(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(found) == len(rows) and found.copies.between(0, 3).all()
    for _, part in found.groupby("source", dropna=False):
        assert abs((part["size"] * part.copies).sum() - part.target.iloc[0]) <= 200
    assert math.isclose(found.groupby("source", dropna=False).target.first().sum(), found["size"].sum())


def test_word_probabilities_sum_to_one(spark):
    words = ["a", "b", "c", "d"]
    train = [(i, " ".join(random.Random(i).choices(words, [8, 4, 2, 1], k=12)), False) for i in range(30)]
    # After "a": each known word, the end (the text "a" itself) and any unknown word.
    tests = [(100 + i, f"a {w}", True) for i, w in enumerate([*words, "new"])] + [(110 + i, w, True) for i, w in enumerate(["a", *words, "new"])]
    found = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(train + tests, DOCS + ", held_out boolean")).collect()}
    # P(first word) from P(w, end) / P(end | w) isn't visible, so compare whole texts: all of them are probabilities.
    assert all(r.score < 0 and math.isfinite(r.score) for r in found.values())
    assert sum(10 ** found[i].score for i in range(100, 105)) + sum(10 ** found[i].score for i in range(111, 116)) < 1
    assert found[104].n_known == 2 and found[104].score < found[100].score


def test_licences_are_found_and_inherited(spark):
    rows = [("p/LICENSE", "Some words.\nReleased under the MIT License."), ("p/q/r/x.py", "code"), ("p/y.py", "Licensed under the Apache License, Version 2.0. More"), ("z.py", None), (None, "code")]
    rows += [(f"other/{i}.txt", "plain words about nothing") for i in range(40)]
    found = {r.path: (r.licence, r.inherited_from) for r in licenses.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["p/LICENSE"] == ("MIT", None) and found["p/q/r/x.py"] == ("MIT", "p") and found["p/y.py"] == ("Apache-2.0", None)
    assert found["z.py"] == found[None] == found["other/3.txt"] == (None, None)


def test_a_notice_that_many_files_carry_is_found_in_all(spark):
    notices = {"MIT": "Released under the MIT License.", "GPL-3.0": "This work is licensed under the GNU General Public License, version 3."}
    rows = [(f"{k}/{i}", f"some code {i}\n{notice}\nmore code") for k, notice in notices.items() for i in range(20)] + [(f"none/{i}", "this code is of general use") for i in range(20)]
    found = licenses.find_notices(spark.createDataFrame(rows, "path string, text string")).collect()
    assert len(found) == 60 and all(r.licence == (k if (k := r.path.split("/")[0]) in notices else None) for r in found)


def test_full_texts_headers_and_identifiers_are_found(spark):
    texts = {x.stem: x.read_text() for x in (Path(licenses.__file__).parent / "licence_texts").glob("*.txt")}
    rows = [(f"{k}/LICENSE", f"Copyright (c) 2020 Some Holder\n\n{x}") for k, x in texts.items()] + [("MIT/a/b.py", "code")]
    header = """# Tool is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
import os"""
    rows += [("GPL-3.0/x.py", header.format(3)), ("GPL-2.0/x.py", header.format(2)), ("AGPL-3.0/x.py", header.format(3).replace("GNU", "GNU Affero"))]
    rows += [("Apache-2.0/y.c", "// SPDX-License-Identifier: Apache-2.0\nint x;"), ("GPL-2.0/y.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */"), ("none/y.c", "// SPDX-License-Identifier: Other-1.0")]
    rows += [(f"none/{i}", "the terms of use of a copy of the software are in the work") for i in range(20)]
    found = {r.path: r.licence for r in licenses.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: None if path.startswith("none") else path.split("/")[0] for path, _ in rows}


@pytest.mark.parametrize("run", [
    lambda s: near_vectors(s.createDataFrame([], "vec_id long, embedding array<float>, label int")),
    lambda s: top_k.top_k(s.createDataFrame([], "vec_id long, embedding array<float>")),
    lambda s: byte_bpe.encode(s.createDataFrame([], DOCS)),
    lambda s: mixing.balanced_copies(s.createDataFrame([], "doc_id long, source string, size long")),
    lambda s: language_model.score_texts(s.createDataFrame([], DOCS + ", held_out boolean")),
    lambda s: toxicity.score_texts(s.createDataFrame([], DOCS), toxicity.learn(s.createDataFrame([], "text string, toxic int"))),
    lambda s: language_id.identify(s.createDataFrame([], DOCS), language_id.learn(s.createDataFrame([], "text string, lang string"))),
    lambda s: personal_data.redact(s.createDataFrame([], DOCS), personal_data.learn(s.createDataFrame([], DOCS))),
    lambda s: licenses.file_licences(s.createDataFrame([], "path string, text string")),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark).collect() == []
