"""Licences of files: notices found by TF-IDF cosine to templates, and inherited from parent folders.

Passages around the telling words of licence notices are compared with
templates as sparse vectors weighted by how rare each word is in the corpus.
File headers and full licence texts are compared in the same way, wherever some
of their phrases line up with a text; identifier lines name a licence exactly.
A file without a notice of its own inherits the licence of the nearest folder
above it that holds a licence file.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.arrays import summed
from demandcast.llm.words import Words, find_words, mix, slices, text_bytes
from demandcast.session import stored

# Customary notices of common licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD 3-Clause license.",
    "CC-BY-4.0": "This work is licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "This work is licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
}
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
# Words of notices that ordinary texts are full of; any other word of a template can start a passage.
ORDINARY = "a by code general is of public source terms the this to under use version work 2. 2.0. 3. 4.0."
_GNU = "is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation"
_LATER = _GNU + ", either version {} of the License, or (at your option) any later version."
_CREATIVE = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
    "Creative Commons {} 4.0 International Public License"
)
# Customary file headers and openings; the full texts are in ``licence_texts``.
HEADERS = [
    ("AGPL-3.0", _LATER.format("Affero General Public", 3)),
    ("CC-BY-4.0", _CREATIVE.format("Attribution")),
    ("CC-BY-NC-4.0", _CREATIVE.format("Attribution-NonCommercial")),
    ("CC-BY-SA-4.0", _CREATIVE.format("Attribution-ShareAlike")),
    ("GPL-2.0", _LATER.format("General Public", 2)),
    ("GPL-2.0", _GNU.format("General Public").replace("License as", "License version 2 as")),
    ("GPL-3.0", _LATER.format("General Public", 3)),
    ("LGPL-2.1", _LATER.format("Lesser General Public", 2.1)),
    ("LGPL-3.0", _LATER.format("Lesser General Public", 3)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file"),
]
IDENTIFIER = "spdx-license-identifier:"
LEAST = 0.5  # weight of the commonest words
PHRASE = 4  # words of the phrases that place a long template in a text
ALIGNED = 0.02  # share of a long template's phrases that must line up before it is compared
GAP = 2  # other words that a passage may have between two words of templates
LIKE = 0.8  # least cosine


def _vocabulary(templates: dict[str, str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all template words, sorted, and how often each template holds each."""
    words = find_words(pa.array(list(templates.values())))
    names, at = np.unique(words.hash, return_inverse=True)
    counts = np.zeros((len(templates), len(names)))
    np.add.at(counts, (words.text, at), 1)
    return names, counts


def _places(names: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The place of each word in ``names``, or -1."""
    at = np.minimum(np.searchsorted(names, found), len(names) - 1)
    return np.where(names[at] == found, at, -1)


def _plain(column: pa.Array) -> pa.Array:
    """Texts with spaces for ASCII punctuation, so that comment marks and line ends don't matter."""
    raw, offsets = text_bytes(column)
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(_LETTERS[raw].tobytes()))


_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[i for i in range(128) if not chr(i).isalnum()]] = 32


def _phrases(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``PHRASE`` words begin, and their hashes."""
    n = max(0, len(words.hash) - PHRASE + 1)
    total = np.zeros(n, np.uint64)
    for k in range(PHRASE):
        total = mix(total + words.hash[k : k + n])
    at = np.flatnonzero(words.text[:n] == words.text[len(words.text) - n :])
    return at, total[at]


class LongTemplates:
    """Headers and full licence texts, found by phrases that they share with a text."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.labels = [label for label, _ in texts]
        words = find_words(_plain(pa.array([text for _, text in texts], pa.string())))
        self.names, at = np.unique(words.hash, return_inverse=True)
        self.sizes = words.counts
        self.counts = np.zeros((len(texts), len(self.names)))
        np.add.at(self.counts, (words.text, at), 1)
        place, phrase = _phrases(words)
        order = np.argsort(phrase, kind="stable")
        self.phrases, self.first, self.times = np.unique(phrase[order], return_index=True, return_counts=True)
        self.template = words.text[place][order]
        self.offset = (place - (np.cumsum(self.sizes) - self.sizes)[words.text[place]])[order]

    def compare(self, column: pa.Array, rarity: np.ndarray) -> Iterator[tuple[int, float, str]]:
        """``(text, cosine, licence)`` of every place where a template lines up."""
        words = find_words(_plain(column))
        at, phrase = _phrases(words)
        row = np.minimum(np.searchsorted(self.phrases, phrase), len(self.phrases) - 1)
        hit = self.phrases[row] == phrase
        at, row = at[hit], row[hit]
        if not len(at):
            return
        times = self.times[row]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        entry = np.repeat(self.first[row], times) + nth
        at, template = np.repeat(at, times), self.template[entry]
        begin = at - self.offset[entry]
        # Names and small edits shift what follows them: starts that are close together are one place.
        near = np.floor_divide(begin, np.maximum(1, self.sizes[template] // 20))
        order = np.lexsort((begin, near, template, words.text[at]))
        at, template, begin, near = at[order], template[order], begin[order], near[order]
        text = words.text[at]
        new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(template) != 0) | (np.diff(near) != 0)))
        votes = np.diff(np.append(new, len(at)))
        new = new[votes >= ALIGNED * self.sizes[template[new]]]
        ends = np.cumsum(words.counts)
        vectors = self.counts * rarity
        norms = np.linalg.norm(vectors, axis=1)
        for t, k, start in zip(text[new].tolist(), template[new].tolist(), begin[new].tolist(), strict=True):
            lo, hi = max(start, ends[t - 1] if t else 0), min(start + self.sizes[k], ends[t])
            places = _places(self.names, words.hash[lo:hi])
            window = np.bincount(places[places >= 0], minlength=len(self.names)) * rarity
            yield t, float(vectors[k] @ window / (norms[k] * max(np.linalg.norm(window), 1e-9))), self.labels[k]


def long_templates() -> LongTemplates:
    """``HEADERS`` and the full texts, in order of their licences."""
    files = (Path(__file__).parent / "licence_texts").glob("*.txt")
    return LongTemplates(sorted([*HEADERS, *((x.stem, x.read_text("utf-8")) for x in files)]))


def _identified(words: Words) -> Iterator[tuple[int, str]]:
    """``(text, identifier)`` of identifier lines, in lower case and without what follows a version."""
    mark = find_words(pa.array([IDENTIFIER])).hash[0]
    for i in np.flatnonzero(words.hash[:-1] == mark).tolist():
        if words.text[i] == words.text[i + 1]:
            name = words.spelled(i + 1).decode("utf-8", "replace").strip("()\"'*/<>-,;")
            yield int(words.text[i]), name.removesuffix("+").removesuffix("-only").removesuffix("-or-later")


def find_notices(files: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``path, licence, likeness`` for every row of ``files`` (``path``, ``text``): its best notice, or nulls.

    Whole texts are searched; a null or empty text has no notice. Of equally
    good notices the first licence by name counts.
    """
    templates = dict(sorted(templates.items()))
    names, counts = _vocabulary(templates)
    long = long_templates()
    known = {x.lower(): x for x in [*templates, *long.labels]}
    n_all = len(names) + len(long.names)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(n_all + 1)
        for batch in slices(batches, "text"):
            column = batch.column("text")
            for own, texts, part in ((names, column, seen[: len(names)]), (long.names, _plain(column), seen[len(names) : -1])):
                words = find_words(texts)
                at = _places(own, words.hash)
                pairs = np.unique(words.text[at >= 0] * len(own) + at[at >= 0])
                part += np.bincount(pairs % len(own), minlength=len(own))
            seen[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([seen.tobytes()], pa.binary())], ["part", "data"])

    seen = summed(files.select("text").mapInArrow(holders, "part int, data binary"), np.float64).get(0, np.zeros(n_all + 1))
    rarity, long_rarity = np.split(np.maximum(np.log((seen[-1] + 1) / (seen[:-1] + 1)), LEAST), [len(names)])
    other = max(np.log(seen[-1] + 1), LEAST)  # of a word that no template has
    telling = ~np.isin(names, find_words(pa.array([ORDINARY])).hash)
    vectors = counts * rarity
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = list(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            at = _places(names, words.hash)
            hits = np.flatnonzero(at >= 0)
            best = np.zeros(batch.num_rows)
            which = np.full(batch.num_rows, None, object)
            cut = (np.diff(hits) > GAP + 1) | (np.diff(words.text[hits]) > 0)
            starts = np.append(0, np.flatnonzero(cut) + 1) if len(hits) else np.zeros(0, int)

            def likeness(mine: np.ndarray, at: np.ndarray = at) -> tuple[float, int]:
                """The best cosine of a passage, and its template (negative, so that the first one wins a tie)."""
                passage = np.bincount(at[mine], minlength=len(names)) * rarity
                strange = (mine[-1] - mine[0] + 1 - len(mine)) * other**2
                like = vectors @ passage / np.sqrt((passage**2).sum() + strange)
                return float(like.max()), -int(like.argmax())

            good = np.add.reduceat(telling[at[hits]], starts) > 0 if len(hits) else []
            ends = np.append(starts[1:], len(hits))
            for lo, hi in zip(starts[good].tolist(), ends[good].tolist(), strict=True) if len(hits) else ():
                mine = hits[lo:hi]
                # Common words around a notice may belong to it or not: the best extent counts.
                told = np.flatnonzero(telling[at[mine]])
                text = words.text[mine[0]]
                like, k = max(likeness(mine[i:j]) for i in range(max(0, told[0] - 4), told[0] + 1) for j in range(told[-1] + 1, min(len(mine), told[-1] + 4) + 1))
                if like > best[text]:
                    best[text], which[text] = like, labels[-k]
            for text, like, label in long.compare(batch.column("text"), long_rarity):
                if like > best[text]:
                    best[text], which[text] = like, label
            for text, name in _identified(words):
                if name in known and best[text] < 2:  # the first line counts, before any likeness
                    best[text], which[text] = 2, known[name]
            best = np.minimum(best, 1)
            found = best >= LIKE
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array([x if f else None for x, f in zip(which, found, strict=True)], pa.string()), pa.array(best, mask=~found)],
                ["path", "licence", "likeness"],
            )

    return files.select("path", "text").mapInArrow(scan, "path string, licence string, likeness double")


def folder(path: Column) -> Column:
    """The folder of a path, without a slash at its end; empty for a path without folders."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licences(files: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``path, licence, likeness, inherited_from`` for every row of ``files`` (``path``, ``text``).

    A file's own notice counts first. Without one it has the licence of the
    nearest folder above it with a licence file in which a notice was found;
    ``inherited_from`` names that folder. Several licence files in one folder
    count by their likeness, then by name. A null path inherits nothing.
    """
    found = stored(find_notices(files, templates), "notices").withColumn("folder", folder(F.col("path")))
    ranked = F.struct(-F.col("likeness"), F.col("licence"))
    owners = found.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull())
    owners = owners.groupBy(F.col("folder").alias("owner")).agg(F.min_by("licence", ranked).alias("given"))
    # Each folder once with all folders above it, nearest last; a folder's files then share one answer.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("owner")))
    lines = found.select("folder").where("folder is not null").distinct().select("folder", F.explode(above).alias("up")).select("folder", "up.*")
    nearest = lines.join(owners, "owner").groupBy(F.col("folder").alias("of")).agg(F.max_by(F.struct("owner", "given"), "depth").alias("up"))
    inherits = F.col("licence").isNull()
    return found.join(nearest, F.col("folder") == F.col("of"), "left").select(
        "path", F.coalesce("licence", F.col("up.given")).alias("licence"), "likeness", F.when(inherits, F.col("up.owner")).alias("inherited_from")
    )
