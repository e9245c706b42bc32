"""The language of a text by its words, and by ever shorter letter runs for unknown words.

Every language has log frequencies of its words. A word that no
language knows is scored by its runs of four letters, if any is known, else by
those of three, two, or single letters. Whole words are read, as in scripts
without spaces a paragraph is one word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.words import find_words, mix, slices
from demandcast.session import stored
from demandcast.sources.tables import read_table

SAMPLE = 3_000  # documents of each language that are learnt from, about
LONGEST = 4  # letters of the longest runs
EVIDENCE = 20  # words that count fully towards a probability; more add no certainty
UNKNOWN = "und"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(words: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``n`` letters of ``words``, a space at both ends included: index of the word, and the run's hash."""
    letters = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), size)
    at = np.flatnonzero(np.arange(len(letters)) + n <= np.cumsum(size)[word])
    found = np.full(len(at), n, np.uint64)
    for k in range(n):
        found = mix(found * _STEP + letters[at + k])
    return word[at], found


@dataclass
class Table:
    """Log frequencies of hashed words or letter runs, a column for each language."""

    names: np.ndarray  # sorted
    scores: np.ndarray

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each name, and whether it is there."""
        if not len(self.names):
            return np.zeros(len(names), np.int64), np.zeros(len(names), bool)
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return at, self.names[at] == names


@dataclass
class Profiles:
    languages: list[str]
    words: Table
    runs: Table

    def spelled(self, words: list[str]) -> np.ndarray:
        """Scores of words that no language knows: the mean over their longest known runs."""
        out = np.zeros((len(words), len(self.languages)))
        left = np.arange(len(words))
        for n in range(LONGEST, 0, -1):
            word, names = letter_runs([words[i] for i in left.tolist()], n)
            at, hit = self.runs.find(names)
            word, at = word[hit], at[hit]
            known = np.bincount(word, minlength=len(left))
            for i in range(len(self.languages)):
                out[left, i] = np.bincount(word, self.runs.scores[at, i], len(left)) / np.maximum(known, 1)
            left = left[known == 0]
            if not len(left):
                break
        return out


def _table(counts: DataFrame, languages: list[str]) -> Table:
    """Log frequencies from ``lang, name, n``; only these numbers reach the driver."""
    place = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    rows = counts.select(place.alias("lang"), "name", "n").toArrow()
    names, at = np.unique(rows.column("name").to_numpy().view(np.uint64), return_inverse=True)
    table = np.full((len(names), len(languages)), 0.5, np.float32)
    table[at, rows.column("lang").to_numpy()] += rows.column("n").to_numpy()
    return Table(names, np.log(table / table.sum(axis=0, dtype=np.float64)).astype(np.float32))


def learn(labelled: DataFrame) -> Profiles:
    """Profiles of all languages in ``labelled`` (``text``, ``lang``).

    About ``SAMPLE`` documents of each language are used, chosen by a hash of
    the text; all of them where a language has fewer.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    # Written first, so that Spark knows how small the table is and leaves the texts where they are.
    sizes = stored(rows.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("docs")).coalesce(1), "languages")
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("docs") < SAMPLE * 1_000_000
    rows = rows.join(sizes, F.col("lang") == F.col("of")).where(chosen).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, langs = find_words(batch.column("text")), np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs.tolist()):
                mine = np.flatnonzero((langs == lang)[words.text])
                names, first, n = np.unique(words.hash[mine], return_index=True, return_counts=True)
                spelled = [words.spelled(i).decode("utf-8", "replace") for i in mine[first].tolist()]
                columns = [pa.array([lang] * len(names), pa.string()), pa.array(names.view(np.int64)), pa.array(spelled, pa.string()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "name", "word", "n"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            langs, words = np.array(batch.column("lang").to_pylist(), dtype=object), batch.column("word").to_pylist()
            for lang in set(langs.tolist()):
                mine = [words[i] for i in np.flatnonzero(langs == lang).tolist()]
                for n in range(1, LONGEST + 1):
                    names, counts = np.unique(letter_runs(mine, n)[1], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names), pa.string()), pa.array(names.view(np.int64)), pa.array(counts)], ["lang", "name", "n"])

    words = rows.mapInArrow(count, "lang string, name bigint, word string, n bigint").groupBy("lang", "name").agg(F.first("word").alias("word"), F.sum("n").alias("n"))
    words = stored(words, "language-words")
    runs = words.select("lang", "word").mapInArrow(spell, "lang string, name bigint, n bigint").groupBy("lang", "name").agg(F.sum("n").alias("n"))
    languages = sorted(row.lang for row in words.select("lang").distinct().toLocalIterator())
    if not languages:
        nothing = Table(np.zeros(0, np.uint64), np.zeros((0, 0), np.float32))
        return Profiles([], nothing, nothing)
    return Profiles(languages, _table(words, languages), _table(runs, languages))


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the probability of the language among the known ones. Texts
    that are null or have no letter are ``und`` with a score of 0, as is every
    text if no language was learnt.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            at, hit = known.words.find(words.hash)
            scores = np.zeros((len(at), len(known.languages)))
            scores[hit] = known.words.scores[at[hit]]
            unseen = np.flatnonzero(~hit)
            _, first, back = np.unique(words.hash[unseen], return_index=True, return_inverse=True)
            if len(first):
                spelled = [words.spelled(i).decode("utf-8", "ignore") for i in unseen[first].tolist()]
                scores[unseen] = known.spelled(spelled)[back]
            n = words.counts
            total = np.stack([np.bincount(words.text, s, len(n)) for s in scores.T], axis=1) * np.minimum(1, EVIDENCE / np.maximum(n, 1))[:, None]
            chance = np.exp(total - total.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            best = chance.argmax(axis=1)
            names = pa.array([known.languages[i] for i in best], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("letters"), names, pa.array(chance.max(axis=1))], ["doc_id", "letters", "lang", "chance"])

    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if not profiles.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(guess, f"doc_id {kind}, letters boolean, lang string, chance double")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("letters"), F.col("chance")).otherwise(0.0).alias("score"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learnt from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
