"""Toxic passages as maximum-scoring segments of word log-odds.

Each word scores by how much oftener toxic documents hold it than others, with
a Dirichlet prior that keeps rare words near zero. In a text, a linear scan
finds every passage whose score no longer or shorter passage beats. Scores of
passages in harmless text follow an extreme-value distribution; its parameters
turn a passage's score into a number of standard surprises that is comparable
between texts of any length, and a logistic curve turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.words import find_words, slices
from demandcast.session import stored
from demandcast.sources.tables import read_table

SAMPLE = 40_000  # labelled documents that the word scores are learnt from, at most
PRIOR = 20.0  # documents' worth of prior belief that a word is as common in toxic texts as in others
UNKNOWN = -0.5  # what a word without a score adds: passages end where nothing speaks for them
SURE = 2.0  # standard errors that are taken off a word's log-odds
LEAST = 2  # toxic documents that must hold a word before it speaks for toxicity


@dataclass
class Model:
    """Word scores, sorted by hash, and the calibration of passage scores."""

    words: np.ndarray
    scores: np.ndarray
    decay: float = 1.0  # of the extreme-value distribution
    scale: float = 1.0
    slope: float = 1.0  # of the logistic curve
    offset: float = 0.0


def segments(position: np.ndarray, score: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)``, in order.

    ``position`` and ``score`` name the words that score above zero or below
    ``UNKNOWN``; all others add ``UNKNOWN``. Every prefix of a segment, and
    every suffix, has a positive sum, and no segment can be extended. The time
    grows with the number of words.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum after
    lower: list[int] = []  # for each of them, the nearest earlier one with a smaller sum before it, or -1
    total, at = 0.0, 0
    for i, s in zip(position.tolist(), score.tolist(), strict=True):
        total += UNKNOWN * (i - at)
        at = i + 1
        if s <= 0:
            total += s
            continue
        first, last, before, after = i, i, total, total + s
        total = after
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = lower[k]
            if k < 0 or found[k][3] >= after:
                found.append((first, last, before, after))
                lower.append(k)
                break
            first, before = found[k][0], found[k][2]
            del found[k:], lower[k:]
    return [(a, b, after - before) for a, b, before, after in found]


def _passages(model: Model, batch: pa.RecordBatch) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """Word counts and passages of each text."""
    words = find_words(batch.column("text"))
    at = np.minimum(np.searchsorted(model.words, words.hash), len(model.words) - 1)
    score = np.where(model.words[at] == words.hash, model.scores[at], UNKNOWN) if len(words.hash) else np.zeros(0)
    n = words.counts
    begin = np.cumsum(n) - n
    told = np.flatnonzero(score != UNKNOWN)
    cuts = np.searchsorted(told, np.append(begin, len(score)))
    hot = np.add.reduceat(np.append(score > 0, False).astype(int), np.minimum(begin, len(score))) if len(n) else []
    found = []
    for i in range(len(n)):
        mine = told[cuts[i] : cuts[i + 1]]
        found.append(segments(mine - begin[i], score[mine]) if len(mine) and n[i] and hot[i] else [])
    return n, found


def _surprise(model: Model, n: int, found: list[tuple[int, int, float]]) -> float:
    """How far the passages exceed what chance puts into ``n`` words: the logarithm of the odds against it, summed."""
    return sum(max(0.0, model.decay * s - np.log(model.scale * max(n, 1))) for _, _, s in found)


def word_scores(labelled: DataFrame) -> Model:
    """Log-odds of words in toxic against other texts (``text``, ``toxic``), counting documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            order = np.lexsort((words.hash, words.text))
            text, name = words.text[order], words.hash[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (name[1:] != name[:-1])
            toxic = batch.column("toxic").to_numpy()[text[new]]
            names, at = np.unique(name[new], return_inverse=True)
            columns = [names.view(np.int64), np.bincount(at, toxic, len(names)).astype(np.int64), np.bincount(at, minlength=len(names)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "toxic", "docs"])

    n = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic_docs, docs = float(n[0] or 0), float(n[1])
    counts = labelled.mapInArrow(count, "word bigint, toxic bigint, docs bigint").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
    counts = counts.where("docs > 1")
    rate = F.col("docs") / (docs + 1)
    odds = lambda hits, of: F.log((hits + PRIOR * rate) / (of + PRIOR - hits - PRIOR * rate))
    score = odds(F.col("toxic"), toxic_docs) - odds(F.col("docs") - F.col("toxic"), docs - toxic_docs)
    error = F.sqrt(1 / (F.col("toxic") + PRIOR * rate) + 1 / (F.col("docs") - F.col("toxic") + PRIOR * rate))
    # What is left of the evidence after doubt: most words that look telling are so by chance.
    doubt = SURE * error
    low = F.when(score > 0, F.greatest(score - doubt, F.lit(0.0))).otherwise(F.least(score + doubt, F.lit(0.0)))
    scored = counts.withColumn("score", low).where((F.col("score") < 0) | (F.col("score") + UNKNOWN > 0) & (F.col("toxic") >= LEAST))
    rows = scored.select("word", "score").toPandas()  # two numbers for each telling word of the bounded sample
    words = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    if not len(order):
        return Model(np.zeros(1, np.uint64), np.full(1, UNKNOWN))
    return Model(words[order], np.clip(rows["score"].to_numpy(float) + UNKNOWN, -6, 6)[order])


def learn(labelled: DataFrame) -> Model:
    """Fit word scores and their calibration on ``text, toxic`` rows; repeated texts count once.

    At most about ``SAMPLE`` documents are used, chosen by a hash of the text.
    One half teaches the word scores and the other, which they don't know, the
    calibration.
    """
    mark = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    rows = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("bigint").alias("toxic"), mark.alias("mark"))
    share = min(1.0, SAMPLE / max(1, rows.count()))
    rows = stored(rows.where(F.col("mark") < share * 1_000_000).dropDuplicates(["text"]), "labelled")
    model = word_scores(rows.where("mark % 2 = 0"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n, found = _passages(model, batch)
            best = [max((s for _, _, s in f), default=0.0) for f in found]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(n), pa.array(best)], ["toxic", "n", "best"])

    seen = rows.where("mark % 2 = 1").mapInArrow(measure, "toxic bigint, n bigint, best double").toPandas()
    clean, toxic = seen[seen.toxic == 0], seen[seen.toxic == 1]
    if len(clean) and len(toxic):
        # Gumbel's distribution by moments, of the best passages in harmless texts that have one.
        best = clean.best[clean.best > 0]
        spread = max(0.5, float(best.std())) if len(best) > 1 else 1.0
        model.decay = np.pi / (spread * np.sqrt(6))
        middle = float(best.mean()) if len(best) else 0.0
        model.scale = float(np.exp(model.decay * middle - 0.5772) / max(1.0, clean.n.median()))
        x = np.maximum(0, model.decay * seen.best - np.log(model.scale * np.maximum(seen.n, 1))).to_numpy()
        model.slope, model.offset = _logistic(x, seen.toxic.to_numpy(float))
    else:
        model.offset = -5.0 if not len(toxic) else 5.0
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak prior."""
    beta, rows = np.zeros(2), np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (y - p) - 0.01 * beta
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, passages`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the probability of being toxic. ``passages`` holds the first
    and last word (from 0) and the score of every passage that exceeds what
    chance explains. Empty and null texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
        for batch in slices(batches, "text"):
            n, found = _passages(model, batch)
            x = np.array([_surprise(model, k, f) for k, f in zip(n.tolist(), found, strict=True)])
            chance = 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30)))
            told = [
                [{"first": a, "last": b, "score": s} for a, b, s in f if model.decay * s > np.log(model.scale * max(k, 1))]
                for k, f in zip(n.tolist(), found, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance), pa.array(told, kind)], ["doc_id", "score", "passages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, passages array<struct<first bigint, last bigint, score double>>"
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id"):
    """Every fifth document by a checksum of its id: never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the labelled documents that aren't held out, about ``SAMPLE`` of them at most."""
    marks = labels.where("toxic is not null").groupBy(F.col("doc_id").alias("of")).agg(F.max("toxic").alias("toxic"))
    marks = marks.where(~held_out("of"))
    # No more labels than are learnt from: few enough to send to every task.
    share = min(1.0, SAMPLE / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("of"), F.lit(1_000_000)) < share * 1_000_000)
    known = docs.select("doc_id", "text").join(F.broadcast(marks), F.col("doc_id") == F.col("of"))
    return learn(known.select("text", "toxic"))


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without the rows whose text the model calls toxic; every other row stays as it is."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "text"):
            n, found = _passages(model, batch)
            x = np.array([_surprise(model, k, f) for k, f in zip(n.tolist(), found, strict=True)])
            yield batch.filter(pa.array(model.slope * x + model.offset < 0))

    return docs.mapInArrow(keep, docs.schema).select(*columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_texts(docs, learn_from_labels(docs, read_table(spark, data_dir, "labels")))
    chance = F.coalesce(held_out(), F.lit(False))
    return scores.select("doc_id", chance.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
