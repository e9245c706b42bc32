"""A hierarchical Pitman-Yor language model of words, scored over a whole corpus.

A word's probability after another comes from the restaurant of its context;
what a restaurant has not seen it leaves to the parent that all contexts share,
and that to a uniform choice. Customers are the words of the training texts.
Every Gibbs sweep seats all customers of each word pair anew, given all others, and
the seatings of several sweeps are averaged. Contexts are the previous word's class: its hash, cut to 16 bits, so a
frequent word practically has its own restaurant while rare words share theirs.

Texts are read in chunks. A chunk sends each shard of the vocabulary the counts
of its word pairs and gets back their seating, with which it scores its texts:
no task holds the whole model, and a word that is everywhere is counted per
chunk before it travels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.arrays import summed
from demandcast.llm.words import find_words, slices
from demandcast.session import stored
from demandcast.sources.tables import read_table

CLASSES = 1 << 16
CHUNK_CHARS = 8_000_000
SHARDS, SHARD_BYTES = 64, 32_000_000  # of the vocabulary: at least so many, and one for so much text
STRENGTH = 1.0  # how much a restaurant trusts its parent before its first customer
SETTLE, AVERAGE = 6, 6  # sweeps before and during averaging
END = np.uint64(0x5EED_0F_E4D)  # the token that ends every text


def seated(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat all customers of many dishes anew; returns each dish's number of tables.

    The first customer opens a table. Each later one opens another with a weight of
    ``fresh`` and joins an occupied one with a weight of the dish's seated customers
    less the discount of every table. Once many sit, the next come in groups of up to
    an eighth of them, so a frequent dish takes steps by the logarithm of its customers.
    """
    order = np.argsort(-customers, kind="stable")
    left, weight = customers[order].astype(np.int64), fresh[order]
    tables = (left > 0).astype(np.int64)
    here, more = 1, int(np.count_nonzero(left > 1))
    while more:
        group = np.minimum(max(1, here // 8), left[:more] - here)
        joins = here - discount * tables[:more]
        tables[:more] += rng.binomial(group, weight[:more] / (weight[:more] + joins))
        here += max(1, here // 8)
        more = int(np.searchsorted(-left, -here, side="left"))
    out = np.empty_like(tables)
    out[order] = tables
    return out


def discount(counts: np.ndarray) -> float:
    """The discount that fits the share of words seen once and twice."""
    once, twice = float((counts == 1).sum()), float((counts == 2).sum())
    return float(np.clip(once / (once + 2 * twice), 0.1, 0.95)) if once else 0.5


def seat(word: np.ndarray, context: np.ndarray, count: np.ndarray, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seat one shard's pairs (sorted by word; ``word`` numbers them from 0) and their words in the parent.

    Returns for each pair its customers' discounted weight and its discount, and for
    each word ``(weight, discount, customers)`` in the parent. Other shards hold
    other words of the same restaurants, spread by hash; the sampler takes them
    to have as many tables as this one.
    """
    rng = np.random.default_rng([seed, len(word)])
    n_words = int(word[-1]) + 1 if len(word) else 0
    tables = (count > 0).astype(np.float64)
    d = discount(count)
    many = np.flatnonzero(count > 1)
    if len(many):
        now, total = tables.copy(), np.zeros(len(many))
        for k in range(SETTLE + AVERAGE):
            guests = np.bincount(word, now, n_words)
            parent = np.maximum(guests - d, 0.1) / max(1.0, shards * guests.sum())
            in_room = np.bincount(context, now, CLASSES) * shards
            now[many] = seated(count[many], (STRENGTH + d * in_room[context[many]]) * parent[word[many]], d, rng)
            total += now[many] if k >= SETTLE else 0
        tables[many] = total / AVERAGE
    guests = np.bincount(word, tables, n_words)
    known = np.flatnonzero(guests > 0)
    root = np.zeros((3, n_words))
    if len(known):
        whole = np.maximum(1, np.round(guests[known])).astype(np.int64)
        d0 = discount(whole)
        now, total = np.ones(len(known)), np.zeros(len(known))
        for k in range(SETTLE + AVERAGE):
            fresh = (STRENGTH + d0 * shards * now.sum()) / (shards * len(known) + 1)
            now = seated(whole, np.full(len(known), fresh), d0, rng)
            total += now if k >= SETTLE else 0
        less = np.minimum(d0 * total / AVERAGE, guests[known])
        root[:, known] = guests[known] - less, less, guests[known]
    return count - d * tables, d * tables, root


def _chunks(shards: int):
    """Cut texts into chunks and count their word pairs by shard of the vocabulary."""
    bits = np.uint64(64 - (shards.bit_length() - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for no, chunk in enumerate(slices(batches, "text", CHUNK_CHARS)):
            parts, sizes = [], []
            for piece in slices(iter([chunk]), "text"):
                words = find_words(piece.column("text"))
                n = words.counts
                parts.append(np.insert(words.hash, np.cumsum(n), END))
                sizes.append(n + 1)
            word, n = np.concatenate(parts), np.concatenate(sizes)
            text = np.repeat(np.arange(len(n), dtype=np.uint16), n)
            context = (np.append(END, word[:-1]) >> np.uint64(20)).astype(np.uint16)
            learn = ~np.repeat(chunk.column("held_out").to_numpy(zero_copy_only=False), n)
            order = np.argsort(context, kind="stable")
            order = order[np.argsort(word[order], kind="stable")]
            word, context, text, learn = word[order], context[order], text[order], learn[order]
            new_word = np.append(True, word[1:] != word[:-1])
            new = new_word | np.append(True, context[1:] != context[:-1])
            pair = np.flatnonzero(new)
            times = np.diff(np.append(pair, len(word)))
            seen = np.add.reduceat(learn.astype(np.uint32), pair)
            shard = (word[pair] >> bits).astype(np.int64) if shards > 1 else np.zeros(len(pair), np.int64)
            ids = chunk.column("doc_id")
            for s in np.unique(shard).tolist():
                lo, hi = np.searchsorted(shard, [s, s + 1])
                at, to = pair[lo], pair[hi] if hi < len(pair) else len(word)
                starts = np.flatnonzero(new_word[pair[lo:hi]])
                data = (
                    word[pair[lo:hi]][starts], np.diff(np.append(starts, hi - lo)).astype(np.uint32), context[pair[lo:hi]],
                    seen[lo:hi].astype(np.uint32), times[lo:hi].astype(np.uint32), text[at:to],
                )
                columns = [pa.array([(task << 32) + no]), pa.array([s], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in data)]
                first = lo == 0
                columns.append(pa.array([ids.to_pylist() if first else None], pa.list_(pa.int64())))
                columns.append(pa.array([n.tolist() if first else None], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "shard", "words", "pairs", "context", "seen", "times", "texts", "ids", "sizes"])

    return count


def _seat_shard(shards: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]
        words, pairs, contexts, seen = read("words", np.uint64), read("pairs", np.uint32), read("context", np.uint16), read("seen", np.uint32)
        names, word_at = np.unique(np.concatenate(words), return_inverse=True)
        key = np.repeat(word_at, np.concatenate(pairs)).astype(np.int64) * CLASSES + np.concatenate(contexts)
        keys, at = np.unique(key, return_inverse=True)
        count = np.bincount(at, np.concatenate(seen), len(keys))
        word, context = keys // CLASSES, keys % CLASSES
        weight, less, root = seat(word, context, count, shards, int(table.column("shard")[0].as_py()))
        known = np.bincount(word, count, len(names))
        totals = np.concatenate([
            np.bincount(context, count, CLASSES), np.bincount(context, less, CLASSES),
            [root[2].sum(), root[1].sum(), known.sum(), (known > 0).sum()],
        ])
        cut_pairs, cut_words = np.cumsum([len(x) for x in contexts])[:-1], np.cumsum([len(x) for x in words])[:-1]
        spread = lambda x, i, cuts, kind: [y.tobytes() for y in np.split(x[i].astype(kind), cuts)]
        return pa.table({
            "chunk": pa.array([*table.column("chunk").to_pylist(), -1], pa.int64()),
            "shard": pa.array([*table.column("shard").to_pylist(), 0], pa.int32()),
            "weight": pa.array([*spread(weight, at, cut_pairs, np.float32), totals.tobytes()], pa.binary()),
            "parent": pa.array([*spread(root[0], word_at, cut_words, np.float32), b""], pa.binary()),
            "known": pa.array([*spread(known, word_at, cut_words, np.uint32), b""], pa.binary()),
        })

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; rows that aren't held out
    teach the model. A text's tokens are its lower-cased words and an end;
    ``n_known`` of them occur in training texts, which have ``train_tokens``
    altogether. ``score`` is the model's log10 probability of the text and
    ``base_score`` that of single words with one added to each count. A null
    text counts as empty and a null ``held_out`` as not held out. Rows may repeat.
    """
    spark = docs.sparkSession
    # By the amount of text alone, so that scores are the same on every cluster.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(SHARDS, 1 << (size // SHARD_BYTES).bit_length())
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    binary = "words binary, pairs binary, context binary, seen binary, times binary, texts binary"
    chunks = stored(rows.mapInArrow(_chunks(shards), f"chunk bigint, shard int, {binary}, ids array<bigint>, sizes array<bigint>"), "word-pairs")
    asked = chunks.select("chunk", "shard", "words", "pairs", "context", "seen")
    seated = stored(
        asked.groupBy("shard").applyInArrow(_seat_shard(shards), "chunk bigint, shard int, weight binary, parent binary, known binary"), "seating"
    )
    sums = summed(seated.where("chunk = -1").select(F.lit(0).alias("part"), F.col("weight").alias("data")), np.float64)
    totals = spark.sparkContext.broadcast(sums.get(0, np.zeros(2 * CLASSES + 4)))

    def score(posts: pa.Table, values: pa.Table) -> pa.Table:
        posts, values = posts.sort_by("shard"), values.sort_by("shard")
        read = lambda t, name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in t.column(name)])
        guests, less = totals.value[:CLASSES], totals.value[CLASSES : 2 * CLASSES]
        root_guests, root_less, n_train, n_words = totals.value[2 * CLASSES :]
        pairs, context, times = read(posts, "pairs", np.uint32), read(posts, "context", np.uint16), read(posts, "times", np.uint32)
        text = read(posts, "texts", np.uint16)
        parent = (read(values, "parent", np.float32) + (STRENGTH + root_less) / (n_words + 1)) / (STRENGTH + root_guests)
        known = read(values, "known", np.uint32).astype(np.float64)
        chance = (read(values, "weight", np.float32) + (STRENGTH + less[context]) * np.repeat(parent, pairs)) / (STRENGTH + guests[context])
        base = np.log10((known + 1) / (n_train + n_words + 1))
        ids = next(x for x in posts.column("ids").to_pylist() if x is not None)
        sizes = next(x for x in posts.column("sizes").to_pylist() if x is not None)
        add = lambda x: np.bincount(text, np.repeat(x, times), len(ids))
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "n_tokens": pa.array(sizes, pa.int64()),
            "n_known": add(np.repeat(known > 0, pairs)).astype(np.int64), "train_tokens": np.full(len(ids), int(n_train)),
            "base_score": add(np.repeat(base, pairs)), "score": add(np.log10(chance)),
        })

    posts = chunks.select("chunk", "shard", "pairs", "context", "times", "texts", "ids", "sizes")
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return posts.groupBy("chunk").cogroup(seated.where("chunk <> -1").groupBy("chunk")).applyInArrow(score, schema)


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents under a model that six sevenths of them teach."""
    docs = read_table(spark, data_dir, "documents")
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(docs.select("doc_id", "text", held_out().alias("held_out")))
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
