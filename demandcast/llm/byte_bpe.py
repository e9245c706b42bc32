"""Byte-level BPE encoding and decoding of whole texts by a given vocabulary.

Long texts are cut into overlapping chunks that are split into pre-tokens in
parallel. Two neighbouring chunks agree again from the first pre-token boundary
that both find in their overlap after a character that isn't white space (how a
run of white space is split depends on what follows it); the text is cut there,
and the pieces are encoded in parallel and joined. The result is that of
encoding the whole text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.words import slices
from demandcast.session import stored
from demandcast.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 50_000  # characters of a chunk
OVERLAP = 1_000  # characters that it has in common with the next


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The vocabulary file's tokens and ids; by default that of the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _ids(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    return np.array(encoding.encode_ordinary(text or ""), dtype="<u4").tobytes()


def _edges(text: str) -> np.ndarray:
    """Where pre-tokens begin."""
    return np.array([m.start() for m in regex.finditer(PATTERN, text)], np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        for name, text in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist(), strict=True):
            for no, at in enumerate(range(0, len(text), CHUNK)):
                yield pa.RecordBatch.from_pydict({"name": [name], "no": pa.array([no], pa.int32()), "chunk": [text[at : at + CHUNK + OVERLAP]]})


def _find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Boundaries in the two overlaps of each chunk, both counted from where the overlap begins.

    Those at the end leave out boundaries after white space, where no text may be cut.
    """
    for batch in batches:
        texts = batch.column("chunk").to_pylist()
        found = [_edges(x) for x in texts]
        head = [x[x < OVERLAP] for x in found]
        # The last two pre-tokens may go on beyond the chunk, or end elsewhere for what follows.
        tail = [(x := e[:-2])[x >= CHUNK] for e in found]
        tail = [np.array([i - CHUNK for i in e.tolist() if not x[i - 1].isspace()], np.int64) for x, e in zip(texts, tail, strict=True)]
        lists = [pa.array([y.tolist() for y in x], pa.list_(pa.int64())) for x in (head, tail)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *lists], ["name", "no", "chunk", "head", "tail"])


def _encode_long(texts: DataFrame, ranks) -> DataFrame:
    """``name, ids`` for texts of more than one chunk; ``name`` is a text's hash."""
    chunks = texts.mapInArrow(_chunks, "name string, no int, chunk string").repartition("name", "no")
    chunks = stored(chunks.mapInArrow(_find_edges, "name string, no int, chunk string, head array<bigint>, tail array<bigint>"), "chunks")
    line = Window.partitionBy("name").orderBy("no")
    meet = F.array_min(F.array_intersect("tail", F.lead("head").over(line)))
    cuts = chunks.select("name", "no", meet.alias("to"), F.lead("no").over(line).isNull().alias("last"))
    cuts = cuts.withColumn("from", F.coalesce(F.lag("to").over(line), F.lit(0)))
    # A stretch without a common boundary: that text is encoded in one go.
    whole = cuts.groupBy("name").agg(F.max(~F.col("last") & F.col("to").isNull()).alias("whole"))
    cuts = cuts.join(whole, "name")
    end = F.when(F.col("last"), F.length("chunk")).otherwise(F.lit(CHUNK) + F.col("to"))
    pieces = chunks.select("name", "no", "chunk").join(cuts, ["name", "no"])
    cut = pieces.where("not whole").select("name", "no", F.expr("substring(chunk, `from` + 1)").alias("chunk"), (end - F.col("from")).alias("n"))
    cut = cut.select("name", "no", F.substring("chunk", F.lit(1), F.col("n").cast("int")).alias("text"))
    uncut = texts.join(whole.where("whole").select("name"), "name", "left_semi").select("name", F.lit(0).alias("no"), "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in slices(batches, "text"):
            ids = [_ids(encoding, x) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("name"), batch.column("no"), pa.array(ids, pa.binary())], ["name", "no", "ids"])

    found = cut.union(uncut).repartition("name", "no").mapInArrow(encode, "name string, no int, ids binary")
    parts = found.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("no", "ids"))).alias("parts"))
    return parts.select("name", F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"))


def encode(docs: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id``, ``text``): token ids as little-endian 32-bit integers.

    A null text counts as empty and has no ids. Special tokens' strings are
    ordinary text. Other columns are ignored; rows may repeat.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks())
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > CHUNK, F.lit(False))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in slices(batches, "text"):
            ids = [_ids(encoding, x) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    done = docs.where(~is_long).mapInArrow(short, f"doc_id {kind}, ids binary")
    named = docs.where(is_long).withColumn("name", F.sha2("text", 256))
    long = _encode_long(named.select("name", "text").dropDuplicates(["name"]), ranks)
    return done.union(named.select("doc_id", "name").join(long, "name").select("doc_id", "ids"))


def decode(encoded: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``, the bytes that its ids stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: token for token, i in ranks.value.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(join, f"doc_id {kind}, ids binary, decoded binary")


def round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    done = decode(encode(read_table(spark, data_dir, "documents")))
    return done.select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
