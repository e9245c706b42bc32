"""The corpus pipeline: from raw documents to token ids, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm import byte_bpe, jaccard_join, mixing, personal_data, toxicity
from demandcast.session import stored
from demandcast.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model learnt from the labels of those that aren't held out."""
    return toxicity.drop_toxic(docs, toxicity.learn_from_labels(docs, read_table(spark, data_dir, "labels")))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard_join.keep_one_per_class(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs, personal_data.learn(docs))


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.mixed(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id`` and token ids (little-endian 32-bit integers) of every document of the mix."""
    return byte_bpe.encode(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("source mix", mixed_by_source),
    ("tokens", as_tokens),
]


def release_finished(spark: SparkSession) -> None:
    """Free what finished stages hold.

    Spark removes their shuffle files and broadcasts from the executors only
    after the driver has collected the plans that refer to them, which a driver
    with free memory puts off. Python's references go first, as they keep plans alive.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
        release_finished(spark)
    return STAGES[-1][1](spark, docs, data_dir)
