"""Session helpers: where jobs keep the folders they write.

Jobs that store layers, results or intermediate tables write below the shared
folder that ``spark.checkpoint.dir`` names. A session without that setting is
an error: a machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 64  # months that a task writes side by side; rows of any further months are sorted first


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session."""
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; set it to a folder every executor can reach")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder (created by writers)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Writes started within it keep one file open per folder instead of sorting all rows of a task by folder.

    A sort holds the task's whole share of the input, as unpacked rows; open
    files hold it packed. A limit that the session already sets stays.
    """
    before = spark.conf.get(OPEN_FILES_KEY, None)
    if before is None:
        spark.conf.set(OPEN_FILES_KEY, OPEN_FILES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES_KEY)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back: later steps start from the files.

    Unlike a cached table it survives the loss of executors, and steps that
    read it twice see the same rows.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
