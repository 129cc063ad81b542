"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barlane-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/barlane/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for reuse across writes within the block. Lost partitions are recomputed."""
    if frame.is_cached:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute `frame` and truncate its lineage with a reliable checkpoint."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(frame.sparkSession))
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Write `frame` to shared storage as Parquet and read it back.

    Intended for the lookup side of a join. Spark then has accurate size statistics and broadcasts
    it only if it is below the session's threshold. Otherwise both sides use a plain shuffle,
    which is the plan shape that AQE needs to split skewed partitions.
    """
    staging_path = make_unique_path(frame.sparkSession, "staged")
    frame.write.parquet(staging_path)
    return frame.sparkSession.read.schema(frame.schema).parquet(staging_path)
