"""Shared helpers for materializing intermediate DataFrames and preserving passthrough columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barlane.functions.sql import identifier, comma_separated
from barlane.sources.files import Folder
from barlane.workspace import make_unique_path

Materializer = Callable[[DataFrame], DataFrame]

# Replace invalid UTF-8 bytes with U+FFFD.
VALID_TEXT = "make_valid_utf8(string(text)) AS text"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to shared storage, clean up its shuffle files, and read it back.

    The written data survives executor loss, so the shuffle files are never needed again.
    """
    spark = df.sparkSession
    path = path or make_unique_path(spark, "settled")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` function that writes to a scratch directory scoped to the context."""
    root = Folder(spark, make_unique_path(spark, "steps"))
    with root.scratch() as scratch_prefix:
        yield lambda df: materialize(
            df, f"{root.path}/{scratch_prefix}{uuid.uuid4().hex}"
        )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the quoted columns of `df` whose lowercased names are not in `excluded`."""
    return [
        identifier(column) for column in df.columns if column.lower() not in excluded
    ]


def pack_passthrough_columns(docs: DataFrame) -> str:
    """Return SQL that packs all columns except `text` into a `carried` struct.

    Nesting them prevents name collisions with an operator's own columns.
    """
    return f"struct({comma_separated(columns_except(docs, 'text'))}) AS carried"


def restore_passthrough_columns(
    result: DataFrame, docs: DataFrame, *added_cols: str
) -> DataFrame:
    """Restore the columns of `docs`, using the `text` from `result`, and append `added_cols`.

    Added columns replace input columns of the same name.
    """
    restored_exprs = (
        "text" if column.lower() == "`text`" else f"carried.{column} AS {column}"
        for column in columns_except(docs, *added_cols)
    )
    return result.selectExpr(*restored_exprs, *added_cols)
