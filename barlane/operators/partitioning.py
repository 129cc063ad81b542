"""Repartitioning helpers for balancing rows across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barlane.functions.sql import comma_separated


def has_low_parallelism(scan: DataFrame, tasks_per_core: float = 0.75) -> bool:
    """Return whether a file scan has few enough tasks to justify a shuffle. False for large inputs."""
    return scan.rdd.getNumPartitions() < tasks_per_core * _default_parallelism(scan)


def repartition_evenly(
    df: DataFrame, *unique_key: str, shares: int | None = None
) -> DataFrame:
    """Repartition evenly into `shares` partitions, by default one per core.

    The assignment is deterministic across retries. The key is hashed first; otherwise Spark would
    skip the repartition after a shuffle on the same key, then coalesce that shuffle's small
    partitions.
    """
    return df.repartition(
        shares or _default_parallelism(df),
        expr(f"xxhash64({comma_separated(unique_key)})"),
    )


def repartition_messages(messages: DataFrame) -> DataFrame:
    """Repartition by partition and offset, avoiding skew from hot keys or duplicate payloads."""
    return repartition_evenly(messages, "msg_partition", "msg_offset")


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join in which the other side may have a skewed key.

    AQE splits a skewed partition only if both sides come directly from a shuffle. An aggregate
    on the join key is already partitioned by it and would otherwise be joined without one.
    """
    return aggregated.hint("rebalance")


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
