"""SparkSession factories for command-line jobs, tests and local runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_BASE_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One symbol can account for a third of the rows, so handling skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs share much of their generated code, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.files.openCostInBytes": "256k",
}


def cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """A session that takes its master, sizes and `spark.checkpoint.dir` from spark-submit."""
    builder = SparkSession.builder.appName("barlane")
    return builder.config(map={**_BASE_CONFIG, **(settings or {})}).getOrCreate()


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with `cores` worker threads."""
    resource_config = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return cluster_session({**_LOCAL_CONFIG, **resource_config, **(settings or {})})
