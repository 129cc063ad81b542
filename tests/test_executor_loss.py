"""Tests that jobs produce correct results when all executor state is lost mid-run."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from barlane import workspace
from barlane.plans.index import PLANS
from barlane.schemas import REJECT_SCHEMA
from barlane.sources.datasets import stored_log
from barlane.streaming.bars import deduplicate_bars
from barlane.streaming.ingest import ingest_tolerant
from tests.comparing import STATEMENTS, assert_matches_sql


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def make_executor_loss_sink(table):
    """Return a sink that caches its input, simulates executor loss, then appends to `table`."""

    def append(df, load_id):
        with workspace.cached(df):
            df.count()
            simulate_executor_loss(table.spark)
            table.append(df, load_id)

    return SimpleNamespace(schema=table.schema, append=append)


def test_ingest_recovers_from_executor_loss_between_writes(spark, outputs, hostile_dir):
    bars_table = outputs.table("bars")
    rejects_table = outputs.table("rejects", REJECT_SCHEMA)
    log = stored_log(spark, hostile_dir)
    ingest_tolerant(
        log, None, bars_table, outputs.run(), make_executor_loss_sink(rejects_table)
    ).awaitTermination()
    rejected_df = rejects_table.read().select("msg_value", "reason")
    combined_df = bars_table.read().unionByName(rejected_df, allowMissingColumns=True)
    assert_matches_sql(combined_df, hostile_dir, STATEMENTS["ingest_tolerant"])


@pytest.mark.parametrize(
    "name", ["bar_revision_history", "comovement_clusters", "resolve_symbol_renames"]
)
def test_plan_recovers_from_executor_loss_after_each_checkpoint(
    spark, hostile_dir, monkeypatch, name
):
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    assert_matches_sql(PLANS[name](spark, hostile_dir), hostile_dir, STATEMENTS[name])
