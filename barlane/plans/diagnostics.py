"""Diagnostic reports on messages, topics and consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlane.analytics import messages, sketches, topics, traffic
from barlane.functions.dates import DateRange
from barlane.plans.context import (
    LAST_PUBLISH_DATE,
    LOADER_GROUP,
    SNAPSHOT_AT,
    PlanOutputs,
    read_repartitioned_messages,
)
from barlane.sources.datasets import read_table, stored_log


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's bar fields as strings, or report why it is not valid UTF-8 JSON."""
    return messages.staged_fields(read_repartitioned_messages(spark, data_dir))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that fail the required-key check, with their missing keys."""
    return messages.missing_fields(read_repartitioned_messages(spark, data_dir))


def coerce_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that were not sent as JSON numbers, with their coerced values."""
    return messages.coerced_prices(read_repartitioned_messages(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of unvalidated messages that do not conform to the bar table schema."""
    return messages.schema_misfits(read_repartitioned_messages(spark, data_dir))


def apply_error_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each ingestion policy would load, drop, skip or fail on."""
    return messages.compare_policies(read_repartitioned_messages(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each published field and JSON type, and when it was first and last seen."""
    return messages.schema_drift(read_repartitioned_messages(spark, data_dir))


def sample_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, uniform sample of 100 rejected messages per reason."""
    return messages.sample_rejects(read_repartitioned_messages(spark, data_dir))


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, offset range and skew of each topic partition."""
    return topics.compute_partition_stats(stored_log(spark, data_dir).read())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges within each partition."""
    return topics.find_offset_gaps(stored_log(spark, data_dir).read())


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages in each partition."""
    return topics.compute_lateness(stored_log(spark, data_dir).read())


def latest_message_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message for each key, excluding deleted keys."""
    return topics.get_latest_per_key(stored_log(spark, data_dir).read())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the committed offset, lag and rewinds per consumer group and partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    return topics.consumer_lag(stored_log(spark, data_dir).read(), commits)


def consumer_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loader group's publish-to-commit latency for each partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    return topics.compute_commit_latency(
        stored_log(spark, data_dir).read(), commits, LOADER_GROUP
    )


def message_key_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that span multiple partitions or do not match the payload's symbol."""
    return topics.find_key_violations(read_repartitioned_messages(spark, data_dir))


def first_blocking_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next message per partition that will block the loader group's validating ingest."""
    commits = read_table(spark, data_dir, "offset_commits")
    return topics.find_first_blocking_messages(
        stored_log(spark, data_dir), commits, LOADER_GROUP
    )


def resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each symbol's traffic consists of duplicate bars."""
    return traffic.count_resends(read_repartitioned_messages(spark, data_dir))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bar's price revisions with their validity intervals and return the table."""
    revisions = traffic.build_revision_history(
        read_repartitioned_messages(spark, data_dir)
    )
    outputs = PlanOutputs(spark, "bar_revision_history")
    return outputs.table("revisions", traffic.REVISION_SCHEMA, rows=revisions).read()


def bar_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed-to-topic latency for each published bar in the month of the last publish."""
    return traffic.compute_delivery_latency(
        read_table(spark, data_dir, "feed_history"),
        read_table(spark, data_dir, "symbol_universe"),
        read_repartitioned_messages(spark, data_dir),
        DateRange(LAST_PUBLISH_DATE.replace(day=1), LAST_PUBLISH_DATE),
    )


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct symbol and bar counts."""
    day_summaries = sketches.build_day_summaries(
        read_repartitioned_messages(spark, data_dir)
    )
    outputs = PlanOutputs(spark, "approx_distinct_bars")
    summary_table = outputs.table(
        "day_summaries", sketches.DAY_SUMMARY_SCHEMA, rows=day_summaries
    )
    return sketches.estimate_distinct_bars(summary_table.read())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for roughly 1% or more of a topic's keyed messages."""
    return sketches.find_hot_keys(stored_log(spark, data_dir).read())


def approx_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the bar table's keys and check incoming bars against it."""
    filter_blocks = sketches.build_bloom_filter(
        read_table(spark, data_dir, "daily_bars")
    )
    outputs = PlanOutputs(spark, "approx_already_loaded")
    table = outputs.table(
        "key_filter", sketches.BLOOM_FILTER_SCHEMA, rows=filter_blocks
    )
    return sketches.probe_bloom_filter(
        read_repartitioned_messages(spark, data_dir), table.read()
    )


def bars_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published bars as of `SNAPSHOT_AT` (mid-October), ignoring later corrections."""
    return traffic.get_bars_as_of(stored_log(spark, data_dir), None, SNAPSHOT_AT)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that each consumer group may have reprocessed after an offset rewind."""
    commits = read_table(spark, data_dir, "offset_commits")
    return topics.find_redelivered_messages(stored_log(spark, data_dir), commits)
