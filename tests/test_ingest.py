"""Tests for topic-to-table ingestion across restarts and crashes, using synthetic bad payloads."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from barlane.jobs.ingest import (
    Loader,
    ingest_backlog,
    ingest_batch,
    ingest_new_bars,
    replay_rejects,
)
from barlane.operators.outcomes import OUTCOME_SCHEMA, combine_outcomes
from barlane.operators.validation import Policy
from barlane.plans.ingestion import stream_progress_metrics
from barlane.schemas import (
    BAR_SCHEMA,
    COMMIT_SCHEMA,
    MESSAGE_SCHEMA,
    REJECT_SCHEMA,
    TRACED_BAR_SCHEMA,
)
from barlane.sources.datasets import stored_log
from barlane.sources.tables import BY_BAR_MONTH, BY_LOAD
from barlane.sources.topics import FolderLog, Start
from barlane.streaming.ingest import ingest_stream
from barlane.streaming.metrics import PROGRESS_SCHEMA, offset_lag, record_progress
from tests.building import (
    BAR,
    DAY,
    NOON,
    fail_once_after,
    append_messages,
    make_flat_bar,
    make_df,
    message,
    make_messages,
    payload,
    session_settings,
)
from tests.comparing import assert_same_rows

EXISTING_BAR = make_flat_bar("OLD", date(2024, 1, 1), 1.0)


@pytest.fixture
def log(outputs):
    return outputs.log()


@pytest.fixture
def table(spark, outputs):
    return outputs.table("bars", rows=make_df(spark, [EXISTING_BAR], BAR_SCHEMA))


@pytest.fixture
def rejects(outputs):
    return outputs.table("rejects", REJECT_SCHEMA)


def test_empty_topic_succeeds_without_adding_rows(outputs, log, table, rejects):
    ingest_batch(log, ["bars"], Loader(table, rejects))
    ingest_stream(
        log, ["bars"], Loader(table, rejects), outputs.run()
    ).awaitTermination()
    offsets_table = outputs.table("positions", COMMIT_SCHEMA)
    ingest_backlog(log, ["bars"], "loader", Loader(table), offsets_table)
    assert_same_rows(table.read(), [EXISTING_BAR])
    assert rejects.read().isEmpty()


def test_restart_appends_only_new_messages_without_deduplicating(
    outputs, log, table, rejects
):
    batches = [
        make_messages([payload(), b"{"]),
        make_messages([payload(), b"{}"], 2, seconds=-9e6),
        [],
    ]
    for batch in batches:
        append_messages(log, [*batch, *make_messages([payload()], topic="other")])
        ingest_stream(
            log, ["bars"], Loader(table, rejects), outputs.run()
        ).awaitTermination()
    assert_same_rows(table.read(), [EXISTING_BAR, BAR, BAR])
    assert_same_rows(
        rejects.read(),
        [("bars", 0, 1, b"{", "bad_json"), ("bars", 0, 3, b"{}", "missing_field")],
    )


@pytest.mark.parametrize(
    ("policy", "bad", "reason"),
    [
        (Policy.VALIDATED, payload(open='"n/a"'), "bad_number"),
        (Policy.PASSTHROUGH, payload(volume="7"), "unknown_field"),
    ],
)
def test_strict_policy_fails_on_invalid_message_every_run(
    outputs, log, table, policy, bad, reason
):
    loader = Loader(table, policy=policy)
    append_messages(log, make_messages([payload()]))
    ingest_stream(log, ["bars"], loader, outputs.run()).awaitTermination()
    append_messages(log, make_messages([payload(), bad], 1))
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match=f"bars/0/2: {reason}"):
            ingest_stream(log, ["bars"], loader, outputs.run()).awaitTermination()
    with pytest.raises(SparkRuntimeException, match=reason):
        ingest_batch(log, ["bars"], loader)
    assert_same_rows(table.read(), [EXISTING_BAR, BAR])


def test_latest_starting_offsets_apply_only_to_first_run(outputs, log):
    table = outputs.table("bars", TRACED_BAR_SCHEMA)
    batches = [
        make_messages([payload()] * 2),
        [
            *make_messages([payload()], 2, seconds=-60),
            *make_messages([payload()], partition=1),
        ],
        make_messages([payload()], 9),
    ]
    for batch in batches:
        append_messages(log, batch)
        query = ingest_stream(
            log, None, Loader(table), outputs.run(), start=Start.LATEST
        )
        query.awaitTermination()
    assert_same_rows(
        table.read().select("msg_partition", "msg_offset"), [(0, 2), (1, 0), (0, 9)]
    )


def test_restart_with_latest_offsets_resumes_from_checkpoint(outputs, log, table):
    for offset, start in enumerate([Start.EARLIEST, Start.LATEST]):
        append_messages(log, make_messages([payload()], offset))
        ingest_stream(
            log, None, Loader(table), outputs.run(), start=start
        ).awaitTermination()
    assert_same_rows(table.read(), [EXISTING_BAR, BAR, BAR])


@pytest.mark.parametrize(
    ("failing", "step"),
    [("bars", "_write_once"), ("bars", "append"), ("rejects", "append")],
)
def test_load_partitioned_writes_are_exactly_once_after_crash(
    outputs, log, failing, step
):
    tables = {
        "bars": outputs.table("bars", TRACED_BAR_SCHEMA, BY_LOAD),
        "rejects": outputs.table("rejects", REJECT_SCHEMA, BY_LOAD),
    }
    loader = Loader(tables["bars"], tables["rejects"])
    append_messages(log, make_messages([payload(), None]))
    fail_once_after(tables[failing], step)
    with pytest.raises(StreamingQueryException, match="forced"):
        ingest_stream(log, None, loader, outputs.run()).awaitTermination()
    append_messages(log, make_messages([payload(), None], 2))
    ingest_stream(log, None, loader, outputs.run()).awaitTermination()
    assert_same_rows(
        tables["bars"].read(), [("bars", 0, 0, *BAR), ("bars", 0, 2, *BAR)]
    )
    assert_same_rows(tables["rejects"].read().select("msg_offset"), [(1,), (3,)])


def test_concurrent_queries_can_share_load_partitioned_table(outputs, log):
    table = outputs.table("bars", BAR_SCHEMA, BY_LOAD)
    append_messages(log, make_messages([payload()]))
    for query in [
        ingest_stream(log, None, Loader(table), outputs.run(name)) for name in "ab"
    ]:
        query.awaitTermination()
    assert_same_rows(table.read(), [BAR, BAR])


def test_backlog_ingestion_resumes_from_saved_offsets(spark, outputs, log):
    table = outputs.table("bars", TRACED_BAR_SCHEMA)
    offsets_table = outputs.table("positions", COMMIT_SCHEMA)
    rewound_commits = [
        (7, "loader", "bars", 0, 3),
        (8, "loader", "bars", 0, 1),
        (9, "other", "bars", 0, 2),
    ]
    commits_df = make_df(spark, rewound_commits, COMMIT_SCHEMA)
    for batch in (
        make_messages([payload(), payload(), b"{"]),
        [],
        make_messages([payload()], 5),
    ):
        append_messages(log, batch)
        ingest_backlog(
            log, ["bars"], "loader", Loader(table), offsets_table, commits_df
        )
    assert_same_rows(table.read().select("msg_offset"), [(1,), (5,)])
    assert [
        row.next_offset for row in offsets_table.read().sort("commit_id").collect()
    ] == [3, 3, 6]


def test_new_bars_are_appended_once(spark, table):
    payloads = [
        payload(),
        payload(open="1"),
        payload(symbol='"OLD"', date='"2024-01-01"'),
    ]
    messages_df = make_df(
        spark, make_messages([*payloads, payload(date="null")]), MESSAGE_SCHEMA
    )
    assert_same_rows(ingest_new_bars(messages_df, table), [BAR])
    assert ingest_new_bars(messages_df, table).isEmpty()
    assert_same_rows(table.read(), [EXISTING_BAR, BAR])


def test_replayed_rejects_are_loaded_or_rejected_with_updated_reason(
    outputs, log, table, rejects
):
    repairable_payload = payload(
        open='"1,000.5"', date='"01-10-2024"', vwap=None, Vwap="1", VWAP="2"
    )
    append_messages(
        log, make_messages([repairable_payload, payload(vwap=None, VWAP="null"), b"{"])
    )
    ingest_batch(log, None, Loader(table, rejects))
    remaining_rejects = outputs.table("remaining", REJECT_SCHEMA)
    recovered_bar = ("AAA", DAY, 1000.5, 110.0, 99.25, 105.0, 2.0)
    assert_same_rows(
        replay_rejects(rejects, table, remaining_rejects),
        [("bars", 0, 0, "missing_field", *recovered_bar)],
    )
    assert_same_rows(table.read(), [EXISTING_BAR, recovered_bar])
    reasons_df = remaining_rejects.read().select("msg_offset", "reason")
    assert_same_rows(reasons_df, [(1, "bad_number"), (2, "bad_json")])


def test_progress_and_backlog_are_recorded_once_per_batch(spark, outputs, table):
    log = FolderLog(
        spark, outputs.path("log"), stream_options={"maxFilesPerTrigger": "1"}
    )
    metrics = outputs.table("metrics", PROGRESS_SCHEMA)
    for batch_sizes in ([3, 2], [], [4]):
        for size in batch_sizes:
            append_messages(log, make_messages([payload()] * size))
        start_query = partial(ingest_stream, log, None, Loader(table), outputs.run())
        record_progress(start_query, metrics, count_messages=lambda: log.read().count())
    progress_df = metrics.read().filter(
        "rows_per_second > 0 AND batch_millis >= write_millis"
    )
    assert_same_rows(
        progress_df.select("batch_id", "input_rows", "backlog_rows"),
        [(0, 3, 2), (1, 2, 0), (2, 4, 0)],
    )


def test_records_batches_beyond_recent_progress_limit(spark, outputs, table):
    log = FolderLog(
        spark, outputs.path("log"), stream_options={"maxFilesPerTrigger": "1"}
    )
    for offset in range(5):
        append_messages(log, [message(offset, payload())])

    def run_to_completion():
        query = ingest_stream(log, None, Loader(table), outputs.run())
        query.awaitTermination()
        return query

    metrics = outputs.table("metrics", PROGRESS_SCHEMA)
    with session_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}):
        record_progress(run_to_completion, metrics, count_messages=lambda: 5)
    assert_same_rows(
        metrics.read().select("batch_id", "backlog_rows"), enumerate([4, 3, 2, 1, 0])
    )


@pytest.mark.parametrize("division", [None, BY_BAR_MONTH, BY_LOAD])
def test_each_batch_reports_dropped_messages_without_rejects_table(
    outputs, caplog, division
):
    log = outputs.log()
    reports = outputs.table("reports", OUTCOME_SCHEMA)
    loader = Loader(outputs.table("bars", BAR_SCHEMA, division), reports=reports)
    for batch in (
        make_messages([payload(), b"{", b"{}", b"{}"]),
        [message(9, b"x", seconds=-1.5)],
    ):
        append_messages(log, batch)
        query = ingest_stream(log, None, loader, outputs.run())
        query.awaitTermination()
        assert query.lastProgress.numInputRows == len(batch)
    logged_summaries = [record.message.partition(": ")[2] for record in caplog.records]
    assert logged_summaries == ["1 bad_json, 2 missing_field", "1 bad_json"]
    assert_same_rows(
        combine_outcomes(reports.read()).filter("outcome <> 'missing_field'"),
        [
            ("accepted", 1, NOON, NOON, "bars", 0, 0),
            ("bad_json", 2, NOON - timedelta(seconds=1.5), NOON, "bars", 0, 1),
        ],
    )


def test_offset_lag_is_computed_from_broker_offsets():
    kafka_source = {
        "endOffset": {"bars": {"0": 5, "1": 9}},
        "latestOffset": {"bars": {"0": 8, "1": 10}},
    }
    assert offset_lag({"sources": [kafka_source]}) == 4
    file_source = {"endOffset": {"logOffset": 1}, "latestOffset": None}
    assert offset_lag({"sources": [file_source]}) is None


def test_metrics_plan_counts_every_message(spark, small_dir):
    metrics_df = stream_progress_metrics(spark, small_dir)
    totals_df = metrics_df.selectExpr("sum(input_rows)", "min(backlog_rows)")
    assert tuple(totals_df.first()) == (stored_log(spark, small_dir).read().count(), 0)
