"""Tests for reading from and publishing to topics. All messages and client settings are synthetic."""

from __future__ import annotations

import json
import os
import time
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from barlane import cli
from barlane.jobs.ingest import Loader
from barlane.operators.offsets import OffsetRanges, filter_offset_ranges
from barlane.schemas import MESSAGE_SCHEMA, OFFSET_RANGE_SCHEMA, REJECT_SCHEMA
from barlane.sources.topics import FolderLog, KafkaLog, Start
from barlane.streaming.ingest import archive_topics, ingest_stream
from tests.building import (
    NOON,
    append_messages,
    make_df,
    message,
    make_messages,
    payload,
    session_settings,
)
from tests.comparing import assert_same_rows, collect_rows

# Dummy settings: no connection is made to this address, and the password is not a real credential.
BOOTSTRAP_SERVERS = "broker.invalid:9092"
CLIENT_SETTINGS = {
    "security.protocol": "SASL_SSL",
    "sasl.jaas.config": "password=made-up",
}


@pytest.fixture(scope="module")
def broker(spark, tmp_path_factory):
    """Return a KafkaLog backed by a fake connector, and the directory that records its writes.

    The connector uses Kafka's schema and emits one message containing the options it received.
    """
    sent_dir = tmp_path_factory.mktemp("sent")
    noon = NOON

    class Echo(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint,"
                " timestamp timestamp, timestampType int"
            )

        def records(self):
            return iter(
                [(None, json.dumps(dict(self.options)).encode(), "bars", 1, 5, noon, 0)]
            )

        def reader(self, schema):
            class Reader(DataSourceReader):
                def read(_, partition):
                    return self.records()

            return Reader()

        def simpleStreamReader(self, schema):
            class Reader(SimpleDataSourceStreamReader):
                def initialOffset(_):
                    return {"sent": 0}

                def read(_, start):
                    return iter(()) if start["sent"] else self.records(), {"sent": 1}

            return Reader()

        def writer(self, schema, overwrite):
            class Writer(DataSourceWriter):
                def write(_, rows):
                    options = json.dumps(dict(self.options))
                    for row in rows:
                        (sent_dir / row.value.decode()).write_text(options)
                    return WriterCommitMessage()

            return Writer()

    spark.dataSource.register(Echo)
    stream_options = {"maxOffsetsPerTrigger": "9"}
    log = KafkaLog(
        spark,
        BOOTSTRAP_SERVERS,
        CLIENT_SETTINGS,
        stream_options,
        partition_counts={"bars": 3},
        format="Echo",
    )
    return log, sent_dir


def has_client_settings(options):
    expected = {"bootstrap.servers": BOOTSTRAP_SERVERS, **CLIENT_SETTINGS}
    return all(options[f"kafka.{key}"] == value for key, value in expected.items())


def test_ingest_passes_options_to_kafka_connector(broker, outputs):
    log, _ = broker
    rejects = outputs.table("rejects", REJECT_SCHEMA)
    loader = Loader(outputs.table("bars"), rejects)
    run_config = outputs.run(every="100 milliseconds")
    query = ingest_stream(log, ["bars", "more"], loader, run_config, start=Start.LATEST)
    query.processAllAvailable()
    query.stop()
    ((*position, value, _),) = collect_rows(rejects.read())
    options = json.loads(value)
    assert position == ["bars", 1, 5]
    assert has_client_settings(options)
    assert options["subscribe"] == "bars,more"
    assert (options["startingoffsets"], options["maxoffsetspertrigger"]) == (
        "latest",
        "9",
    )
    assert "made-up" not in repr(log)


def test_kafka_stream_sets_max_offsets_per_trigger_by_default(broker, outputs):
    log = replace(broker[0], stream_options={})
    rejects = outputs.table("rejects", REJECT_SCHEMA)
    run_config = outputs.run(every="100 milliseconds")
    query = ingest_stream(
        log, ["bars"], Loader(outputs.table("bars"), rejects), run_config
    )
    query.processAllAvailable()
    query.stop()
    assert int(json.loads(rejects.read().first().msg_value)["maxoffsetspertrigger"]) > 0


def test_kafka_batch_read_fetches_only_requested_offset_ranges(spark, broker):
    log, _ = broker
    bounds_df = make_df(
        spark, [("bars", 1, 4, 6), ("other", 0, 9)], OFFSET_RANGE_SCHEMA
    )
    messages_df = log.read(["bars"], OffsetRanges(bounds_df))
    assert messages_df.dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    options = json.loads(messages_df.first().msg_value)
    assert json.loads(options["startingoffsets"]) == {
        "bars": {"0": -2, "1": 4, "2": -2}
    }
    assert json.loads(options["endingoffsets"]) == {"bars": {"0": -1, "1": 6, "2": -1}}
    options = json.loads(
        log.read(None, OffsetRanges(bounds_df, others=False)).first().msg_value
    )
    assert json.loads(options["assign"]) == {"bars": [1], "other": [0]}
    assert "subscribepattern" not in options
    inverted_bounds_df = make_df(spark, [("bars", 1, 6, 4)], OFFSET_RANGE_SCHEMA)
    assert log.read(None, OffsetRanges(inverted_bounds_df, others=False)).isEmpty()
    with pytest.raises(ValueError, match="partition counts"):
        log.read(["other"], OffsetRanges(bounds_df))


def test_backlog_load_passes_starting_and_ending_offsets_to_kafka(
    spark, broker, outputs, monkeypatch
):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    monkeypatch.setattr(cli, "KafkaLog", partial(KafkaLog, format=broker[0].format))
    table_args = [
        f"--{name}={outputs.path(name)}" for name in ("table", "rejects", "positions")
    ]
    for _ in range(2):
        cli.main(
            [
                "load",
                f"--log=kafka://{BOOTSTRAP_SERVERS}",
                "--topics=bars",
                "--partitions=2",
                *table_args,
            ]
        )
    read_options = [
        json.loads(row[3])
        for row in collect_rows(outputs.table("rejects", REJECT_SCHEMA).read())
    ]
    assert sorted(
        (options["startingoffsets"], options["endingoffsets"])
        for options in read_options
    ) == [
        (json.dumps({"bars": {0: -2, 1: start}}), '{"bars": {"0": -1, "1": -1}}')
        for start in (-2, 6)
    ]


def test_kafka_publish_sets_topic_option(spark, broker):
    log, sent_dir = broker
    log.publish(
        "bars", make_df(spark, [(None, b"hello")], "msg_key binary, msg_value binary")
    )
    options = json.loads((sent_dir / "hello").read_text())
    assert has_client_settings(options) and options["topic"] == "bars"


def test_folder_log_publish_appends_and_partitions_by_key(spark, outputs):
    log = outputs.log()
    for value in (b"first", b"second"):
        messages = [(key and bytes([key]), value) for key in [None, *range(1, 30)] * 2]
        log.publish(
            "bars", make_df(spark, messages, "msg_key binary, msg_value binary")
        )
    stored_rows = log.read(["bars"]).sort("msg_offset").collect()
    assert (
        sorted(row.msg_value for row in stored_rows)
        == [b"first"] * 60 + [b"second"] * 60
    )
    for partition in range(3):
        partition_rows = [row for row in stored_rows if row.msg_partition == partition]
        assert [row.msg_offset for row in partition_rows] == list(
            range(len(partition_rows))
        )
        assert [row.msg_value for row in partition_rows] == sorted(
            row.msg_value for row in partition_rows
        )
    assert {row.msg_partition for row in stored_rows} == {0, 1, 2}
    assert (
        len({(row.msg_key, row.msg_partition) for row in stored_rows if row.msg_key})
        == 29
    )
    assert log.read(["other"]).isEmpty()


def test_publish_resumes_from_last_offset_without_scanning_topic(
    spark, outputs, monkeypatch
):
    log = replace(outputs.log(), partitions=1)
    append_messages(log, [message(2**40, b"from elsewhere")])
    messages_df = spark.range(0, 9, 1, 4).selectExpr(
        "X'' AS msg_key", "binary(string(id)) AS msg_value"
    )
    log.publish("bars", messages_df)
    with monkeypatch.context() as patch:
        patch.delattr(FolderLog, "_stored")
        log.publish("bars", messages_df.limit(0))
        log.publish("bars", messages_df)
    values = [b"from elsewhere", *[b"%d" % number for number in range(9)] * 2]
    assert_same_rows(
        log.read().select("msg_offset", "msg_value"), enumerate(values, 2**40)
    )


def test_file_with_year_old_mtime_is_ingested_after_restart(spark, outputs, tmp_path):
    log = FolderLog(spark, str(tmp_path))
    table = outputs.table("bars")
    for offset, age_days in enumerate((0, 365)):
        existing_files = set(tmp_path.glob("*.parquet"))
        append_messages(log, [message(offset, payload())])
        (new_file,) = set(tmp_path.glob("*.parquet")) - existing_files
        os.utime(new_file, (time.time() - age_days * 86_400,) * 2)
        ingest_stream(log, None, Loader(table), outputs.run()).awaitTermination()
    assert table.read().count() == 2


def test_many_offset_ranges_push_down_a_bounded_number_of_filters(
    spark, outputs, capsys
):
    log = outputs.log()
    append_messages(
        log,
        [
            message(n + step, None, partition=n)
            for n in range(1000)
            for step in range(3)
        ],
    )
    bounds_df = make_df(
        spark, [("bars", n, n + 1, n + 2) for n in range(1000)], OFFSET_RANGE_SCHEMA
    )
    for include_others in (False, True):
        filtered_df = log.read(None, OffsetRanges(bounds_df, include_others)).select(
            "msg_partition", "msg_offset"
        )
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
            filtered_df.explain()
        pushed_filters = capsys.readouterr().out.partition("PushedFilters")[2]
        assert (
            pushed_filters.count("GreaterThanOrEqual(msg_offset")
            == pushed_filters.count("LessThan(msg_o")
            == 32
        )
        assert_same_rows(filtered_df, [(n, n + 1) for n in range(1000)])


@pytest.mark.parametrize("envelopes", [1, 2, 32])
@pytest.mark.parametrize("others", [True, False])
def test_filter_offset_ranges(spark, envelopes, others):
    messages = [
        row
        for partition in range(5)
        for row in make_messages([None] * 4, partition=partition)
    ]
    bounds = [
        ("bars", 0, 1, 3),
        ("bars", 1, 3, None),
        ("bars", 2, None, 1),
        ("bars", 3, 2, -5),
    ]
    ranges = OffsetRanges(make_df(spark, bounds, OFFSET_RANGE_SCHEMA), others)
    filtered_df = filter_offset_ranges(
        make_df(spark, messages, MESSAGE_SCHEMA), ranges, envelopes
    )
    unlisted_partition_rows = [(4, offset) for offset in range(4)] if others else []
    assert filtered_df.columns == MESSAGE_SCHEMA.names
    expected = [(0, 1), (0, 2), (1, 3), (2, 0), *unlisted_partition_rows]
    assert_same_rows(filtered_df.select("msg_partition", "msg_offset"), expected)


def test_archive_stores_each_message_once_and_can_be_replayed(spark, outputs):
    log = outputs.log()
    archive_dir = outputs.path("archive")
    batches = [
        [message(0, b"\xff", key=b""), message(0, b"left out", topic="Bars")],
        [message(1, None, seconds=-13 * 3600)],
        [],
    ]
    for batch in batches:
        append_messages(log, batch)
        archive_topics(log, ["bars"], archive_dir, outputs.run()).awaitTermination()
    assert_same_rows(
        FolderLog(spark, archive_dir).read(), [batches[0][0], batches[1][0]]
    )
    days_df = spark.read.parquet(archive_dir).selectExpr(
        "msg_offset", "string(msg_day)"
    )
    assert_same_rows(days_df, [(0, "2024-10-01"), (1, "2024-09-30")])
    rejects = outputs.table("rejects", REJECT_SCHEMA)
    loader = Loader(outputs.table("bars"), rejects)
    ingest_stream(
        FolderLog(spark, archive_dir), None, loader, outputs.run("replay")
    ).awaitTermination()
    assert_same_rows(
        rejects.read().select("reason"), [("bad_utf8",), ("null_payload",)]
    )


def test_stream_rejects_string_instead_of_topic_list(outputs):
    with pytest.raises(TypeError):
        outputs.log().stream("bars")
