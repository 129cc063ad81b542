"""Tests for relaying raw topics to clean and dead-letter topics, using synthetic messages."""

from __future__ import annotations

import json
from random import Random

from barlane.plans.statements import add_shared_ctes
from barlane.plans.streams import stream_relay_topic
from barlane.streaming.relay import relay_topics
from tests.building import append_messages, message, payload
from tests.comparing import assert_matches_sql

EXPECTED_SQL = """
    SELECT 'bars_clean' AS topic, encode(symbol || '|' || date) AS msg_key,
           symbol, date, open, high, low, close, vwap
    FROM keyed_bars
    UNION ALL BY NAME
    SELECT 'bars_dead' AS topic, msg_key, msg_value AS dead_value
    FROM topic_messages ANTI JOIN keyed_bars USING (topic, msg_partition, msg_offset)"""


def test_routes_every_message_to_clean_or_dead_letter_topic(spark, hostile_dir):
    relayed_df = stream_relay_topic(spark, hostile_dir)
    assert_matches_sql(
        relayed_df.drop("msg_partition"), hostile_dir, add_shared_ctes(EXPECTED_SQL)
    )


def test_preserves_per_key_order_and_partition_across_restarts(outputs):
    log, closes = outputs.log(), list(range(60))
    for batch in (closes[:40], [], closes[40:]):
        shuffled = Random(0).sample(batch, len(batch))
        for chunk in (shuffled[::2], shuffled[1::2]):
            append_messages(
                log, [message(close, payload(close=str(close))) for close in chunk]
            )
        relay_topics(
            log, ["bars"], log, "clean", "dead", outputs.run()
        ).awaitTermination()
    clean_rows = log.read(["clean"]).sort("msg_offset").collect()
    assert [json.loads(row.msg_value)["close"] for row in clean_rows] == closes
    assert len({(row.msg_key, row.msg_partition) for row in clean_rows}) == 1
