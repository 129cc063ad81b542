"""Relay raw topics to a clean topic and a dead-letter topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barlane.operators.codec import encode_messages
from barlane.operators.validation import classify_messages
from barlane.schemas import BAR_FIELDS, MESSAGE_ID
from barlane.sources.topics import MessageLog, Topics
from barlane.streaming.runner import Run
from barlane.workspace import cached


def relay_topics(
    source: MessageLog,
    topics: Topics,
    target: MessageLog,
    clean_topic: str,
    dead_letter_topic: str,
    run: Run,
) -> StreamingQuery:
    """Publish accepted bars that have a symbol and date to `clean_topic`, keyed `<symbol>|<date>`.

    With this key, log compaction retains the latest message per bar rather than per symbol. All
    other messages go to `dead_letter_topic` unchanged. Messages with the same source partition and
    output key stay in order because one task publishes them. After a crash the last batch is resent.
    """
    classified = classify_messages(
        source.stream(topics, checkpoint=run.checkpoint, parallel=True)
    )
    bar_key_expr = (
        "if(reason IS NULL, concat(record.symbol, '|', record.date), NULL) AS bar_key"
    )
    original_expr = "if(bar_key IS NULL, struct(msg_key, msg_value), NULL) AS original"

    def publish_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            bars = batch.filter("bar_key IS NOT NULL").selectExpr(
                "bar_key", *MESSAGE_ID, "record.*"
            )
            ordered_bars = bars.repartition("bar_key", "topic", "msg_partition")
            ordered_bars = ordered_bars.sortWithinPartitions("msg_offset")
            target.publish(
                clean_topic, encode_messages(ordered_bars, BAR_FIELDS, key="bar_key")
            )
            target.publish(
                dead_letter_topic, batch.filter("bar_key IS NULL").select("original.*")
            )

    routed = classified.selectExpr(*MESSAGE_ID, "record", bar_key_expr, original_expr)
    return run.for_each_batch(routed, publish_batch)
