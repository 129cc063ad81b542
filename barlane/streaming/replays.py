"""Match replayed messages to their originals within a lookback window."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barlane.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, floor_div
from barlane.functions.sql import with_columns, to_aliased_columns, is_in
from barlane.operators.ordering import running_max, running_sum, scan_in_chunks
from barlane.operators.partitioning import prepare_for_skew_join
from barlane.schemas import BIGINT, BINARY, TIMESTAMP, schema_of
from barlane.sources.live_tables import TableLayout, LiveTable, upsert_by_key
from barlane.sources.tables import Table, by_utc_day
from barlane.streaming.runner import Run
from barlane.workspace import cached, materialize

_POSITION_SCHEMA = schema_of(msg_partition=BIGINT, msg_offset=BIGINT, msg_ts=TIMESTAMP)
MESSAGE_DIGEST_SCHEMA = schema_of(_POSITION_SCHEMA, digest=BINARY)
MATCH_SCHEMA = schema_of(
    MESSAGE_DIGEST_SCHEMA, originals=BIGINT, last_original_ts=TIMESTAMP
)
MESSAGE_DAY_PARTITIONING = by_utc_day("msg_ts")
MATCH_LAYOUT = TableLayout(
    MATCH_SCHEMA, MESSAGE_DAY_PARTITIONING, upsert_by_key(MESSAGE_DIGEST_SCHEMA.names)
)


def match_replays(
    originals: DataFrame,
    replays: DataFrame,
    digest_table: Table,
    matches: LiveTable,
    run: Run,
    lookback_hours: int = 24,
) -> StreamingQuery:
    """Maintain one row per replayed message in `matches`, with the count and latest timestamp of
    the originals that had the same payload in the preceding `lookback_hours`.

    A stream-stream join would emit every pair of equal payloads and delay unmatched replays until
    the watermark passed. Instead, each original's SHA-256 digest is appended to `digest_table`,
    which uses `MESSAGE_DAY_PARTITIONING`. Each batch recounts the replays that share one of its
    digests in the affected days, and upserts the changed counts into the `MATCH_LAYOUT` table.
    """
    digest_table.require(MESSAGE_DAY_PARTITIONING)
    matches.require(MESSAGE_DAY_PARTITIONING)
    lookback_days = math.ceil(lookback_hours / 24)
    columns = MESSAGE_DIGEST_SCHEMA.names

    def upsert_matches(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            affected_days = _shift_days(
                matches.partitions_of(batch), range(lookback_days + 1)
            )
            if not affected_days:
                return
            digest_table.append(batch.filter("NOT is_replay"))
            existing = matches.lookup(
                batch.select("digest"), affected_days[0], affected_days[-1]
            )
            existing = materialize(
                existing.filter(
                    is_in(MESSAGE_DAY_PARTITIONING.expression, affected_days)
                )
            )
            recomputed = count_originals(
                digest_table.read(_shift_days(affected_days, range(-lookback_days, 1))),
                existing.selectExpr(*columns).union(
                    batch.filter("is_replay").selectExpr(*columns)
                ),
                lookback_hours * MICROS_PER_HOUR,
            )
            matches.upsert(
                recomputed.select(existing.columns).subtract(existing), load_id
            )

    hashed_messages = _hash_messages(originals, is_replay=False).union(
        _hash_messages(replays, is_replay=True)
    )
    return run.for_each_batch(hashed_messages, upsert_matches)


def count_originals(
    originals: DataFrame, replays: DataFrame, lookback_micros: int
) -> DataFrame:
    """Add the `originals` count and `last_original_ts` to each replay without a pairwise join.

    Each original contributes +1 at its timestamp and -1 when it leaves the lookback window, so a
    running sum per digest gives the count at any point in time. Originals written twice by a
    retried batch are deduplicated.
    """
    timed_replays = with_columns(replays, instant="unix_micros(msg_ts)")
    replay_events = timed_replays.filter("digest IS NOT NULL").selectExpr(
        "digest", "instant"
    )
    lookback_days = math.ceil(lookback_micros / MICROS_PER_DAY)
    day_expr = floor_div("instant", MICROS_PER_DAY)
    join_keys = replay_events.selectExpr(
        "digest", f"explode(sequence({day_expr} - {lookback_days}, {day_expr})) AS day"
    )
    timed_originals = originals.selectExpr(
        "*", "unix_micros(msg_ts) AS instant", f"{day_expr} AS day"
    )
    candidates = timed_originals.join(
        prepare_for_skew_join(join_keys.distinct()), ["digest", "day"]
    ).distinct()
    count_deltas = candidates.selectExpr(
        "digest",
        f"""stack(2, instant, 1, msg_ts, instant + {lookback_micros + 1}L, -1, NULL)
            AS (instant, change, sent)""",
    )
    timeline = materialize(
        count_deltas.unionByName(replay_events, allowMissingColumns=True)
        .groupBy("digest", "instant")
        .agg(*to_aliased_columns(change="sum(change)", sent="max(sent)"))
    )
    running_counts = scan_in_chunks(
        timeline,
        ["digest"],
        order="instant",
        width=MICROS_PER_HOUR,
        originals=running_sum("change"),
        last_sent=running_max("sent"),
    )
    return timed_replays.join(running_counts, ["digest", "instant"], "left").selectExpr(
        *MESSAGE_DIGEST_SCHEMA.names,
        "if(originals > 0, last_sent, NULL) AS last_original_ts",
        "nvl(originals, 0) AS originals",
    )


def _hash_messages(messages: DataFrame, *, is_replay: bool) -> DataFrame:
    return messages.selectExpr(
        *_POSITION_SCHEMA.names,
        "unhex(sha2(msg_value, 256)) AS digest",
        f"{is_replay} AS is_replay",
    )


def _shift_days(days: list[str], offsets: range) -> list[str]:
    shifted = {
        date.fromisoformat(day) + timedelta(offset)
        for day in days
        for offset in offsets
    }
    return sorted(day.isoformat() for day in shifted)
