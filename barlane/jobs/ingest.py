"""Batch ingestion of messages into a table. `Loader` is shared with streaming ingestion."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barlane.functions.sql import identifier, comma_separated, literal
from barlane.operators.bars import keyed_bars
from barlane.operators.codec import decode_messages
from barlane.operators.offsets import backlog_ranges, end_offsets, committed_offsets
from barlane.operators.ordering import keep_min_by
from barlane.operators.outcomes import (
    ACCEPTED,
    OUTCOME_SCHEMA,
    write_and_collect_outcomes,
    write_and_count_rejects,
)
from barlane.operators.repair import repair_bars
from barlane.operators.validation import (
    BAR_RECORD_TYPE,
    Policy,
    RecordType,
    apply_error_policy,
    validate_decoded,
    classify_messages,
)
from barlane.schemas import (
    BAR_FIELDS,
    BAR_KEY,
    MESSAGE_ID,
    MESSAGE_ORDER,
    PARTITION_KEY,
    REJECT_SCHEMA,
)
from barlane.sources.tables import Sink, Table
from barlane.sources.topics import MessageLog, Topics
from barlane.workspace import cached, materialize

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Loader:
    """The sinks and validation rules of an ingestion job.

    Records are written to `table`, along with any message columns in its schema, such as the
    offset. Dropped and skipped messages are written to `rejects`, if set, with their reasons.
    Otherwise, each load logs the number of excluded messages per reason and appends its outcomes
    to `reports`, if set.
    """

    table: Sink
    rejects: Sink | None = None
    policy: Policy = Policy.TOLERANT
    record_type: RecordType = BAR_RECORD_TYPE
    reports: Sink | None = None

    def classify(self, messages: DataFrame, *extra_columns: str) -> DataFrame:
        """Return each message's rejection `reason`, its `row` for the table, and `extra_columns`."""
        record_fields = self.record_type.schema.names
        row_columns = comma_separated(
            f"record.{identifier(name)}" if name in record_fields else identifier(name)
            for name in self.table.schema.names
        )
        classified = classify_messages(messages, self.policy, self.record_type)
        validated = apply_error_policy(classified, self.policy, keep_rejects=True)
        reject_expr = f"if(reason IS NULL, NULL, struct({comma_separated(REJECT_SCHEMA.names)})) AS reject"
        report_columns = () if self.reports is None else MESSAGE_ORDER
        metadata_columns = dict.fromkeys(
            [
                *(report_columns if self.rejects is None else [reject_expr]),
                *extra_columns,
            ]
        )
        return validated.selectExpr(
            "reason", f"struct({row_columns}) AS row", *metadata_columns
        )

    def store(self, classified: DataFrame, load_id: str | None = None) -> None:
        """Append valid rows and rejects. If a message fails the job, nothing is committed."""

        def append_valid_rows(messages: DataFrame) -> None:
            self.table.append(
                messages.filter("reason IS NULL").selectExpr("row.*"), load_id
            )

        if self.rejects is not None:
            with cached(classified):
                append_valid_rows(classified)
                rejected = classified.filter("reason IS NOT NULL")
                self.rejects.append(rejected.selectExpr("reject.*"), load_id)
        elif self.reports is None:
            _log_skipped_messages(
                write_and_count_rejects(classified, append_valid_rows), load_id
            )
        else:
            outcomes = write_and_collect_outcomes(classified, append_valid_rows)
            _log_skipped_messages(
                {name: count for name, count, *_ in outcomes}, load_id
            )
            report = classified.sparkSession.createDataFrame(outcomes, OUTCOME_SCHEMA)
            self.reports.append(report.coalesce(1), load_id)


def ingest_batch(log: MessageLog, topics: Topics, loader: Loader) -> None:
    """Load `topics` from the earliest to the latest offset."""
    loader.store(loader.classify(log.read(topics, parallel=True)))


def ingest_backlog(
    log: MessageLog,
    topics: Topics,
    consumer_group: str,
    loader: Loader,
    offsets_table: Table,
    earlier_commits: DataFrame | None = None,
) -> None:
    """Load the messages that `consumer_group` has not yet consumed, then commit its new offsets.

    `offsets_table` has `COMMIT_SCHEMA` and holds the commits that follow `earlier_commits`. It is
    written last for at-least-once delivery: a crash can duplicate messages but never lose them.
    """
    commits = offsets_table.read()
    if earlier_commits is not None:
        commits = commits.unionByName(earlier_commits)
    (last_commit_id,) = commits.selectExpr("nvl(max(commit_id), 0)").first()
    messages = log.read(topics, backlog_ranges(commits, consumer_group), parallel=True)
    # A live topic grows during the run, so derive the offsets from the rows actually loaded.
    with cached(loader.classify(messages, *MESSAGE_ID)) as backlog:
        loader.store(backlog)
        previous_offsets = committed_offsets(commits, consumer_group)
        offsets_table.append(
            previous_offsets.join(
                end_offsets(backlog), list(PARTITION_KEY), "full"
            ).selectExpr(
                f"{last_commit_id + 1}L + monotonically_increasing_id() AS commit_id",
                f"{literal(consumer_group)} AS group_name",
                *PARTITION_KEY,
                "nvl(end_offset, next_offset) AS next_offset",
                "current_timestamp() AS committed_at",
            )
        )


def ingest_new_bars(messages: DataFrame, table: Table) -> DataFrame:
    """Append and return the earliest message's bar for each symbol and date missing from `table`."""
    return append_missing_bars(
        keep_min_by(keyed_bars(messages), BAR_KEY, by=MESSAGE_ORDER), table
    )


def append_missing_bars(bars: DataFrame, table: Table) -> DataFrame:
    """Append and return bars whose key is not in `table`. Expects one bar per symbol and date."""
    existing_keys = table.read().selectExpr(*BAR_KEY).distinct()
    new_bars = materialize(
        bars.join(existing_keys, list(BAR_KEY), "left_anti").selectExpr(*BAR_FIELDS)
    )
    table.append(new_bars)
    return new_bars


def replay_rejects(rejects: Table, table: Sink, still_rejected: Sink) -> DataFrame:
    """Repair stored rejects, load those that pass validation, and write the rest to `still_rejected`.

    Returns the recovered bars with each message's position and `old_reason`.
    """
    decoded = decode_messages(rejects.read().withColumnRenamed("reason", "old_reason"))
    validated = validate_decoded(repair_bars(decoded))
    replayed = materialize(
        validated.selectExpr(*MESSAGE_ID, "old_reason", "msg_value", "reason", "record")
    )
    recovered = apply_error_policy(replayed).selectExpr(
        *MESSAGE_ID, "old_reason", "record.*"
    )
    table.append(recovered)
    still_rejected.append(replayed.filter("reason IS NOT NULL"))
    return recovered


def _log_skipped_messages(counts: dict[str, int], load_id: str | None) -> None:
    if skipped := [
        f"{count} {name}" for name, count in counts.items() if name != ACCEPTED
    ]:
        _LOG.warning(
            "%s left out messages: %s", load_id or "the load", comma_separated(skipped)
        )
