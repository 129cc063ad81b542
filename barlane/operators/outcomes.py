"""Message outcome metrics, collected while a load is being written."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from barlane.functions.sql import comma_separated, literal, to_aliased_columns
from barlane.operators.validation import REJECT_REASONS
from barlane.schemas import (
    BIGINT,
    MESSAGE_ID,
    MESSAGE_ID_SCHEMA,
    STRING,
    TIMESTAMP,
    schema_of,
)

ACCEPTED = "accepted"
OUTCOME_SCHEMA = schema_of(
    schema_of(outcome=STRING, messages=BIGINT, first_ts=TIMESTAMP, last_ts=TIMESTAMP),
    MESSAGE_ID_SCHEMA,
)

WriteFunction = Callable[[DataFrame], None]

_EPOCH = datetime.fromtimestamp(0, UTC)


class Outcome(NamedTuple):
    """A row of `OUTCOME_SCHEMA`. The topic, partition and offset identify one example message."""

    outcome: str
    messages: int
    first_ts: datetime | None
    last_ts: datetime | None
    topic: str
    msg_partition: int
    msg_offset: int


def write_and_count_rejects(
    classified: DataFrame, write: WriteFunction
) -> dict[str, int]:
    """Call `write` on `classified` and return the reject counts by reason from the same pass."""
    count_exprs = (f"count_if(reason = {literal(reason)})" for reason in REJECT_REASONS)
    counts = zip(REJECT_REASONS, _observe_write(classified, write, count_exprs))
    return {reason: count for reason, count in counts if count}


def write_and_collect_outcomes(
    classified: DataFrame, write: WriteFunction
) -> list[Outcome]:
    """Call `write` on `classified` and return the outcomes observed in the same pass."""
    return [
        Outcome(
            metrics["outcome"],
            metrics["messages"],
            *(_micros_to_datetime(metrics.get(key)) for key in ("first", "last")),
            **metrics["example"],
        )
        for metrics in _observe_write(
            classified, write, map(_outcome_metrics_expr, (None, *REJECT_REASONS))
        )
        if metrics["messages"]
    ]


def combine_outcomes(reports: DataFrame) -> DataFrame:
    """Aggregate the reports of multiple loads into one `OUTCOME_SCHEMA` row per outcome."""
    aggregates = to_aliased_columns(
        messages="sum(messages)",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        example=f"min(struct({comma_separated(MESSAGE_ID)}))",
    )
    return (
        reports.groupBy("outcome")
        .agg(*aggregates)
        .selectExpr("* EXCEPT (example)", "example.*")
    )


def _observe_write(
    df: DataFrame, write: WriteFunction, aggregates: Iterable[str]
) -> list:
    metric_columns = to_aliased_columns(
        tallies=f"to_json(array({comma_separated(aggregates)}))"
    )
    observation = Observation()
    write(df.observe(observation, *metric_columns))
    # By default, AQE eliminates an empty shuffle along with its metrics, so recompute if missing.
    metrics = (
        observation.get
        if observation._jo.getRow().length()
        else df.agg(*metric_columns).first()
    )
    return json.loads(metrics["tallies"])


def _outcome_metrics_expr(reason: str | None) -> str:
    condition = "reason IS NULL" if reason is None else f"reason = {literal(reason)}"
    micros = f"if({condition}, unix_micros(msg_ts), NULL)"
    return f"""struct({literal(reason or ACCEPTED)} AS outcome, count_if({condition}) AS messages,
        min({micros}) AS first, max({micros}) AS last,
        any_value(if({condition}, struct({comma_separated(MESSAGE_ID)}), NULL), true) AS example)"""


def _micros_to_datetime(micros: int | None) -> datetime | None:
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)
