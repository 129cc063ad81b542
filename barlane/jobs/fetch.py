"""Store replies from the exchange feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlane.operators.replies import parse_bar_values, explode_replies
from barlane.schemas import BIGINT, INT, PRICE_SCHEMA, STRING, schema_of
from barlane.sources.tables import Sink
from barlane.workspace import cached

_FETCH_METADATA_SCHEMA = schema_of(
    reply_id=BIGINT, place=INT, symbol=STRING, series=STRING
)
FETCHED_BAR_SCHEMA = schema_of(
    _FETCH_METADATA_SCHEMA, schema_of(date=STRING), PRICE_SCHEMA
)
FETCH_ERROR_SCHEMA = schema_of(_FETCH_METADATA_SCHEMA, error=STRING)


def store_replies(replies: DataFrame, history_sink: Sink, error_sink: Sink) -> None:
    """Append each reply's bars to `history_sink`, and one row per failed fetch to `error_sink`."""
    projected_replies = replies.selectExpr(
        "reply_id", "symbol", "series", "http_status", "body"
    )
    with cached(parse_bar_values(explode_replies(projected_replies))) as parsed_rows:
        history_sink.append(parsed_rows.filter("error IS NULL"))
        error_sink.append(parsed_rows.filter("error IS NOT NULL"))
