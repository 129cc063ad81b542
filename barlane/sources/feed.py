"""Historical data requests for the exchange feed, and the fetchers that execute them."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from datetime import date
from http import HTTPStatus

import pandas as pd
from pyspark.sql import DataFrame

from barlane.functions.dates import DateRange, month_start
from barlane.functions.sql import literal
from barlane.operators.history import listed_symbols
from barlane.operators.ordering import keep_max_by
from barlane.operators.partitioning import has_low_parallelism, repartition_evenly
from barlane.schemas import BOOLEAN, EQUITY_SERIES, INT, STRING, schema_of

REQUEST_COLUMNS = ("symbol", "series", "from_text", "to_text")
# Format the feed expects for a request's start and end dates.
REQUEST_DATE_FORMAT = "dd-MM-yyyy"

Fetcher = Callable[[DataFrame], DataFrame]
"""Returns one row per request, with `answered`, `http_status` and `body` added. A fetcher for
older history may return one row per request and `page`, an extra column that orders the pages."""

FeedClient = Callable[
    [str, str, str, str], tuple[int | None, str | None] | pd.DataFrame
]
"""Takes the four fields of a request. Returns the response status and body or, as exchange
libraries do, a pandas DataFrame with the feed's keys as columns."""


def format_request_date(date_expr: str) -> str:
    """Return a SQL expression that formats a date for a feed request."""
    return f"date_format({date_expr}, '{REQUEST_DATE_FORMAT}')"


def build_history_requests(
    universe: DataFrame, date_range: DateRange, series: str = EQUITY_SERIES
) -> DataFrame:
    """Build one request covering `date_range` for each distinct symbol in the universe."""
    return listed_symbols(universe).selectExpr(
        "symbol",
        f"{literal(series)} AS series",
        f"{format_request_date(literal(date_range.first))} AS from_text",
        f"{format_request_date(literal(date_range.last))} AS to_text",
    )


def make_replay_fetcher(recorded_df: DataFrame) -> Fetcher:
    """Create a fetcher that returns the latest recorded response to each request, if any."""
    latest_df = keep_max_by(
        recorded_df.selectExpr(*REQUEST_COLUMNS, "reply_id", "http_status", "body"),
        REQUEST_COLUMNS,
        by=["reply_id"],
    )

    def fetch(requests: DataFrame) -> DataFrame:
        responses = requests.join(latest_df, list(REQUEST_COLUMNS), "left").selectExpr(
            *REQUEST_COLUMNS, "reply_id IS NOT NULL AS answered", "http_status", "body"
        )
        # Response bodies compress so well that shuffle size underestimates the processing cost.
        return (
            repartition_evenly(responses, "symbol")
            if has_low_parallelism(recorded_df, tasks_per_core=2)
            else responses
        )

    return fetch


def make_paged_replay_fetcher(recorded_df: DataFrame) -> Fetcher:
    """Create a fetcher that returns the latest recorded page for each month a request overlaps."""
    join_keys = ["symbol", "series", "page"]
    pages = recorded_df.withColumnRenamed("month_start", "page").drop("fetched_at")
    latest_df = keep_max_by(pages, join_keys, by=["reply_id"])
    start, end = (
        f"to_date({column}, '{REQUEST_DATE_FORMAT}')" for column in REQUEST_COLUMNS[2:]
    )
    page_expr = (
        f"explode(sequence({month_start(start)}, {end}, INTERVAL 1 MONTH)) AS page"
    )

    def fetch(requests: DataFrame) -> DataFrame:
        responses = requests.selectExpr(*REQUEST_COLUMNS, page_expr).join(
            latest_df, join_keys, "left"
        )
        return responses.selectExpr(
            "* EXCEPT (reply_id)", "reply_id IS NOT NULL AS answered"
        )

    return fetch


def make_live_fetcher(client: FeedClient, concurrency: int = 8) -> Fetcher:
    """Create a fetcher that calls `client` on the executors, at most `concurrency` calls at a time.

    A call that raises or returns an invalid value produces a response with a null status and the
    error as its body, so only that symbol fails rather than the whole task.
    """
    schema = schema_of(
        **dict.fromkeys(REQUEST_COLUMNS, STRING),
        answered=BOOLEAN,
        http_status=INT,
        body=STRING,
    )
    column_names = schema.names

    def send_request(request: tuple[str, ...]) -> tuple[int | None, str | None]:
        try:
            response = client(*request)
            if isinstance(response, pd.DataFrame):
                payload = {"data": response.to_dict("records")}
                return HTTPStatus.OK.value, json.dumps(payload, default=serialize_value)
            if not (isinstance(response, (tuple, list)) and len(response) == 2):
                raise TypeError(
                    f"the client returned {response!r:.200}, not a status and a body"
                )
            status, body = response
            if status is not None and status not in range(100, 1000):
                raise TypeError(f"the client returned the status {status!r:.200}")
            body_bytes = body.encode() if isinstance(body, str) else body
            return status and int(status), (
                None if body is None else str(body_bytes, "utf-8")
            )
        except Exception as error:
            return None, repr(error)

    def serialize_value(value: object) -> str | None:
        if value is pd.NaT or value is pd.NA:
            return None
        return f"{value:%Y-%m-%d}" if isinstance(value, date) else str(value)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.itertuples(index=False, name=None):
                yield pd.DataFrame(
                    [(*request, True, *send_request(request))], columns=column_names
                )

    def fetch(requests: DataFrame) -> DataFrame:
        repartitioned_df = repartition_evenly(
            requests.selectExpr(*REQUEST_COLUMNS), *REQUEST_COLUMNS, shares=concurrency
        )
        return repartitioned_df.mapInPandas(fetch_partition, schema)

    return fetch
