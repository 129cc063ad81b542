"""Reliability reporting for the exchange feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlane.functions.sql import to_aliased_columns
from barlane.operators.replies import parse_replies
from barlane.sources.feed import REQUEST_COLUMNS


def find_requests_with_failures(replies: DataFrame) -> DataFrame:
    """Find requests with a failed attempt. `last_error` is set on those that still need a retry."""
    request_stats = (
        parse_replies(replies)
        .groupBy(*REQUEST_COLUMNS)
        .agg(
            *to_aliased_columns(
                attempts="count(*)",
                failures="count(error)",
                last_error="max_by(error, reply_id)",
            )
        )
    )
    return request_stats.filter("failures > 0")
