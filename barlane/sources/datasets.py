"""Schemas and readers for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlane.schemas import (
    BAR_SCHEMA,
    BIGINT,
    BOOLEAN,
    COMMIT_SCHEMA,
    DATE,
    DOUBLE,
    INT,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    schema_of,
)
from barlane.sources.topics import FolderLog

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "offset_commits": COMMIT_SCHEMA,
    "daily_bars": BAR_SCHEMA,
    "feed_history": schema_of(
        seq=BIGINT,
        symbol=STRING,
        series=STRING,
        ch_timestamp=STRING,
        ch_opening_price=DOUBLE,
        ch_trade_high_price=DOUBLE,
        ch_trade_low_price=DOUBLE,
        ch_closing_price=DOUBLE,
        vwap=DOUBLE,
        ch_tot_traded_qty=BIGINT,
        updated_at=TIMESTAMP,
        remarks=STRING,
    ),
    "feed_replies": schema_of(
        reply_id=BIGINT,
        symbol=STRING,
        series=STRING,
        from_text=STRING,
        to_text=STRING,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "backfill_replies": schema_of(
        reply_id=BIGINT,
        symbol=STRING,
        series=STRING,
        month_start=DATE,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "symbol_universe": schema_of(symbol=STRING, peer_group=STRING, company_name=STRING),
    "corporate_actions": schema_of(
        action_id=BIGINT,
        symbol=STRING,
        action_type=STRING,
        ex_date=DATE,
        shares_before=INT,
        shares_after=INT,
        new_symbol=STRING,
    ),
    "print_reviews": schema_of(
        review_id=BIGINT, seq=BIGINT, is_bad=BOOLEAN, reviewed_at=TIMESTAMP
    ),
    "trading_calendar": schema_of(cal_date=DATE, is_trading=BOOLEAN, day_note=STRING),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name`, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored_log(spark: SparkSession, data_dir: str) -> FolderLog:
    """Return the stored topic messages as a log that supports batch and streaming reads."""
    return FolderLog(spark, table_path(data_dir, "topic_messages"))
