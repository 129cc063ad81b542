"""Schemas and constants for daily bars and topic messages."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


EQUITY_SERIES = "EQ"
LOOKBACK_DAYS = 65
# Minimum sample size for return statistics; smaller samples are too noisy.
MIN_RETURNS = 30

PRICES = ("open", "high", "low", "close", "vwap")
BAR_KEY = ("symbol", "date")
BAR_FIELDS = (*BAR_KEY, *PRICES)
PRICE_SCHEMA = schema_of(**dict.fromkeys(PRICES, DOUBLE))
BAR_SCHEMA = schema_of(schema_of(symbol=STRING, date=DATE), PRICE_SCHEMA)

# Maps each bar field to its key in the exchange feed. Stored history uses the same names in
# lowercase.
FEED_KEYS = {
    "date": "CH_TIMESTAMP",
    "open": "CH_OPENING_PRICE",
    "high": "CH_TRADE_HIGH_PRICE",
    "low": "CH_TRADE_LOW_PRICE",
    "close": "CH_CLOSING_PRICE",
    "vwap": "VWAP",
}

PARTITION_KEY = ("topic", "msg_partition")
MESSAGE_ID = (*PARTITION_KEY, "msg_offset")
# Publisher timestamps are not unique, so break ties by topic, partition and offset.
MESSAGE_ORDER = ("msg_ts", *MESSAGE_ID)

MESSAGE_ID_SCHEMA = schema_of(topic=STRING, msg_partition=BIGINT, msg_offset=BIGINT)
MESSAGE_SCHEMA = schema_of(
    MESSAGE_ID_SCHEMA, msg_ts=TIMESTAMP, msg_key=BINARY, msg_value=BINARY
)
REJECT_SCHEMA = schema_of(MESSAGE_ID_SCHEMA, msg_value=BINARY, reason=STRING)
TRACED_BAR_SCHEMA = schema_of(MESSAGE_ID_SCHEMA, BAR_SCHEMA)
OFFSET_RANGE_SCHEMA = schema_of(
    topic=STRING, msg_partition=BIGINT, from_offset=BIGINT, to_offset=BIGINT
)
COMMIT_SCHEMA = schema_of(
    commit_id=BIGINT,
    group_name=STRING,
    topic=STRING,
    msg_partition=BIGINT,
    next_offset=BIGINT,
    committed_at=TIMESTAMP,
)
