"""Builders for small test inputs. All symbols, prices and malformed payloads are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlane.schemas import MESSAGE_SCHEMA
from barlane.sources.tables import Table
from barlane.sources.topics import FolderLog

DAY = date(2024, 10, 1)
NOON = datetime(2024, 10, 1, 12, tzinfo=UTC)
BAR = ("AAA", DAY, 100.5, 110.0, 99.25, 105.0, 104.75)
_DEFAULT_JSON_FIELDS = {
    "symbol": '"AAA"',
    "date": '"2024-10-01"',
    "open": "100.5",
    "high": "110",
    "low": "99.25",
    "close": "105",
    "vwap": "104.75",
}


def payload(**overrides: str | None) -> bytes:
    """Build the JSON payload for `BAR`. Overrides set fields to raw JSON text; None omits them."""
    fields = {
        key: raw_json
        for key, raw_json in (_DEFAULT_JSON_FIELDS | overrides).items()
        if raw_json is not None
    }
    body = ", ".join(f"{json.dumps(key)}: {value}" for key, value in fields.items())
    return f"{{{body}}}".encode()


def message(
    offset: int,
    value: bytes | None,
    *,
    topic: str = "bars",
    partition: int = 0,
    seconds: float = 0,
    key: bytes | None = None,
) -> tuple:
    """Build a `MESSAGE_SCHEMA` row timestamped `seconds` after `NOON`."""
    return topic, partition, offset, NOON + timedelta(seconds=seconds), key, value


def make_messages(
    values: Iterable[bytes | None], start_offset: int = 0, **kwargs: object
) -> list[tuple]:
    """Build one message per value, at consecutive offsets."""
    return [
        message(offset, value, **kwargs)
        for offset, value in enumerate(values, start_offset)
    ]


def make_flat_bar(symbol: str | None, day: date | None, price: float | None) -> tuple:
    """Build a bar with all five prices set to `price`."""
    return symbol, day, *[price] * 5


def make_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from `rows`, padding short rows with nulls."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def append_messages(log: FolderLog, messages: Sequence[tuple]) -> None:
    """Append `messages` to `log` as one file, preserving partitions, offsets and timestamps."""
    make_df(log.spark, messages, MESSAGE_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(log.path)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override config values on the shared Spark session."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class InjectedFailure(Exception):
    """Raised by a test to simulate a failure."""


def fail_once_after(table: Table, method_name: str) -> None:
    """Patch a table method so that its next call completes and then raises `InjectedFailure`."""
    original_method = getattr(table, method_name)

    def call_then_fail(*args: object, **kwargs: object) -> None:
        delattr(table, method_name)
        original_method(*args, **kwargs)
        raise InjectedFailure("forced by the test")

    setattr(table, method_name, call_then_fail)
