"""Vectorised processing of symbol histories, for recurrences window functions cannot express."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_histories(
    df: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType
) -> DataFrame:
    """Apply `function` to batches of complete symbol histories, sorted by symbol and date.

    `df` must have at most one row per symbol and date. A history is only a few hundred rows, so
    the overhead of calling pandas once per symbol would exceed the computation itself.
    """
    arrow_schema = to_arrow_schema(schema)

    def apply_function(histories: pa.Table) -> list[pa.RecordBatch]:
        if histories.num_rows == 0:
            return []
        result = function(
            histories.to_pandas(date_as_object=False, strings_to_categorical=True)
        )
        table = pa.Table.from_pandas(result[arrow_schema.names], preserve_index=False)
        return table.cast(arrow_schema).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending_batches, batch])
            last_symbol_start = pc.index(table["symbol"], table["symbol"][-1]).as_py()
            yield from apply_function(table.slice(0, last_symbol_start))
            pending_batches = table.slice(last_symbol_start).to_batches()
        if pending_batches:
            yield from apply_function(pa.Table.from_batches(pending_batches))

    sorted_df = df.repartition("symbol").sortWithinPartitions("symbol", "date")
    return sorted_df.mapInArrow(process_partition, schema)
