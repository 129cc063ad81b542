"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Each group is split into chunks, and a tile contains one or two chunks. Pairs exist only as array
indices inside a task and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlane.functions.sql import with_columns, to_aliased_columns
from barlane.llm.frames import get_shuffle_partitions
from barlane.operators.graphs import connected_components
from barlane.operators.partitioning import prepare_for_skew_join

TILE_KEY = ["bucket", "low_chunk", "high_chunk"]

TileFunction = Callable[[pa.Table, list[slice]], pa.Table]


def cut_into_tiles(
    members: DataFrame,
    chunk_weight: int,
    weight_expr: str = "1",
    passive_expr: str = "false",
) -> DataFrame:
    """Assign each `node` in a `bucket` to a `chunk`, and emit a row per tile (`TILE_KEY`) it belongs to.

    Each pair of members is compared in exactly one tile, but may be skipped if both match
    `passive_expr`. The cost is therefore linear for a bucket with few active members, and zero for
    one with none. The sum of `weight_expr` over a chunk is about `chunk_weight`, or twice that for
    a chunk with both active and passive members.
    """
    bucket_sizes = members.groupBy("bucket").agg(
        *to_aliased_columns(
            members="count(*)",
            chunks=f"int(ceil(sum({weight_expr}) / {chunk_weight}))",
            active_chunks=f"int(ceil(sum(if({passive_expr}, 0, {weight_expr})) / {chunk_weight}))",
        )
    )
    with_sizes = members.join(
        prepare_for_skew_join(bucket_sizes.filter("members > 1 AND active_chunks > 0")),
        "bucket",
    )
    chunked = with_columns(
        with_sizes, chunk=f"pmod(hash(node), if({passive_expr}, chunks, active_chunks))"
    )
    partner_chunk_expr = (
        f"explode(sequence(0, if({passive_expr}, active_chunks, chunks) - 1)) AS met"
    )
    return chunked.selectExpr("*", partner_chunk_expr).selectExpr(
        *members.columns,
        "chunk",
        "least(chunk, met) AS low_chunk",
        "greatest(chunk, met) AS high_chunk",
    )


def map_tiles(df: DataFrame, work: TileFunction, schema: str) -> DataFrame:
    """Apply `work` to tables of complete tiles, each sorted by chunk and node, passing a slice per tile.

    Tiles are batched because most have only two or three rows, so per-tile call overhead would dominate.
    """
    partitioned = df.repartition(get_shuffle_partitions(df), *TILE_KEY)
    sorted_tiles = partitioned.sortWithinPartitions(*TILE_KEY, "chunk", "node")
    return sorted_tiles.mapInArrow(partial(_process_tile_batches, work), schema)


def partner_start_indices(table: pa.Table, tiles: list[slice]) -> np.ndarray:
    """Return the index where each row's comparison partners start. They run to the end of its tile."""
    chunk = table["chunk"].to_numpy()
    high_chunk = table["high_chunk"].to_numpy()
    is_cross_chunk = high_chunk != table["low_chunk"].to_numpy()
    starts = np.arange(1, len(table) + 1)
    for tile in tiles:
        if is_cross_chunk[tile.start]:
            boundary = tile.start + np.searchsorted(chunk[tile], high_chunk[tile.start])
            starts[tile.start : boundary], starts[boundary : tile.stop] = (
                boundary,
                tile.stop,
            )
    return starts


def union_labels(labels: np.ndarray, linked_idx: np.ndarray) -> None:
    """Merge the components containing `linked_idx` in place, assigning them their smallest label."""
    linked_labels = labels[linked_idx]
    if linked_labels.min() != linked_labels.max():
        labels[np.isin(labels, linked_labels)] = linked_labels.min()


def min_reachable_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each `node` with an edge (`a`, `b`), return the smallest `first_id` in its connected component."""
    components = connected_components(edges).join(
        nodes.select("node", "first_id"), "node"
    )
    min_ids = components.groupBy("component").agg(
        *to_aliased_columns(reached_id="min(first_id)")
    )
    return components.join(prepare_for_skew_join(min_ids), "component").select(
        "node", "reached_id"
    )


def _process_tile_batches(
    work: TileFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        keys = np.stack([table[name].to_numpy() for name in TILE_KEY])
        starts = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1).tolist()]
        if starts[-1]:
            yield from work(
                table[: starts[-1]], list(map(slice, starts, starts[1:]))
            ).to_batches()
        pending = table[starts[-1] :].to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield from work(table, [slice(0, len(table))]).to_batches()
