"""Pairwise return correlations and correlation-based clustering within peer groups.

To avoid a pairwise self-join of returns, each symbol's history is collected into one row, each
group is partitioned into tiles of about `tile_size` symbols, and each task correlates two tiles by
matrix multiplication. A task holds at most two tiles regardless of group size, and a typical
group fits in one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barlane.functions.sql import with_columns, to_aliased_columns
from barlane.operators.bars import compute_returns
from barlane.operators.graphs import connected_components
from barlane.operators.history import listed_symbols, peer_group_members
from barlane.operators.partitioning import prepare_for_skew_join
from barlane.operators.series import register_pickle_by_value
from barlane.schemas import DOUBLE, INT, MIN_RETURNS, STRING, schema_of

register_pickle_by_value(__name__)

TILE_SIZE = 512
# A variance from matrix products loses too much precision below this fraction of its sum of squares.
_VARIANCE_STABILITY_THRESHOLD = 1e-4


def peer_correlations(
    bars: DataFrame,
    universe: DataFrame,
    min_days: int = MIN_RETURNS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Correlate the returns of each pair of peers over the `days` on which both have a return.

    A pair is emitted only by its first shared group, so no shuffle is needed to deduplicate pairs.
    """
    schema = schema_of(symbol_a=STRING, symbol_b=STRING, days=INT, correlation=DOUBLE)
    return _map_tiles(
        bars, universe, tile_size, partial(_correlate, min_days=min_days), schema
    )


def comovement_clusters(
    bars: DataFrame,
    universe: DataFrame,
    min_correlation: float = 0.5,
    min_days: int = MIN_RETURNS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster listed symbols into connected components of strongly correlated peers.

    Each task emits at most one edge per symbol, which is enough to preserve connectivity.
    """
    build_edges = partial(
        _build_spanning_edges, min_days=min_days, min_correlation=min_correlation
    )
    edges = _map_tiles(
        bars, universe, tile_size, build_edges, schema_of(a=STRING, b=STRING)
    )
    components = connected_components(edges).selectExpr(
        "node AS symbol", "component AS cluster"
    )
    cluster_sizes = components.groupBy("cluster").agg(
        *to_aliased_columns(size="count(*)")
    )
    return (
        listed_symbols(universe)
        .join(
            components.join(prepare_for_skew_join(cluster_sizes), "cluster"),
            "symbol",
            "left",
        )
        .selectExpr(
            "symbol", "nvl(cluster, symbol) AS cluster", "nvl(size, 1) AS cluster_size"
        )
    )


def _map_tiles(
    bars: DataFrame,
    universe: DataFrame,
    tile_size: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to the return histories of each tile and each tile pair in every peer group."""
    histories = (
        compute_returns(bars)
        .groupBy("symbol")
        .agg(
            *to_aliased_columns(
                history="collect_list(struct(unix_date(date) AS day, day_return))"
            )
        )
    )
    members = peer_group_members(universe)
    tile_counts = members.groupBy("peer_group").agg(
        *to_aliased_columns(tiles=f"ceil(count(*) / {tile_size})")
    )
    member_histories = (
        members.join(prepare_for_skew_join(tile_counts), "peer_group")
        .groupBy("symbol")
        .agg(
            *to_aliased_columns(
                groups="sort_array(collect_list(struct(peer_group, tiles)))"
            )
        )
        .join(histories, "symbol")
        .selectExpr("*", "posexplode(groups) AS (place, own)")
    )
    tile_pairs = member_histories.selectExpr(
        *("own.peer_group", "symbol", "history"),
        "slice(groups.peer_group, 1, place) AS earlier_groups",
        "pmod(xxhash64(symbol), own.tiles) AS tile",
        "explode(sequence(0, own.tiles - 1)) AS other",
    )
    return (
        with_columns(
            tile_pairs, low_tile="least(tile, other)", high_tile="greatest(tile, other)"
        )
        .groupBy("peer_group", "low_tile", "high_tile")
        .applyInArrow(lambda tiles: func(tiles), schema)
    )


def _correlate(tiles: pa.Table, min_days: int) -> pa.Table:
    symbols, idx_a, idx_b, days, correlation = _compute_tile_correlations(
        tiles, min_days
    )
    return pa.table(
        {
            "symbol_a": symbols.take(idx_a),
            "symbol_b": symbols.take(idx_b),
            "days": pa.array(days.astype(np.int32)),
            "correlation": pa.array(correlation, from_pandas=True),
        }
    )


def _build_spanning_edges(
    tiles: pa.Table, min_days: int, min_correlation: float
) -> pa.Table:
    """Link each symbol to the lowest symbol in its strongly correlated component within `tiles`."""
    symbols, idx_a, idx_b, _, correlation = _compute_tile_correlations(tiles, min_days)
    is_correlated = correlation >= min_correlation
    idx_a = idx_a[is_correlated]
    idx_b = idx_b[is_correlated]
    root = np.arange(len(symbols))
    while (root[idx_a] != root[idx_b]).any():
        min_root = np.minimum(root[idx_a], root[idx_b])
        np.minimum.at(root, idx_a, min_root)
        np.minimum.at(root, idx_b, min_root)
        root = root[root]
    (non_root_idx,) = np.nonzero(root != np.arange(len(symbols)))
    return pa.table(
        {"a": symbols.take(non_root_idx), "b": symbols.take(root[non_root_idx])}
    )


def _compute_tile_correlations(
    tiles: pa.Table, min_days: int
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted symbols and each pair's two indices, shared day count and correlation or NaN."""
    tiles = tiles.sort_by("symbol")
    returns, has_return = _build_return_matrix(tiles["history"].combine_chunks())
    weights = has_return.astype(float)
    centred = (returns - (returns.sum(axis=1) / weights.sum(axis=1))[:, None]) * weights
    shared_days = weights @ weights.T

    tile = tiles["tile"].to_numpy()
    other_tile = tiles["other"].to_numpy()
    is_candidate = (other_tile[:, None] == tile) & ~_build_overlap_matrix(
        tiles["earlier_groups"].combine_chunks()
    )
    idx_a, idx_b = np.nonzero(np.triu(is_candidate & (shared_days >= min_days), 1))
    days = shared_days[idx_a, idx_b]
    sums = centred @ weights.T
    sum_squares = centred**2 @ weights.T
    sum_a = sums[idx_a, idx_b]
    sum_b = sums[idx_b, idx_a]
    sum_sq_dev_a = sum_squares[idx_a, idx_b] - sum_a**2 / days
    sum_sq_dev_b = sum_squares[idx_b, idx_a] - sum_b**2 / days
    comoment = (centred @ centred.T)[idx_a, idx_b] - sum_a * sum_b / days
    is_stable = (
        sum_sq_dev_a > _VARIANCE_STABILITY_THRESHOLD * sum_squares[idx_a, idx_b]
    ) & (sum_sq_dev_b > _VARIANCE_STABILITY_THRESHOLD * sum_squares[idx_b, idx_a])
    correlation = comoment / np.sqrt(
        np.where(is_stable, sum_sq_dev_a * sum_sq_dev_b, 1)
    )
    for pair in np.flatnonzero(~is_stable):
        shared_mask = has_return[idx_a[pair]] & has_return[idx_b[pair]]
        correlation[pair] = _pearson(
            returns[idx_a[pair], shared_mask], returns[idx_b[pair], shared_mask]
        )
    return tiles["symbol"], idx_a, idx_b, days, correlation


def _build_overlap_matrix(lists: pa.ListArray) -> np.ndarray:
    """Build a boolean matrix marking which pairs of `lists` share an element."""
    elements = lists.flatten().dictionary_encode()
    membership = np.zeros((len(lists), len(elements.dictionary)), np.float32)
    membership[
        pc.list_parent_indices(lists).to_numpy(), elements.indices.to_numpy()
    ] = 1
    return membership @ membership.T > 0


def _build_return_matrix(histories: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Build a zero-filled symbol-by-day return matrix and a mask of its observed values."""
    entries = histories.flatten()
    row_idx = pc.list_parent_indices(histories).to_numpy()
    days, col_idx = np.unique(entries.field("day").to_numpy(), return_inverse=True)
    returns = np.zeros((len(histories), len(days)))
    has_return = np.zeros(returns.shape, dtype=bool)
    returns[row_idx, col_idx] = entries.field("day_return").to_numpy()
    has_return[row_idx, col_idx] = True
    return returns, has_return


def _pearson(a: np.ndarray, b: np.ndarray) -> float:
    return np.nan if np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]
