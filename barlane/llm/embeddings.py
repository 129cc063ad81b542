"""Cluster near-duplicate embeddings using binary quantisation with confidence bounds.

Identical vectors are deduplicated into one node. Random-hyperplane LSH assigns each node to a bucket
(`cell`) in each of several hash tables (`sortings`), and only the binary codes are shuffled to the
buckets. Within a bucket, each pair's inner product is estimated, and the pair is pruned if its upper
confidence bound is below the threshold. Full vectors are joined only to nodes in the remaining
candidate pairs, to compute exact cosine similarity. Tasks return link counts and a spanning forest
rather than pairs, so a tile of near duplicates emits at most one row per member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlane.functions.sql import with_columns, to_aliased_columns
from barlane.llm.arrays import to_binary_array, get_bytes_and_offsets
from barlane.llm.binary_codes import Quantiser
from barlane.llm.frames import materialize, steps
from barlane.llm.tiles import (
    cut_into_tiles,
    partner_start_indices,
    map_tiles,
    min_reachable_ids,
    union_labels,
)

_MAX_BATCH_ELEMENTS = 1 << 20
_CODE_SCHEMA = (
    "node long, dimension int, code binary, factors array<float>, cells array<long>"
)
_VECTOR_HASH = "struct(xxhash64(vector), xxhash64(1, vector))"
_IS_VALID_VECTOR = "forall(vector, x -> nvl(abs(x) < double('inf'), false)) AND exists(vector, x -> x <> 0)"


@dataclass(frozen=True)
class CosineSimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    A pair with similarity exactly `cosine` shares an LSH bucket with probability `recall`,
    regardless of dataset size; the probability is higher for more similar pairs. The pair is then
    verified exactly unless its estimate is more than `deviations` standard errors below the
    threshold. Buckets and tile chunks each hold about `cell_rows` vectors.
    """

    cosine: float = 0.9
    recall: float = 0.999
    deviations: float = 5.0
    cell_rows: int = 2048
    seed: int = 0

    def cells(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of LSH tables and hyperplanes per table for `num_vectors` vectors."""
        planes = (max(num_vectors - 1, 0) // self.cell_rows).bit_length()
        miss_prob = 1 - (1 - math.acos(self.cosine) / math.pi) ** planes
        return (
            math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
        ), planes


def group_similar_vectors(
    vectors: DataFrame, closeness: CosineSimilarityConfig = CosineSimilarityConfig()
) -> DataFrame:
    """Group (`vec_id`, `embedding`) rows into connected components of near duplicates.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. Vectors are linked
    when their double-precision cosine similarity is at least `closeness.cosine`, with no false
    positives. `n_links` counts the other directly linked rows, `component_id` is the smallest
    `vec_id` in the component, and `kept` is true if that is the row's own id.

    Null, empty and zero vectors have no links, nor do vectors with null or non-finite elements.
    Vectors of different dimensions are never linked. Duplicate rows count separately and link to
    each other. A row with a null id is kept only if all ids in its component are null. Other
    columns are ignored, and empty input gives an empty result.
    """
    input_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
    input_df = with_columns(
        input_df, digest=f"if({_IS_VALID_VECTOR}, {_VECTOR_HASH}, NULL)"
    )
    deduplicated = input_df.filter("digest IS NOT NULL").groupBy("digest", "vector")
    deduplicated = deduplicated.agg(
        *to_aliased_columns(first_id="min(vec_id)", copies="count(*)")
    )
    with steps(vectors.sparkSession) as materialize_step:
        nodes = materialize_step(
            with_columns(deduplicated, node="monotonically_increasing_id()")
        )
        matches = materialize_step(
            _compare_candidates(
                nodes, materialize_step(encode_vectors(nodes, closeness)), closeness
            )
        )
        link_counts = matches.groupBy("node").agg(
            *to_aliased_columns(partners="sum(partners)")
        )
        component_ids = min_reachable_ids(
            nodes, matches.selectExpr("node AS a", "label AS b")
        )
        components = nodes.join(link_counts, "node", "left").join(
            component_ids, "node", "left"
        )
        components = components.selectExpr(
            "digest",
            "nvl(partners, 0) + copies - 1 AS n_links",
            "nvl(reached_id, first_id) AS component_id",
        )
        assignments = input_df.join(components, "digest", "left").selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        return materialize(with_columns(assignments, kept="vec_id <=> component_id"))


def encode_vectors(nodes: DataFrame, closeness: CosineSimilarityConfig) -> DataFrame:
    """Build the index of `dimension`, `code`, correction `factors` and LSH `cells` per `node`."""
    encode = partial(_encode, closeness.seed, *closeness.cells(nodes.count()))
    return nodes.select("node", "vector").mapInArrow(encode, _CODE_SCHEMA)


def _compare_candidates(
    nodes: DataFrame, codes: DataFrame, closeness: CosineSimilarityConfig
) -> DataFrame:
    """Return the link count (`partners`) and local component `label` per tile and linked `node`."""
    bucketed_df = codes.selectExpr(
        "*", "posexplode(cells) AS (sorting, cell)"
    ).selectExpr(
        "xxhash64(dimension, sorting, cell) AS bucket",
        *("node", "dimension", "code", "factors", "sorting"),
    )
    tiles = cut_into_tiles(bucketed_df, closeness.cell_rows)
    candidates = map_tiles(
        tiles, partial(_filter_candidates, closeness), tiles.schema.toDDL()
    )
    full_vectors = nodes.select("node", "vector", "copies").join(
        codes.select("node", "cells"), "node"
    )
    schema = "node long, partners long, label long"
    return map_tiles(
        candidates.join(full_vectors, "node"),
        partial(_verify_candidates, closeness),
        schema,
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    matrix = _to_matrix(vectors).astype(np.float64)
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled, np.linalg.norm(scaled, axis=1)


def _encode(
    seed: int, sortings: int, planes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions).tolist():
            quantiser, group = Quantiser(dimension, seed), batch.filter(
                dimensions == dimension
            )
            normals = np.random.default_rng(seed).standard_normal(
                (dimension, sortings * planes)
            )
            batch_size = _MAX_BATCH_ELEMENTS // quantiser.bits + 1
            for rows in (
                group.slice(start, batch_size)
                for start in range(0, len(group), batch_size)
            ):
                vectors, norms = _scale_vectors(rows["vector"])
                codes, factors = quantiser.encode(vectors / norms[:, None])
                hash_bits = (vectors @ normals > 0).reshape(len(rows), sortings, planes)
                yield pa.record_batch(
                    {
                        "node": rows["node"],
                        "dimension": rows["vector"].value_lengths(),
                        "code": to_binary_array(
                            codes.ravel(), np.arange(len(rows) + 1) * codes.shape[1]
                        ),
                        "factors": _to_list_array(factors),
                        "cells": _to_list_array(hash_bits @ (1 << np.arange(planes))),
                    }
                )


def _iter_candidate_pairs(
    closeness: CosineSimilarityConfig, rows: pa.Table, tiles: list[slice]
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile with a mask of the pairs whose upper confidence bound meets the threshold."""
    partner_starts = partner_start_indices(rows, tiles)
    get_quantiser = cache(Quantiser)
    for tile in tiles:
        size, factors = tile.stop - tile.start, _to_matrix(rows["factors"][tile])
        quantiser = get_quantiser(rows["dimension"][tile.start].as_py(), closeness.seed)
        codes = get_bytes_and_offsets(rows["code"][tile].combine_chunks())[0].reshape(
            size, -1
        )
        left, right = quantiser.restore(codes, factors)
        margins = closeness.deviations * quantiser.deviations(factors, closeness.cosine)
        pair_mask = np.zeros((size, size), bool)
        starts, block_size = (
            partner_starts[tile] - tile.start,
            _MAX_BATCH_ELEMENTS // size + 1,
        )
        for block in (
            slice(start, start + block_size) for start in range(0, size, block_size)
        ):
            start = starts[block.start]
            is_candidate = (
                left[block] @ right[start:].T >= closeness.cosine - margins[block, None]
            )
            pair_mask[block, start:] = is_candidate & (
                np.arange(start, size) >= starts[block, None]
            )
        yield tile, pair_mask


def _filter_candidates(
    closeness: CosineSimilarityConfig, rows: pa.Table, tiles: list[slice]
) -> pa.Table:
    """Return the rows in at least one candidate pair. Only these need their full vectors."""
    candidates = _iter_candidate_pairs(closeness, rows, tiles)
    return rows.filter(
        np.concatenate(
            [pair_mask.any(0) | pair_mask.any(1) for _, pair_mask in candidates]
        )
    )


def _verify_candidates(
    closeness: CosineSimilarityConfig, rows: pa.Table, tiles: list[slice]
) -> pa.Table:
    labels = rows["node"].to_numpy().copy()
    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    for tile, pair_mask in _iter_candidate_pairs(closeness, rows, tiles):
        vectors, norms = _scale_vectors(rows["vector"][tile])
        # Count each pair only in the first LSH table where it shares a bucket.
        for bucket_ids in (
            _to_matrix(rows["cells"][tile])
            .T[: rows["sorting"][tile.start].as_py()]
            .copy()
        ):
            pair_mask &= bucket_ids[:, None] != bucket_ids
        for row in np.flatnonzero(pair_mask.any(axis=1)):
            candidates = np.flatnonzero(pair_mask[row])
            similarities = (
                vectors[candidates] @ vectors[row] / (norms[candidates] * norms[row])
            )
            matches = candidates[similarities >= closeness.cosine]
            link_counts[tile][row] += copies[tile][matches].sum()
            link_counts[tile][matches] += copies[tile][row]
            union_labels(labels[tile], np.append(matches, row))
    return pa.table(
        {"node": rows["node"], "partners": link_counts, "label": labels}
    ).filter(link_counts > 0)
