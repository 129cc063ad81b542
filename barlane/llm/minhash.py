"""Group near-duplicate documents using MinHash LSH with sequential Bayesian verification.

Based on Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012). Documents whose signatures match in any band are candidates. Signatures are compared
one batch of hashes at a time, and a pair is pruned as soon as the posterior probability that it
reaches the threshold is negligible. Remaining pairs are verified on their full shingle sets.

Identical shingle sets are first deduplicated into one node. Each node is then compared with the
most central node in its buckets, which merges a large near-duplicate cluster in linear time.
Finally, all candidates not yet known to be connected are compared, so this shortcut costs no
recall. Oversized buckets are pruned beforehand, in ways that cannot change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from barlane.functions.sql import with_columns, to_aliased_columns
from barlane.llm.arrays import (
    WordSpans,
    counts_to_offsets,
    get_bytes_and_offsets,
    mix64,
    concat_ranges,
    slice_batches,
)
from barlane.llm.blocks import BLOCK_SCHEMA, plan_shards, unpack_blocks
from barlane.llm.frames import (
    Materializer,
    pack_passthrough_columns,
    restore_passthrough_columns,
    materialize,
    steps,
)
from barlane.llm.tiles import (
    cut_into_tiles,
    partner_start_indices,
    map_tiles,
    min_reachable_ids,
    union_labels,
)
from barlane.operators.graphs import connected_components
from barlane.operators.partitioning import prepare_for_skew_join

_SEED = 3
_SHINGLE_BATCH_SIZE = 512
# Small documents still take up space in a tile, so each counts as at least this many shingles.
_MIN_LOAD = 500
_ANY_BAND = _SEVERAL = -1
_OVERSIZED_BUCKET_CHUNKS = 8
_PRUNING_RATIO_THRESHOLD = 0.8
_ROW_IDENTITY = (
    "struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash) AS identity"
)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 2e-6.
    `miss_probability` bounds the posterior probability that a pruned pair was a true match, across
    all sequential tests. `chunk_shingles` limits memory per task and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_hashes: int = 5
    hashes_per_look: int = 40
    miss_probability: float = 1e-5
    chunk_shingles: int = 500_000

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.band_hashes

    def looks(self) -> list[tuple[slice, int]]:
        """Return the hash slice and minimum cumulative match count for each sequential test.

        Under a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior. Its
        mass above t is the probability of at most m successes in n + 1 trials at rate t.
        """
        threshold = self.percent / 100
        starts = range(0, self.hashes, self.hashes_per_look)
        pruning_steps = []
        for start in starts:
            trials = min(start + self.hashes_per_look, self.hashes) + 1
            posteriors = accumulate(
                math.comb(trials, matches)
                * threshold**matches
                * (1 - threshold) ** (trials - matches)
                for matches in range(trials)
            )
            min_matches = sum(
                mass < self.miss_probability / len(starts) for mass in posteriors
            )
            pruning_steps.append(
                (slice(start, trials - 1), min(min_matches, trials - 1))
            )
        return pruning_steps


def group_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Each document is represented by the distinct shingles of its full, ASCII-lowercased `text`;
    text shorter than the shingle size forms one shingle. Documents are connected if their Jaccard
    similarity is at least `similarity.percent`. `component_id` is the smallest `doc_id` in the
    connected component, and `kept` is true if it equals the row's `doc_id`.

    Null text or text without words has no shingles and no edges. Rows with the same `doc_id` are
    each matched on their own text. A row with a null id is matched normally, but is kept only if
    every id in its component is null. Other columns are ignored. Empty input returns no rows.
    """
    grouped = _assign_components(docs, similarity)
    return grouped.select("identity.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as `kept`, with their columns unchanged.

    Rows with the same `doc_id` and `text` are deduplicated.
    """
    kept_keys = _assign_components(docs, similarity).filter("kept").groupBy("identity")
    kept_keys = materialize(kept_keys.agg(*to_aliased_columns(repeated="count(*) > 1")))
    rows = docs.selectExpr(_ROW_IDENTITY, "text", pack_passthrough_columns(docs))
    deduplicated = rows.join(kept_keys.filter("NOT repeated"), "identity", "left_semi")
    if not kept_keys.filter("repeated").isEmpty():
        duplicates = rows.join(kept_keys.filter("repeated"), "identity", "left_semi")
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates(["identity"]))
    return restore_passthrough_columns(deduplicated, docs)


def _assign_components(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    rows = docs.selectExpr(_ROW_IDENTITY, "string(text) AS text")
    schema = f"{rows.select('identity').schema.toDDL()}, n_shingles long, digest binary"
    with steps(docs.sparkSession) as materialize_step:
        compute_sketches = partial(_compute_signatures, similarity)
        sketches = materialize_step(
            rows.mapInArrow(compute_sketches, f"{schema}, signature binary")
        )
        nodes = materialize_step(_deduplicate_shingle_sets(sketches))
        min_ids = min_reachable_ids(
            nodes, _build_verified_edges(rows, nodes, similarity, materialize_step)
        )
        components = nodes.join(min_ids, "node", "left").selectExpr(
            "digest", "nvl(reached_id, first_id) AS component_id"
        )
        assigned = (
            sketches.drop("signature").join(components, "digest", "left").drop("digest")
        )
        assigned = with_columns(
            assigned, component_id="nvl(component_id, identity.doc_id)"
        )
        return materialize(
            with_columns(assigned, kept="identity.doc_id <=> component_id")
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct shingle set. Ids are stable only once materialized."""
    shingle_sets = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    shingle_sets = shingle_sets.agg(
        *to_aliased_columns(first_id="min(identity.doc_id)", identity="min(identity)")
    )
    return with_columns(shingle_sets, node="monotonically_increasing_id()")


def _build_verified_edges(
    rows: DataFrame,
    nodes: DataFrame,
    similarity: MinHashConfig,
    materialize_step: Materializer,
) -> DataFrame:
    """Return enough verified edges (`a`, `b`) to connect all candidates meeting the threshold."""
    members = materialize_step(_find_shared_buckets(nodes, similarity))
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    signatures = materialize_step(
        candidate_nodes.select("node", "identity", "signature")
    )
    texts = rows.join(signatures.drop("signature"), "identity").select("node", "text")
    texts = materialize_step(texts.dropDuplicates(["node"]))

    def find_edges(candidates: DataFrame) -> DataFrame:
        tiles = cut_into_tiles(candidates, similarity.chunk_shingles, "load", "passive")
        tiles = tiles.join(signatures.drop("identity"), "node")
        filtered = map_tiles(
            tiles, partial(_filter_candidates, similarity), tiles.schema.toDDL()
        )
        verify = partial(_verify_candidates, similarity)
        return materialize_step(
            map_tiles(filtered.join(texts, "node"), verify, "a long, b long").distinct()
        )

    edges = find_edges(_rebucket_by_centre(members))
    candidates, previous_size = (
        materialize_step(_filter_unresolved_buckets(members, edges)),
        math.inf,
    )
    while True:
        oversized_buckets = _find_oversized_buckets(candidates, similarity)
        (size,) = oversized_buckets.selectExpr("sum(company)").first()
        if not size or size > _PRUNING_RATIO_THRESHOLD * previous_size:
            return edges.union(find_edges(candidates))
        oversized_members = materialize_step(
            candidates.join(prepare_for_skew_join(oversized_buckets), "bucket")
        )
        previous_size = size
        isolated_nodes = materialize_step(
            _find_isolated_nodes(
                texts.join(oversized_members, "node", "left_semi"), nodes, similarity
            )
        )
        new_edges = find_edges(
            _rebucket_by_centre(
                oversized_members.filter("NOT passive").join(
                    isolated_nodes, "node", "anti"
                )
            )
        )
        component_edges = connected_components(new_edges).selectExpr(
            "node AS a", "component AS b"
        )
        remaining = candidates.join(
            oversized_members.join(isolated_nodes, "node"), ["bucket", "node"], "anti"
        )
        candidates, edges = materialize_step(
            _filter_unresolved_buckets(remaining, component_edges)
        ), edges.union(new_edges)


def _find_shared_buckets(nodes: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return the LSH `bucket` of each `node` and `band`, excluding singleton buckets.

    `company` is the number of other nodes in the bucket.
    """
    band_bytes = 2 * similarity.band_hashes
    members = nodes.selectExpr(
        "node",
        "node AS label",
        f"greatest(n_shingles, {_MIN_LOAD}) AS load",
        f"posexplode(transform(sequence(0, {similarity.bands - 1}), band -> "
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})))) AS (band, bucket)",
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(*to_aliased_columns(company="count(*) - 1"))
        .filter("company > 0")
    )
    return members.join(prepare_for_skew_join(shared_buckets), "bucket")


def _rebucket_by_centre(members: DataFrame) -> DataFrame:
    """Group each node with its centre: the highest-degree node in any of its buckets.

    An original document has more bucket collisions than any of its edited copies.
    """
    node_columns = ["node", "label", "load"]
    nodes = members.groupBy(*node_columns).agg(
        *to_aliased_columns(company="sum(company)", buckets="collect_list(bucket)")
    )
    centre_candidates = nodes.selectExpr(
        "explode(buckets) AS bucket", "struct(company, node, label, load) AS centre"
    )
    centre_agg = to_aliased_columns(centre="max(centre)")
    leaves = members.join(
        prepare_for_skew_join(centre_candidates.groupBy("bucket").agg(*centre_agg)),
        "bucket",
    )
    leaves = (
        leaves.groupBy(*node_columns).agg(*centre_agg).filter("label <> centre.label")
    )
    stack_expr = "stack(2, node, label, load, true, centre.node, centre.label, centre.load, false)"
    star_members = leaves.selectExpr(
        "centre.node AS bucket", f"{stack_expr} AS (node, label, load, passive)"
    )
    return with_columns(star_members.distinct(), band=str(_ANY_BAND))


def _filter_unresolved_buckets(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each label `a` to its smallest `b` and return buckets that still have multiple labels.

    Nodes with the same `label` are known to be connected. Those with a bucket's most frequent label
    are marked `passive`.
    """
    label_mapping = edges.groupBy(*to_aliased_columns(label="a")).agg(
        *to_aliased_columns(new_label="min(b)")
    )
    relabelled = with_columns(
        members.join(prepare_for_skew_join(label_mapping), "label", "left"),
        label="nvl(new_label, label)",
    )
    unresolved_buckets = (
        relabelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            *to_aliased_columns(
                labels="count(*)", commonest="max(struct(count, label)).label"
            )
        )
        .filter("labels > 1")
    )
    return relabelled.join(
        prepare_for_skew_join(unresolved_buckets), "bucket"
    ).selectExpr(
        "bucket", "node", "load", "label = commonest AS passive", "band", "label"
    )


def _find_oversized_buckets(
    candidates: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return buckets that would need too many tiles, with their active node count as `company`."""
    size_aggs = to_aliased_columns(company="count(*)", load="sum(load)")
    bucket_sizes = candidates.filter("NOT passive").groupBy("bucket").agg(*size_aggs)
    return bucket_sizes.filter(
        f"load > {_OVERSIZED_BUCKET_CHUNKS * similarity.chunk_shingles}"
    ).drop("load")


def _find_isolated_nodes(
    texts: DataFrame, nodes: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return each `node` with too many unshared shingles to match any other node in `texts`.

    This covers most documents that share a bucket only because they quote the same passage.
    """
    shards = plan_shards(texts, texts.selectExpr("sum(octet_length(text))").first()[0])

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = list(_iter_shingle_sets(batch["text"], similarity))
            owners = np.repeat(batch["node"].to_numpy(), list(map(len, shingle_sets)))
            records = np.stack([np.concatenate(shingle_sets).view(np.int64), owners])
            yield from shards.deal(_reduce_shingle_owners(records)).to_batches()

    def count_unshared_shingles(blocks: pa.Table) -> pa.Table:
        owners = _reduce_shingle_owners(unpack_blocks(blocks, 2))[1]
        return pa.table(
            np.unique(owners[owners != _SEVERAL], return_counts=True), ["node", "own"]
        )

    counts = shards.gather(
        texts.sortWithinPartitions("node").mapInArrow(partition_shingles, BLOCK_SCHEMA)
    )
    counts = counts.applyInArrow(
        count_unshared_shingles, "node long, own long"
    ).groupBy("node")
    node_counts = counts.agg(*to_aliased_columns(own="sum(own)")).join(nodes, "node")
    return node_counts.filter(
        f"100 * own > {100 - similarity.percent} * n_shingles"
    ).select("node")


def _reduce_shingle_owners(records: np.ndarray) -> np.ndarray:
    """Deduplicate (shingle, owner) records by shingle, marking shared shingles with `_SEVERAL`."""
    shingles, first_indices, owner_counts = np.unique(
        records[0], return_index=True, return_counts=True
    )
    return np.stack(
        [shingles, np.where(owner_counts > 1, _SEVERAL, records[1, first_indices])]
    )


def _iter_shingle_sets(
    texts: pa.Array, similarity: MinHashConfig
) -> Iterator[np.ndarray]:
    words = WordSpans(pc.ascii_lower(texts))
    shingles, counts = words.windows(similarity.shingle_words, _SEED, short_too=True)
    for doc_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
        doc_shingles.sort()
        yield np.concatenate(
            [doc_shingles[:1], doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]]]
        )


def _compute_signatures(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    permutations = (
        mix64(np.arange(similarity.hashes, dtype=np.uint64)).astype(np.uint32) | 1
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        odd_hashes = shingles.astype(np.uint32)[:, None] | 1
        min_hashes = np.full(similarity.hashes, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            permuted = odd_hashes[start : start + _SHINGLE_BATCH_SIZE] * permutations
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes >> 1).astype("<u2").tobytes()

    for batch in slice_batches(batches, "text"):
        shingle_sets = list(_iter_shingle_sets(batch["text"], similarity))
        yield pa.record_batch(
            {
                "identity": batch["identity"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": [compute_signature(shingles) for shingles in shingle_sets],
            }
        )


class _CandidatePairs:
    """Generates candidate pairs within tiles and prunes them with the sequential test."""

    def __init__(
        self, similarity: MinHashConfig, rows: pa.Table, tiles: list[slice]
    ) -> None:
        signature_bytes, _ = get_bytes_and_offsets(rows["signature"].combine_chunks())
        self._hashes = signature_bytes.view("<u2").reshape(len(rows), -1)
        self._bands = signature_bytes.view(f"S{2 * similarity.band_hashes}").reshape(
            len(rows), -1
        )
        self._looks = similarity.looks()
        self._first = partner_start_indices(rows, tiles)
        self._passive = rows["passive"].to_numpy()
        self._band = rows["band"].to_numpy()
        self.labels = rows["label"].to_numpy().copy()

    def survivors(self, tile: slice) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (row, partners) indices for unpruned pairs in `tile` that have different labels."""
        for row in range(tile.start, tile.stop - 1):
            partner_slice = slice(self._first[row], tile.stop)
            candidate_mask = self.labels[partner_slice] != self.labels[row]
            if self._passive[row]:
                candidate_mask &= ~self._passive[partner_slice]
            partners = self._unpruned(
                row, partner_slice.start + candidate_mask.nonzero()[0]
            )
            if len(partners):
                yield row, partners

    def _unpruned(self, row: int, partners: np.ndarray) -> np.ndarray:
        matches = np.zeros(len(partners), np.int64)
        for hash_slice, min_matches in self._looks:
            if not len(partners):
                return partners
            matches += (
                self._hashes[partners, hash_slice] == self._hashes[row, hash_slice]
            ).sum(axis=1)
            keep_mask = matches >= min_matches
            partners = partners[keep_mask]
            matches = matches[keep_mask]
        # Process each pair only in its first matching band to avoid duplicate comparisons.
        earlier_bands = slice(max(self._band[row], 0))
        return partners[
            (
                self._bands[partners, earlier_bands] != self._bands[row, earlier_bands]
            ).all(axis=1)
        ]


def _filter_candidates(
    similarity: MinHashConfig, rows: pa.Table, tiles: list[slice]
) -> pa.Table:
    """Return the rows in at least one unpruned pair. Only these need to be joined to their text."""
    candidates = _CandidatePairs(similarity, rows, tiles)
    keep_mask = np.zeros(len(rows), bool)
    for tile in tiles:
        for row, partners in candidates.survivors(tile):
            keep_mask[row] = keep_mask[partners] = True
    return rows.filter(keep_mask)


def _verify_candidates(
    similarity: MinHashConfig, rows: pa.Table, tiles: list[slice]
) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity.

    Returns edges from each label `a` to a representative label `b` of its connected component.
    """
    candidates = _CandidatePairs(similarity, rows, tiles)
    input_labels = rows["label"].to_numpy()
    is_active = ~rows["passive"].to_numpy()
    edges = set()
    for tile in tiles:
        shingle_sets = list(
            _iter_shingle_sets(rows["text"][tile].combine_chunks(), similarity)
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = counts_to_offsets(sizes)
        shingles = (
            pa.array(np.concatenate(shingle_sets))
            .dictionary_encode()
            .indices.to_numpy()
        )
        last_owner = np.full(len(shingles), -1, np.int32)
        for row, partners in candidates.survivors(tile):
            local_row = row - tile.start
            local_partners = partners - tile.start
            last_owner[shingles[offsets[local_row] : offsets[local_row + 1]]] = (
                local_row
            )
            is_shared = (
                last_owner[
                    shingles[
                        concat_ranges(offsets[local_partners], sizes[local_partners])
                    ]
                ]
                == local_row
            )
            intersection_sizes = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[local_partners])[:-1], dtype=np.int64
            )
            is_match = 100 * intersection_sizes >= similarity.percent * (
                sizes[local_row] + sizes[local_partners] - intersection_sizes
            )
            union_labels(
                candidates.labels[tile], np.append(local_partners[is_match], local_row)
            )
        old_labels, new_labels = input_labels[tile], candidates.labels[tile]
        # Use an active row as the representative so all tiles with the same centre agree on a label.
        representatives = dict(
            zip(new_labels[is_active[tile]], old_labels[is_active[tile]])
        )
        edges.update(
            (old, representatives[new])
            for old, new in zip(old_labels, new_labels)
            if new in representatives
        )
    pairs = np.array([edge for edge in edges if edge[0] != edge[1]], np.int64).reshape(
        -1, 2
    )
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
