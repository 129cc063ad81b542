"""Cross-document substring deduplication using a compacted De Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, and a document
is a walk along these edges.

1. Edges are grouped by fingerprint. Each edge that also occurs in an earlier document is linked to
   its position there. Duplicates within a batch are linked map-side, so even a passage that makes
   up a third of the corpus is shuffled only once per batch.
2. A document's consecutive links are merged into *walks* that follow one source edge by edge.
3. The graph branches wherever a walk enters or leaves its source. Joining each such junction to
   the next gives the *unitigs*, the repeated non-branching paths. They do not overlap, so a
   source has at most one per word, regardless of how many documents duplicate it.
4. Prefix checksums are computed once per unitig from the source text. A walk is joined to its
   first and last unitig, and is accepted only if its own words produce the same checksum.

The checksum is independent of the fingerprint, so a false match requires a 128-bit hash
collision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barlane.functions.sql import with_columns, to_aliased_columns
from barlane.llm.arrays import (
    WordSpans,
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    slice_batches,
)
from barlane.llm.blocks import BLOCK_SCHEMA, ShardLayout, plan_shards, unpack_blocks
from barlane.llm.frames import (
    pack_passthrough_columns,
    restore_passthrough_columns,
    materialize,
    steps,
)

WINDOW_WORDS = 13

_FINGERPRINT_SEED, _CHECKSUM_SEED = 1, 2
# An edge is a fingerprint and a position (doc_id, variant, start). A link is a pair of positions.
_EDGE_FIELDS, _LINK_FIELDS = 4, 6
_DOCUMENT_KEY = ["doc_id", "variant"]
_SOURCE_KEY = ["source_id", "source_variant"]
_WALK_COLUMNS = [*_DOCUMENT_KEY, "start", *_SOURCE_KEY, "source_start", "source_end"]
_REPORT_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, shards: ShardLayout | None = None
) -> DataFrame:
    """Remove every window of `width` words that also occurs in a document with a smaller `doc_id`.

    Returns every row of `docs` with its `text` deduplicated, plus `n_words`, `n_removed` and
    `removed` (the removed word ranges), which overwrite columns of the same name. Whitespace after
    a removed range is also removed; the rest of the text is unchanged. Windows are matched against
    the input, not the text left after removal. `shards` defaults to one per 6 MB of text.

    Null and empty texts have no words and are returned unchanged. Long texts are processed in full.
    Rows that share a `doc_id` are all returned and are never deduplicated against each other. A row
    with a null `doc_id` is neither modified nor used as a source. Empty input returns an empty result.
    """
    row_count, distinct_id_count, total_bytes = docs.selectExpr(
        "count(*)", "count(DISTINCT doc_id)", "nvl(sum(octet_length(text)), 0)"
    ).first()
    shards = shards or plan_shards(docs, total_bytes)
    # Distinguishes texts that share an id. It is stored with every edge, where a constant takes no space.
    variant = "0L" if row_count == distinct_id_count else "xxhash64(text)"
    keyed_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{variant} AS variant",
        "string(text) AS text",
        pack_passthrough_columns(docs),
    )
    texts = keyed_docs.filter("doc_id IS NOT NULL").drop("carried")
    with steps(docs.sparkSession) as materialize_step:
        walks = materialize_step(find_repeated_walks(texts, width, shards))
        candidates = materialize(
            _build_candidate_spans(
                walks, materialize_step(build_unitigs(walks, texts, width))
            )
        )
    deduplicated = remove_verified_spans(
        keyed_docs.join(candidates, _DOCUMENT_KEY, "left"), width
    )
    return restore_passthrough_columns(
        deduplicated, docs, "n_words", "n_removed", "removed"
    )


def find_repeated_walks(texts: DataFrame, width: int, shards: ShardLayout) -> DataFrame:
    """Find runs of edges that begin at `start` and match a source from `source_start` to `source_end`."""
    # Sort so that a retried task produces the same batches.
    sorted_texts = texts.sortWithinPartitions(*_DOCUMENT_KEY)
    edges = sorted_texts.mapInArrow(partial(_shard_edges, width, shards), BLOCK_SCHEMA)
    links = shards.gather(edges).applyInArrow(
        lambda blocks: _shard_links(shards, blocks), BLOCK_SCHEMA
    )
    return shards.gather(links).applyInArrow(
        _merge_links_into_walks, ", ".join(f"{name} long" for name in _WALK_COLUMNS)
    )


def build_unitigs(walks: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Build each source's non-branching paths, with the number of walks covering each as `followers`.

    `sum_before` and `sum_after` are the prefix checksums of the source's edges at the two endpoints.
    """
    endpoints = walks.selectExpr(
        *_SOURCE_KEY, "stack(2, source_start, 1, source_end, -1) AS (node, turn)"
    )
    junctions = endpoints.groupBy(*_SOURCE_KEY, "node").agg(
        *to_aliased_columns(joining="sum(turn)")
    )
    window_spec = "OVER (PARTITION BY source_id, source_variant ORDER BY node)"
    junctions = with_columns(
        junctions,
        rank=f"row_number() {window_spec}",
        followers=f"sum(joining) {window_spec}",
    )
    path_starts = junctions.selectExpr(
        *_SOURCE_KEY, "rank", "node AS source_start", "followers"
    )
    path_ends = junctions.selectExpr(
        *_SOURCE_KEY, "rank - 1 AS rank", "node AS source_end"
    )
    paths = (
        path_starts.filter("followers > 0")
        .join(path_ends, [*_SOURCE_KEY, "rank"])
        .groupBy(*_SOURCE_KEY)
        .agg(
            *to_aliased_columns(
                paths="collect_list(struct(source_start, source_end, followers))"
            )
        )
    )
    sources = texts.selectExpr(
        "doc_id AS source_id", "variant AS source_variant", "text"
    )
    fields = [
        *_SOURCE_KEY,
        "source_start",
        "source_end",
        "followers",
        "sum_before",
        "sum_after",
    ]
    schema = ", ".join(f"{name} long" for name in fields)
    unitigs = sources.join(paths, _SOURCE_KEY).mapInArrow(
        partial(_compute_path_checksums, width, fields), schema
    )
    return unitigs.distinct()


def remove_verified_spans(docs: DataFrame, width: int) -> DataFrame:
    """Remove from each `text` the candidate spans in `claims` that pass checksum verification."""
    fields = (
        docs.select("carried", "text").schema.fields
        + StructType.fromDDL(_REPORT_SCHEMA).fields
    )
    return docs.mapInArrow(
        partial(_remove_spans_from_batches, width), StructType(fields)
    )


def _build_candidate_spans(walks: DataFrame, unitigs: DataFrame) -> DataFrame:
    """Collect each document's walks (at most one per word) with their source checksums."""
    start_checksums = unitigs.select(*_SOURCE_KEY, "source_start", "sum_before")
    end_checksums = unitigs.select(*_SOURCE_KEY, "source_end", "sum_after")
    candidate_expr = (
        "struct(start, source_end - source_start AS edges, sum_before, sum_after)"
    )
    return (
        walks.join(start_checksums, [*_SOURCE_KEY, "source_start"])
        .join(end_checksums, [*_SOURCE_KEY, "source_end"])
        .groupBy(*_DOCUMENT_KEY)
        .agg(*to_aliased_columns(claims=f"collect_list({candidate_expr})"))
    )


def _shard_edges(
    width: int, shards: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        keys = np.stack([batch[name].to_numpy() for name in _DOCUMENT_KEY])
        is_new_key = np.r_[True, np.diff(keys).any(axis=0)]
        fingerprints, counts = WordSpans(batch["text"].filter(is_new_key)).windows(
            width, _FINGERPRINT_SEED
        )
        edge_doc_keys = np.repeat(keys[:, is_new_key], counts, axis=1)
        edges = np.vstack(
            [fingerprints.view(np.int64), edge_doc_keys, concat_ranges(0, counts)]
        )
        duplicate_idx, links = _link_duplicate_edges(edges)
        yield from shards.deal(np.delete(edges, duplicate_idx, axis=1)).to_batches()
        yield from shards.deal(links).to_batches()


def _shard_links(shards: ShardLayout, blocks: pa.Table) -> pa.Table:
    _, links = _link_duplicate_edges(unpack_blocks(blocks, _EDGE_FIELDS))
    return shards.deal(np.hstack([links, unpack_blocks(blocks, _LINK_FIELDS)]))


def _link_duplicate_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of `edges` seen in an earlier document, and links to their first occurrence."""
    order = np.argsort(edges[0])
    adjacent_matches = np.flatnonzero(np.diff(edges[0, order]) == 0)
    is_shared = np.zeros(len(order), bool)
    is_shared[order[adjacent_matches]] = is_shared[order[adjacent_matches + 1]] = True
    shared_idx = np.flatnonzero(is_shared)
    shared_idx = shared_idx[np.lexsort(edges[:0:-1, shared_idx])]
    _, first_idx, inverse = np.unique(
        edges[0, shared_idx], return_index=True, return_inverse=True
    )
    source_idx = shared_idx[first_idx[inverse]]
    is_later = edges[1, shared_idx] > edges[1, source_idx]
    return shared_idx[is_later], np.vstack(
        [edges[1:, shared_idx[is_later]], edges[1:, source_idx[is_later]]]
    )


def _merge_links_into_walks(blocks: pa.Table) -> pa.Table:
    links = unpack_blocks(blocks, _LINK_FIELDS)
    links = links[:, np.lexsort(links[2::-1])]
    consecutive_delta = np.array([[0], [0], [1], [0], [0], [1]])
    walk_starts = np.flatnonzero(
        (np.diff(links, prepend=links[:, :1]) != consecutive_delta).any(axis=0)
    )
    edge_counts = np.diff(walk_starts, append=links.shape[1])
    return pa.table(
        [*links.take(walk_starts, 1), links[-1, walk_starts] + edge_counts],
        names=_WALK_COLUMNS,
    )


def _prefix_checksums(words: WordSpans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix checksum before each edge, and the offset of each text's first edge."""
    checksums, counts = words.windows(width, _CHECKSUM_SEED)
    return counts_to_offsets(checksums.view(np.int64)), counts_to_offsets(counts)


def _flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten `lists` into an array of parent row indices, followed by one array per struct field."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    fields = [field.to_numpy() for field in lists.flatten().flatten()]
    return [np.repeat(np.arange(len(lists)), sizes), *fields]


def _compute_path_checksums(
    width: int, fields: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        prefix_sums, edge_offsets = _prefix_checksums(WordSpans(batch["text"]), width)
        row, start, end, walk_counts = _flatten_struct_lists(batch["paths"])
        endpoint_sums = [
            prefix_sums[edge_offsets[row] + node] - prefix_sums[edge_offsets[row]]
            for node in (start, end)
        ]
        source_keys = [batch[name].take(row) for name in _SOURCE_KEY]
        yield pa.record_batch(
            [*source_keys, start, end, walk_counts, *endpoint_sums], names=fields
        )


def _remove_spans_from_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = WordSpans(batch["text"])
        row, start, end = _verified_ranges(words, batch["claims"], width)
        span_offsets = np.searchsorted(row, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        remaining_text = _remove_word_ranges(words, row, start, end, span_offsets)
        yield pa.record_batch(
            {
                "carried": batch["carried"],
                "text": pc.if_else(batch["text"].is_valid(), remaining_text, None),
                "n_words": words.counts,
                "n_removed": np.diff(counts_to_offsets(end - start)[span_offsets]),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
            }
        )


def _verified_ranges(
    words: WordSpans, candidates: pa.ListArray, width: int
) -> tuple[np.ndarray, ...]:
    """Merge verified candidates into maximal word ranges, returned as sorted (row, start, end) arrays."""
    row, start, edge_counts, sum_before, sum_after = _flatten_struct_lists(candidates)
    prefix_sums, edge_offsets = _prefix_checksums(words, width)
    node = edge_offsets[row] + start
    is_verified = (
        prefix_sums[node + edge_counts] - prefix_sums[node] == sum_after - sum_before
    )
    # Pad each text by one position so that ranges in adjacent rows do not merge.
    padded_offsets = words.first + np.arange(len(words.first))
    coverage_deltas = np.zeros(padded_offsets[-1] + 1, np.int64)
    np.add.at(coverage_deltas, (padded_offsets[row] + start)[is_verified], 1)
    np.add.at(
        coverage_deltas,
        (padded_offsets[row] + start + edge_counts + width - 1)[is_verified],
        -1,
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
    row = np.searchsorted(padded_offsets, boundaries[::2], "right") - 1
    return (
        row,
        boundaries[::2] - padded_offsets[row],
        boundaries[1::2] - padded_offsets[row],
    )


def _remove_word_ranges(
    words: WordSpans,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    """Return the texts with the given word ranges and their trailing whitespace removed."""
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.first[row] + start]
    byte_lengths = (
        np.minimum(word_starts[words.first[row] + end], words.bounds[row + 1])
        - byte_starts
    )
    remaining_bytes = np.delete(words.data, concat_ranges(byte_starts, byte_lengths))
    return to_binary_array(
        remaining_bytes, words.bounds - counts_to_offsets(byte_lengths)[span_offsets]
    ).view(pa.string())
