"""Pack documents into fixed-length sequences that each follow a target mixture of sources.

Each source is a token queue, and each sequence is one round of deficit round-robin (Shreedhar and
Varghese, 1995) over the queues. On its turn, a queue is credited with its share of the remaining
capacity, emits that many whole tokens, and carries the remainder forward as its deficit. The last
queue fills all remaining capacity, so only the final sequence needs padding.

Deficits can be computed from the sequence id alone, so a task can start mid-schedule with exactly
the deficits that the preceding tasks leave. Queues are split into bounded-size partitions called
lanes, so a skewed source, such as one with a third of the corpus, is packed by many tasks.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from codecs import charmap_decode
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from barlane.functions.sql import (
    with_columns,
    comma_separated,
    literal,
    to_aliased_columns,
    is_in,
)
from barlane.llm.arrays import to_binary_array, get_bytes_and_offsets, slice_batches
from barlane.llm.frames import VALID_TEXT, materialize
from barlane.llm.vocabulary import (
    PLAIN_WORD,
    CachedChunkEncoder,
    byte_symbols,
    build_preprocessor,
    read_tokenizer,
)

SEQUENCE_TOKENS = 2048
MAX_DEDICATED_QUEUES = 64
LANE_TOKENS = 1 << 20

_LANE_SEQUENCES = 1 << 18
_WEIGHT_UNITS = 1 << 16
_TOKENISED_SCHEMA = "doc_id long, source string, draw long, doc_tokens long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class SourceQueue:
    """Token count and weight of a queue. `source` is None for the shared fallback queue."""

    source: str | None
    tokens: int
    weight: int


class RoundRobinScheduler:
    """Deficit round-robin over `queues` in sequences of `length` tokens.

    Queues are scheduled in the order in which they are exhausted, so an empty queue's capacity is
    redistributed to the later ones in proportion to their weights.
    """

    def __init__(self, queues: list[SourceQueue], length: int) -> None:
        self.queues = sorted(
            queues, key=lambda queue: Fraction(queue.tokens, queue.weight)
        )
        self.length = length
        self.tokens = sum(queue.tokens for queue in queues)
        self.sequences = -(-self.tokens // length)

    def turns(
        self, queue_index: int, first_sequence: int, last_sequence: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a queue's schedule from `first_sequence` to `last_sequence`, inclusive.

        Returns the cumulative number of tokens emitted before each sequence and after the last,
        and the queue's start offset within each sequence.
        """
        prior_tokens = first_sequence * self.length
        sequence_lengths = np.minimum(
            self.length,
            self.tokens - np.arange(first_sequence, last_sequence + 1) * self.length,
        )
        capacity = sequence_lengths
        remaining_weight = sum(queue.weight for queue in self.queues)
        for queue in self.queues[: queue_index + 1]:
            emitted_before, deficit = divmod(
                prior_tokens * queue.weight, remaining_weight
            )
            credit = deficit + np.cumsum(np.r_[0, capacity]) * queue.weight
            emitted = np.minimum(
                emitted_before + credit // remaining_weight, queue.tokens
            )
            offsets = sequence_lengths - capacity
            capacity = capacity - np.diff(emitted)
            prior_tokens -= int(emitted[0])
            remaining_weight -= queue.weight
        return emitted, offsets

    def sequence_of(self, queue_index: int, token_index: int) -> int:
        """Return the id of the sequence holding a queue's token at zero-based `token_index`."""

        def count_emitted_through(sequence_id: int) -> int:
            return self.turns(queue_index, sequence_id, sequence_id)[0][1]

        return bisect_right(
            range(self.sequences), token_index, key=count_emitted_through
        )


def pack_mixture(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = SEQUENCE_TOKENS,
    weights: Mapping[str | None, float] | None = None,
    lane_tokens: int = LANE_TOKENS,
) -> DataFrame:
    """Tokenise each `text` in full, append `end_id`, and split the ids into sequence pieces.

    Returns one row per piece: `doc_id`, `source`, `start` within the document, `length`, `ids`,
    `doc_tokens`, `sequence_id` and `offset`. Every token is in exactly one piece, and all sequences
    but the last are full. Documents within a source are in a deterministic pseudo-random order.

    `weights` are the target token proportions by `source`, at a resolution of 1/65,536. They hold
    in each sequence until a source is exhausted, after which the others share its capacity. Null
    and unlisted sources share one queue, weighted by the None key or else given the minimum weight.
    Without `weights`, the `MAX_DEDICATED_QUEUES` largest sources and one shared queue for the rest
    are weighted by their share of the corpus.

    Null text is treated as empty and produces only `end_id`. Long documents span as many sequences
    as needed. Every row is a document, including duplicates and rows with a null `doc_id`. Other
    columns are ignored. Empty input returns no rows.
    """
    if weights is not None and not (weights and min(weights.values()) > 0):
        raise ValueError("weights must be positive")
    spec = read_tokenizer(tokenizer_file)
    build_preprocessor(json.loads(spec))
    # Use the smallest dtype that fits the ids until packing, to reduce storage and shuffle size.
    storage_dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(spec).get_vocab().values())
    )
    rows = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(source) AS source",
        "xxhash64(doc_id, text) AS draw",
        VALID_TEXT,
    )
    tokenised = materialize(
        rows.mapInArrow(
            partial(_tokenise, spec, end_id, storage_dtype), _TOKENISED_SCHEMA
        )
    )
    schedule = RoundRobinScheduler(_build_queues(tokenised, weights), length)
    queued_docs = _assign_lanes(tokenised, schedule, lane_tokens)
    lanes = queued_docs.groupBy("queue", "lane").agg(
        *to_aliased_columns(tokens="sum(doc_tokens)")
    )
    lanes = lanes.selectExpr(
        "queue AS of_queue",
        "lane AS of_lane",
        "sum(tokens) OVER (PARTITION BY queue ORDER BY lane) - tokens AS tokens_ahead",
    )
    cogrouped = queued_docs.groupBy("queue", "lane").cogroup(
        lanes.groupBy("of_queue", "of_lane")
    )
    return cogrouped.applyInArrow(
        partial(_pack_lane, schedule, storage_dtype), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, piece `offsets` and concatenated `ids`.

    The ids are padded to `length` unless the token count is a power of two.
    """
    padding = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {length} - n_tokens))"
    )
    sequence_aggs = to_aliased_columns(
        n_tokens="sum(length)", parts="sort_array(collect_list(struct(offset, ids)))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(*sequence_aggs)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.offset AS offsets",
            "concat(aggregate(parts.ids, X'', (head, part) -> concat(head, part)), "
            f"if(bit_count(n_tokens) = 1, X'', {padding})) AS ids",
        )
    )


def _build_queues(
    tokenised: DataFrame, weights: Mapping[str | None, float] | None
) -> list[SourceQueue]:
    source_sizes = tokenised.groupBy("source").agg(
        *to_aliased_columns(tokens="sum(doc_tokens)")
    )
    if weights is None:
        dedicated_sources = (
            source_sizes.dropna()
            .orderBy(-source_sizes.tokens, "source")
            .limit(MAX_DEDICATED_QUEUES)
        )
    else:
        dedicated_sources = source_sizes.filter(
            is_in("source", weights.keys() - {None})
        )
    token_counts = dict(sorted(dedicated_sources.collect()))
    remaining_tokens = tokenised.selectExpr("nvl(sum(doc_tokens), 0)").first()[0] - sum(
        token_counts.values()
    )
    if remaining_tokens:
        token_counts[None] = remaining_tokens
    target_weights = {
        source: (weights or token_counts).get(source, 0) for source in token_counts
    }
    weight_unit = sum(target_weights.values()) / _WEIGHT_UNITS or 1
    return [
        SourceQueue(name, size, max(1, round(target_weights[name] / weight_unit)))
        for name, size in token_counts.items()
    ]


def _assign_lanes(
    tokenised: DataFrame, schedule: RoundRobinScheduler, lane_tokens: int
) -> DataFrame:
    """Add `queue` and `lane` columns, with enough lanes to limit tokens and sequences per lane."""
    queue_indices = {queue.source: index for index, queue in enumerate(schedule.queues)}
    fallback_index = queue_indices.pop(None, 0)
    map_entries = comma_separated(
        f"{literal(source)}, {index}" for source, index in queue_indices.items()
    )
    lane_counts = comma_separated(
        str(max(queue.tokens // lane_tokens, schedule.sequences // _LANE_SEQUENCES) + 1)
        for queue in schedule.queues
    )
    queued_docs = with_columns(
        tokenised,
        queue=f"nvl(cast(map({map_entries}) AS map<string, int>)[source], {fallback_index})",
    )
    return with_columns(
        queued_docs,
        lane=f"pmod(draw, cast(array({lane_counts}) AS array<long>)[queue])",
    )


def _tokenise(
    spec: str, end_id: int, stored: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = CachedChunkEncoder(partial(map, _create_chunk_encoder(spec)))
    for batch in slice_batches(batches, "text"):
        ids, doc_bounds = encoder.ids(batch["text"])
        ids = np.insert(ids.astype(stored), doc_bounds[1:], end_id)
        doc_bounds += np.arange(len(doc_bounds))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "draw": list(_salt_duplicate_draws(batch["draw"].to_pylist())),
                "doc_tokens": np.diff(doc_bounds),
                "ids": to_binary_array(ids, doc_bounds),
            }
        )


def _create_chunk_encoder(spec: str) -> Callable[[str], list[int]]:
    """Wrap `Tokenizer.encode` with a fast path for plain words that need no preprocessing."""
    tokenizer = Tokenizer.from_str(spec)
    symbols = byte_symbols()
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model_tokenize = tokenizer.model.tokenize
    is_byte_level_only = not tokenizer.normalizer and isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    use_fast_path = is_byte_level_only and not any(
        token.content.isalpha() for token in added_tokens
    )

    def encode(chunk: str) -> list[int]:
        if use_fast_path and PLAIN_WORD.fullmatch(chunk):
            return [
                token.id
                for token in model_tokenize(
                    charmap_decode(chunk.encode(), None, symbols)[0]
                )
            ]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return encode


def _salt_duplicate_draws(row_hashes: list[int]) -> Iterator[int]:
    """Salt the hashes of duplicate rows so they are not all assigned to the same lane."""
    occurrences: Counter[int] = Counter()
    for row_hash in row_hashes:
        yield row_hash ^ occurrences[row_hash]
        occurrences[row_hash] += 1


def _pack_lane(
    schedule: RoundRobinScheduler, stored: np.dtype, docs: pa.Table, lane: pa.Table
) -> pa.Table:
    """Split a lane's tokens into pieces at document and round-robin turn boundaries."""
    docs = docs.sort_by(
        [("draw", "ascending"), ("doc_id", "ascending"), ("ids", "ascending")]
    )
    queue_index = lane["of_queue"][0].as_py()
    lane_offset = lane["tokens_ahead"][0].as_py()
    id_bytes, byte_offsets = get_bytes_and_offsets(docs["ids"].combine_chunks())
    ids = id_bytes.view(stored).astype("<u4")
    doc_bounds = byte_offsets // stored.itemsize
    first_sequence, last_sequence = (
        schedule.sequence_of(queue_index, lane_offset + token_index)
        for token_index in (0, len(ids) - 1)
    )
    emitted, offsets = schedule.turns(queue_index, first_sequence, last_sequence)
    turn_bounds = emitted - lane_offset
    piece_bounds = np.union1d(doc_bounds, turn_bounds.clip(0, len(ids)))
    doc_indices = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
    turn_indices = np.searchsorted(turn_bounds, piece_bounds[:-1], "right") - 1
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "source": docs["source"].take(doc_indices),
            "start": piece_bounds[:-1] - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "ids": to_binary_array(ids, piece_bounds),
            "doc_tokens": docs["doc_tokens"].take(doc_indices),
            "sequence_id": first_sequence + turn_indices,
            "offset": offsets[turn_indices]
            + piece_bounds[:-1]
            - turn_bounds[turn_indices],
        }
    )
