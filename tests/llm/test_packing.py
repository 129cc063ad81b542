"""Test that packing round-trips exactly and its schedule matches sequential deficit round-robin."""

from __future__ import annotations

import random
import zlib
from array import array
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest
from tokenizers import Tokenizer

from barlane.llm import plans
from barlane.llm.packing import (
    SourceQueue,
    RoundRobinScheduler,
    assemble_sequences,
    pack_mixture,
)
from barlane.llm.vocabulary import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_table_rows,
    join_words,
    add_conflicting_columns,
)


@cache
def library():
    return Tokenizer.from_file(tokenizer_path(plans.BYTE_TOKENIZER))


def encode_text(text):
    return [*library().encode(text or "", add_special_tokens=False).ids, 1]


def pack(docs, **options):
    return pack_mixture(docs, tokenizer_path(plans.BYTE_TOKENIZER), 1, **options)


def assert_full_and_gapless(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


def test_stored_documents_round_trip(spark, medium_dir):
    ids_by_doc = {
        n: encode_text(text)
        for n, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    }
    pieces = plans.packed_pieces(spark, medium_dir).collect()
    packed_counts = Counter()
    assert_full_and_gapless(pieces, 2048)
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            array("I", token_ids[piece.start :][: piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def test_handles_edge_case_rows_and_more_sources_than_queues(spark):
    rows = [(n, text, f"it's {n}") for n, text in enumerate(EDGE_CASE_TEXTS * 15)]
    rows += [
        (None, "no id", None),
        *[(7, "repeated", "")] * 3,
        (99, join_words(generate_words(1, 9000)), "a"),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows, ", source string"), "ids", "lane"
    )
    pieces = pack(docs, length=100, lane_tokens=50).collect()
    assert_full_and_gapless(pieces, 100)
    assert Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(array("I", piece.ids), piece.start)
    ) == Counter(
        (n, *token) for n, text, _ in rows for token in enumerate(encode_text(text))
    )


def test_sequences_match_mixture_weights_regardless_of_partitioning(spark):
    rows = [(n, join_words(generate_words(n, 30)), "abc"[n % 3]) for n in range(150)]
    docs = make_documents_df(spark, rows, ", source string")
    options = {"length": 64, "weights": {"a": 6, "b": 3, None: 1}, "lane_tokens": 300}
    pieces = sorted(pack(docs, **options).collect())
    assert pieces == sorted(pack(docs.repartition(7), **options).collect())
    mixtures = defaultdict(Counter)
    for piece in pieces:
        mixtures[piece.sequence_id][piece.source] += piece.length
    exhausted_at = max(
        sequence_id for sequence_id, mixture in mixtures.items() if mixture["a"]
    )
    for source, target in {"a": 38.4, "b": 19.2, "c": 6.4}.items():
        token_counts = [
            mixtures[sequence_id][source] for sequence_id in range(exhausted_at)
        ]
        assert all(abs(count - target) < 2 for count in token_counts)
        assert abs(sum(token_counts) - target * exhausted_at) < 2
    assert abs(mixtures[exhausted_at + 1]["b"] - 48) <= 1


@pytest.mark.parametrize("seed", range(20))
def test_schedule_from_any_sequence_matches_sequential_deficit_round_robin(seed):
    rng = random.Random(seed)
    queues = [
        SourceQueue(str(n), rng.randint(1, 300), rng.randint(1, 50)) for n in range(5)
    ]
    scheduler = RoundRobinScheduler(queues, 16)
    deficits = [Fraction(0)] * 5
    remaining = [queue.tokens for queue in scheduler.queues]
    for sequence_id in range(scheduler.sequences):
        free_slots = size = min(16, sum(remaining))
        for index, queue in enumerate(scheduler.queues):
            remaining_weight = sum(q.weight for q in scheduler.queues[index:])
            deficits[index] += Fraction(free_slots * queue.weight, remaining_weight)
            allocated = min(int(deficits[index]), remaining[index])
            start = queue.tokens - remaining[index]
            bounds, offsets = scheduler.turns(index, sequence_id, sequence_id)
            assert (list(bounds), offsets[0]) == (
                [start, start + allocated],
                size - free_slots,
            )
            deficits[index] -= allocated
            remaining[index] -= allocated
            free_slots -= allocated
        assert free_slots == 0
    assert not any(remaining)


@pytest.mark.parametrize(("words", "padding"), [(12, 3), (11, 0)])
def test_pads_sequences_unless_length_is_power_of_two(spark, words, padding):
    pieces = pack(
        make_documents_df(spark, [(1, " a" * words, "s")], ", source string"), length=8
    )
    sequences = assemble_sequences(pieces, 0, 8).orderBy("sequence_id").collect()
    token_ids = array("I", b"".join(row.ids for row in sequences))
    assert list(token_ids) == encode_text(" a" * words) + [0] * padding


def test_handles_empty_table_and_rejects_zero_weight(spark):
    docs = make_documents_df(spark, [], ", source string")
    assert pack(docs).collect() == []
    with pytest.raises(ValueError, match="positive"):
        pack(docs, weights={"a": 0})
