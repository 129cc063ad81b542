"""Tests for repeated passage removal against a brute-force n-gram index."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from barlane.llm import plans
from barlane.llm.blocks import ShardLayout, unpack_blocks
from barlane.llm.substrings import (
    remove_verified_spans,
    remove_repeated_passages,
    find_repeated_walks,
    build_unitigs,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents_df,
    generate_words,
    read_table_rows,
    join_words,
    add_conflicting_columns,
)


def brute_force(rows, ngram_size=13):
    tokenized_docs = [
        (doc_id, WORD_PATTERN.findall(text or "")) for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - ngram_size + 1):
            first_doc_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), doc_id
            )
    for doc_id, words in tokenized_docs:
        removed_positions = {
            position
            for start in range(len(words) - ngram_size + 1)
            if doc_id is not None
            and first_doc_by_ngram[tuple(words[start : start + ngram_size])] < doc_id
            for position in range(start, start + ngram_size)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def outcome(result_df):
    rows = result_df.select("doc_id", "n_words", "n_removed", "text").collect()
    return [(*row[:3], " ".join(WORD_PATTERN.findall(row.text or ""))) for row in rows]


def test_stored_documents_match_brute_force(spark, medium_dir):
    expected = brute_force(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    expected_hashed = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert_same_rows(plans.repeated_passages(spark, medium_dir), expected_hashed)


def test_edge_case_rows_match_brute_force(spark):
    shared_words = generate_words(1, 60)
    other_words = generate_words(2, 30)
    long_doc_words = generate_words(3, 400_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (-(2**63), join_words(shared_words[:13])),
        (2**63 - 1, "\t\n".join(shared_words)),
        (5, join_words(shared_words, shared_words)),
        (5, join_words(other_words, shared_words[20:])),
        *[(6, join_words(other_words[:12], ["x" * 99], other_words[12:]))] * 3,
        (7, join_words(other_words[:12], ["x" * 98 + "y"], shared_words[30:42])),
        (None, join_words(shared_words, generate_words(4, 20))),
        (8, join_words(generate_words(4, 20), [word.upper() for word in shared_words])),
        (9, "ha " * 500),
        (10, "ha " * 14),
        (11, join_words(long_doc_words)),
        (12, join_words(["end"], long_doc_words[-13:])),
    ]
    assert_same_rows(
        outcome(remove_repeated_passages(make_documents_df(spark, rows))),
        brute_force(rows),
    )


@pytest.mark.parametrize("shards", [ShardLayout(1, 1), ShardLayout(37, 3, fan_out=4)])
def test_highly_branched_graph_matches_brute_force_across_shard_layouts(spark, shards):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in range(90)
    ]
    rng.shuffle(rows)
    result_df = remove_repeated_passages(make_documents_df(spark, rows), 6, shards)
    assert_same_rows(outcome(result_df), brute_force(rows, 6))


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc\ny z a b c "), (3, None)]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows), "N_WORDS")
    result_df = remove_repeated_passages(docs_df, 3).orderBy("doc_id")
    assert result_df.columns == [
        *docs_df.columns[:-1],
        "n_words",
        "n_removed",
        "removed",
    ]
    first, second, third = result_df.collect()
    assert (first.text, second.text, third.text) == ("a b c", " x\n\ny z ", None)
    assert second.removed == [(1, 4), (6, 9)]
    assert list(second[2:-3]) == docs_df.columns[2:-1]


def test_unitigs_end_where_the_graph_branches(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e x"),
        (3, "y c d e f"),
        (4, "h i j"),
    ]
    texts_df = (
        make_documents_df(spark, rows)
        .selectExpr("doc_id", "0L AS variant", "text")
        .coalesce(1)
    )
    unitigs_df = build_unitigs(
        find_repeated_walks(texts_df, 2, ShardLayout(2, 2)), texts_df, 2
    )
    assert_same_rows(
        unitigs_df.select("source_id", "source_start", "source_end", "followers"),
        [(1, 0, 2, 1), (1, 2, 4, 2), (1, 4, 5, 1), (1, 7, 9, 1)],
    )


def test_span_that_fails_verification_is_not_removed(spark):
    invalid_span_sql = (
        "array(struct(0L AS start, 2L AS edges, 0L AS sum_before, 7L AS sum_after))"
    )
    candidates_df = spark.sql(
        f"SELECT struct(1) AS carried, 'a b c' AS text, {invalid_span_sql} AS claims"
    )
    assert remove_verified_spans(candidates_df, 2).first().text == "a b c"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_blocks_round_trip_int64_boundary_values():
    records = np.array([[2**63 - 1, -(2**63), 0, -1, 0], [0, 1, 2, 3, 4]])
    unpacked = unpack_blocks(ShardLayout(3, 1).deal(records), 2)
    assert (unpacked[:, unpacked[1].argsort()] == records).all()


def test_block_routing_is_independent_of_record_order():
    records = np.arange(200).reshape(2, 100)
    block_tables = [
        ShardLayout(9, 1, 3).deal(rows.copy()) for rows in (records, records[:, ::-1])
    ]
    assert block_tables[0].drop_columns("block") == block_tables[1].drop_columns(
        "block"
    )
