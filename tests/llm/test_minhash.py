"""Test near-duplicate grouping against exact pairwise Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from barlane.llm import minhash, plans
from barlane.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from barlane.llm.tiles import cut_into_tiles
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


def get_shingles(text):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 4 * (overlap := len(left & right)) >= 3 * (
            len(left) + len(right) - overlap
        ):
            merged = groups[i] | groups[j]
            for index in merged:
                groups[index] = merged
    for (doc_id, _), left, group in zip(rows, shingle_sets, groups):
        min_id = min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        )
        yield doc_id, len(left), min_id, doc_id == min_id


def test_stored_documents_match_brute_force(spark, medium_dir):
    expected = brute_force(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    assert_same_rows(plans.near_duplicate_documents(spark, medium_dir), expected)


def test_handles_edge_case_rows_transitive_matches_and_exact_threshold(spark):
    base = generate_words(1, 104)
    chain = generate_words(2, 400)
    long_doc = generate_words(3, 300_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2, 100),
        (1, join_words(base)),
        (2, join_words(base[:79])),
        (3, join_words(base[-78:])),
        (4, "Few Words"),
        (5, "few\nWORDS "),
        (6, "É"),
        (7, "é"),
        *[(8, join_words(generate_words(4, 30)))] * 2,
        (8, join_words(generate_words(5, 30))),
        (None, join_words(generate_words(5, 30))),
        (None, join_words(generate_words(6, 30))),
        (9, join_words(long_doc)),
        (10, join_words(long_doc[:290_000])),
        *(
            (50 - step, join_words(chain[10 * step : 10 * step + 100]))
            for step in range(25)
        ),
    ]
    result = group_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, rows), "kept")
    ).collect()
    assert_same_rows(map(tuple, result), brute_force(rows))
    assert {row.doc_id: row.component_id for row in result}.items() >= {
        2: 1,
        3: 3,
        50: 26,
    }.items()


@pytest.mark.parametrize("chunk_shingles", [10_000, 500_000])
def test_large_group_near_threshold_matches_brute_force(spark, chunk_shingles):
    rng = random.Random(0)
    base = generate_words(1, 120)
    rows = []
    for doc_id in range(300):
        edit_positions = set(rng.sample(range(0, 120, 6), rng.randint(1, 9)))
        rows.append(
            (
                doc_id,
                join_words(
                    [w + "!" * (i in edit_positions) for i, w in enumerate(base)]
                ),
            )
        )
    config = MinHashConfig(chunk_shingles=chunk_shingles)
    assert_same_rows(
        group_near_duplicates(make_documents_df(spark, rows), config), brute_force(rows)
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    passage = generate_words(0, 100)
    active_counts = []
    rows = [
        (doc_id, join_words(passage, generate_words(doc_id, 40)))
        for doc_id in range(1, 300)
    ]
    for group in (1, 2):
        rows += [(group * 1000 + n, f"{rows[group][1]} {n}") for n in range(99)]

    def cut_into_tiles_spy(members, *args):
        active_counts.append(members.filter("NOT passive").count())
        return cut_into_tiles(members, *args)

    monkeypatch.setattr(minhash, "cut_into_tiles", cut_into_tiles_spy)
    result = group_near_duplicates(
        make_documents_df(spark, rows), MinHashConfig(chunk_shingles=1000)
    )
    assert_same_rows(result, brute_force(rows))
    assert active_counts[-1] < len(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicate_text = join_words(generate_words(1, 50))
    rows = [
        (2, duplicate_text),
        (2, duplicate_text),
        (3, duplicate_text),
        (4, None),
        (5, None),
        (None, "alone"),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows), "kept", "repeated")
    expected = [(2, duplicate_text), (4, None), (5, None), (None, "alone")]
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, *docs.columns[2:]) for row in expected]
    )


def test_handles_empty_table(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("jaccard", "least", "most"), [(0.75, 0.9999, 1), (0.45, 0, 0.001)]
)
def test_sequential_test_keeps_similar_pairs_and_prunes_dissimilar_pairs(
    jaccard, least, most
):
    matches = (np.random.default_rng(0).random((50_000, 240)) < jaccard).cumsum(axis=1)
    passed = [
        matches[:, batch.stop - 1] >= min_matches
        for batch, min_matches in MinHashConfig().looks()
    ]
    assert least <= np.all(passed, axis=0).mean() <= most
