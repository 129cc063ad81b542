"""Test licence scanning against brute-force Dice coefficients for every passage-template pair."""

from __future__ import annotations

import random
import re
import textwrap

from barlane.llm import plans
from barlane.llm.licence_templates import TEMPLATES
from barlane.llm.licences import scan_licences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_words,
    read_table_rows,
    join_words,
    add_conflicting_columns,
)


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("https", "http"))
    return set(zip(words, words[1:]))


TEMPLATE_BIGRAMS = [
    (name, bigrams(text)) for name, texts in TEMPLATES.items() for text in texts
]


def brute_force(text):
    best_scores = {}
    for passage in map(bigrams, {text, *text.split("\n\n"), *text.split("\n")}):
        neg_dice, name = min(
            (-2 * len(passage & template) / (len(passage) + len(template)), name)
            for name, template in TEMPLATE_BIGRAMS
        )
        if -neg_dice >= 0.8:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


def collect_licences(spark, texts, **options):
    result = scan_licences(make_documents_df(spark, list(enumerate(texts))), **options)
    return [row.licences for row in result.collect()]


def test_stored_documents_match_brute_force(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: matches[0] for doc_id, text in rows if (matches := brute_force(text))
    }
    result = plans.licence_matches(spark, medium_dir).collect()
    assert len(result) == len(rows) and len(expected) > 10
    assert {
        row.doc_id: (row.licence, row.dice) for row in result if row.licence
    } == expected


def test_size_filter_preserves_matches_for_truncated_and_padded_templates(spark):
    rng, texts = random.Random(0), []
    for words in [text.split() for texts in TEMPLATES.values() for text in texts] * 4:
        delta = rng.randrange(len(words) // 2 + 2)
        texts += [
            join_words(words[delta:]),
            join_words(words, generate_words(delta, delta)),
        ]
    assert collect_licences(spark, texts) == list(map(brute_force, texts))


def test_ignores_comment_markers_wrapping_copyright_notices_and_spelling_variants(
    spark,
):
    header = textwrap.indent(textwrap.fill(TEMPLATES["GPL-3.0"][0], 40), " * ")
    texts = [
        f"int x;\r\n\r\n{header}\r\n\r\n{join_words(generate_words(1, 200))}",
        "Copyright (c) 2020 Made-up Ltd. ALL RIGHTS RESERVED\nx\nReleased under the MIT licence",
    ]
    second_doc_matches = [("LicenseRef-All-Rights-Reserved", 1.0), ("MIT", 1.0)]
    assert collect_licences(spark, texts) == [[("GPL-3.0", 1.0)], second_doc_matches]


def test_breaks_ties_at_threshold_by_licence_name(spark):
    templates = {"b": ["one two three"], "a's": ["two three four"], "c": ["", "one"]}
    matches = collect_licences(
        spark, ["one two three four", "one"], templates=templates
    )
    assert matches == [[("a's", 0.8)], []]


def test_handles_edge_case_rows(spark):
    long_text = join_words(generate_words(1, 200_000)) + "\nAll rights reserved."
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    docs = add_conflicting_columns(make_documents_df(spark, rows), "licences")
    result = scan_licences(docs)
    assert [len(row.licences) for row in result.collect()] == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 1]
    assert result.columns == docs.columns
    assert not re.search("Exchange|Python|Arrow|Join", get_physical_plan(result))
    assert collect_licences(spark, []) == []
