"""Test quality rules against a pure Python reference and the labelled documents."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from barlane.llm import plans
from barlane.llm.quality import QualityRule, drop_low_quality, evaluate_quality
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents_df,
    get_physical_plan,
    generate_words,
    read_table_rows,
    join_words,
    add_conflicting_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_stored_documents_match_brute_force(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    metrics = [(doc_id, *brute_force(text)) for doc_id, text in rows]
    expected = [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in metrics]
    result = plans.quality_verdicts(spark, medium_dir)
    assert_same_rows(result.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert result.filter("base_failed AND kept").isEmpty()


def test_quality_filter_agrees_with_labels(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    predictions = (
        plans.quality_verdicts(spark, medium_dir).filter("NOT base_failed").collect()
    )
    correct = [
        row.kept == labels[row.doc_id] for row in predictions if row.doc_id in labels
    ]
    assert sum(correct) >= 0.9 * len(correct)


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n \nx\n \nx\r\n",
        "ha " * 200_000,
    ]
    rows = [
        *enumerate(texts),
        (None, "<b>"),
        (None, "<b>"),
        (1, join_words(generate_words(1, 200_000))),
    ]
    result = evaluate_quality(
        add_conflicting_columns(make_documents_df(spark, rows), "n_words", "Kept")
    )
    assert_same_rows(
        result.select("doc_id", *COUNT_COLUMNS), [(n, *brute_force(t)) for n, t in rows]
    )
    assert result.filter("kept").count() == 1


def test_each_rule_flags_its_violation(spark):
    words = generate_words(1, 100)
    lines = [join_words(words[start : start + 10]) for start in range(0, 100, 10)]
    cases = [
        (join_words(words[:50]), []),
        (join_words(words[:49]), ["too_short"]),
        (join_words(words[:75], words[1:26]), []),
        (join_words(words[:74], words[1:27]), ["repeated_words"]),
        (join_words(words) + "#" * 10, []),
        (join_words(words) + "#" * 11, ["symbols"]),
        (join_words(words) + "x" * 1200, ["word_length"]),
        (join_words(words).replace("the ", "thy "), ["stop_words"]),
        (join_words(words).upper().replace("THE ", "The "), ["capitals"]),
        ("\nagain\nagain\n".join(lines), ["repeated_lines"]),
        ("- " + "\n- ".join(lines), ["bullet_lines"]),
        ("... \n".join(lines), ["unfinished_lines"]),
    ]
    result = evaluate_quality(
        make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert [row.failed_rules for row in result.collect()] == [
        failed for _, failed in cases
    ]


def test_applies_custom_rules_and_rejects_unknown_metric(spark):
    docs = add_conflicting_columns(
        make_documents_df(spark, [(1, "a b"), (2, "a b c"), (3, None)]), "kept"
    )
    result = drop_low_quality(
        docs, [QualityRule("size", "n_words", at_least=1, at_most=2)], []
    )
    assert (
        result.collect() == docs.filter("doc_id = 1").collect()
        and result.columns == docs.columns
    )
    with pytest.raises(ValueError, match="n_pages"):
        evaluate_quality(docs, [QualityRule("size", "n_pages", at_least=1)])


def test_physical_plan_uses_only_projections(spark):
    result = evaluate_quality(make_documents_df(spark, []))
    assert not re.search("Exchange|Python|Arrow|Generate", get_physical_plan(result))
    assert result.collect() == []
