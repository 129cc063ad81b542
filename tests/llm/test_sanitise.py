"""Test redaction of PII and disclosive terms. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from barlane.llm import plans
from barlane.llm.personal_data import ENTITY_TYPES, EntityType
from barlane.llm.sanitise import Policy, find_disclosive_terms, sanitise
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_words,
    read_table_rows,
    join_words,
    add_conflicting_columns,
)


def extract_digits(found):
    return [int(digit) for digit in re.findall("[0-9]", found)]


def is_card(found):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(found)))
    )
    return (
        14 <= len(extract_digits(found)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 10 <= len(extract_digits(found)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_mask(text):
    result, cursor = "", 0
    for kind, start, end in brute_force(text):
        result += f"{text[cursor:start]}[{kind.upper()}]" if start >= cursor else ""
        cursor = max(cursor, end)
    return text and result + text[cursor:]


def test_stored_documents_match_brute_force(spark, medium_dir):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    result = plans.personal_data_spans(spark, medium_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = brute_force(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_PII_RULES
        ] == span_strings


def test_handles_edge_case_rows_and_overlapping_matches(spark):
    rng = random.Random(0)
    fragments = "a@b.c|x|@|.|-|+|😀|\ufeff| |\n|1|007|256|10.0.0.255"
    fragments += "|4111 1111 1111 1111|+1 (555) 010-0199"
    texts = [
        "".join(rng.choices(fragments.split("|"), k=rng.randrange(14)))
        for _ in range(1500)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "a@b.c+d@e.f"]),
        *[(None, "a@b.c")] * 2,
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows), "spans")
    result = sanitise(docs, Policy(min_contexts=10_000))
    assert result.columns == docs.columns and not re.search(
        "Python|Arrow", get_physical_plan(result)
    )
    assert_same_rows(
        [
            (row.doc_id, row.text, list(map(tuple, row.spans)))
            for row in result.collect()
        ],
        [(doc_id, reference_mask(text), brute_force(text)) for doc_id, text in rows],
    )


def test_handles_long_character_runs_and_many_matches(spark):
    adversarial_text = " x ".join(
        ["1" * 300_000, "a" * 300_000, "1 " * 100_000, "+1" + "(" * 100_000, "@ "]
    )
    rows = [(1, adversarial_text + "a@b" + ".c" * 50_000), (2, "é 10.0.0.1 " * 30_000)]
    result = sanitise(make_documents_df(spark, rows), Policy(min_contexts=100)).select(
        "doc_id", "text"
    )
    assert dict(result.collect()) == {
        1: adversarial_text + "[EMAIL]",
        2: "é [IP] " * 30_000,
    }


@pytest.fixture(scope="module")
def signed_letters(spark):
    """Build a corpus where Quillon always co-occurs with an email, Marsh usually, and Regards is common."""
    letters = [
        f"{join_words(generate_words(n, 40))} Regards Quillon Marsh qm@example.org"
        for n in range(9)
    ]
    non_pii_texts = [
        f"{join_words(generate_words(n, 60))} Regards" for n in range(100, 160)
    ]
    duplicates = [f"{join_words(generate_words(200, 30))} 10.1.2.3"] * 5
    return make_documents_df(
        spark, list(enumerate([*letters, "Ask MARSH.", *non_pii_texts, *duplicates]))
    )


def test_disclosure_is_mutual_information_over_information_content(signed_letters):
    total_terms = 9 * 46 + 2 + 60 * 61 + 5 * 34
    information_content = math.log2((total_terms + 1) / (9 * 8))
    expected = [
        ("quillon", 1.0),
        ("marsh", 1 + math.log2(9 / 10) / information_content),
    ]
    assert_same_rows(find_disclosive_terms(signed_letters), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_redacts_disclosive_terms_in_all_documents(signed_letters, broadcast_bytes):
    result = sanitise(signed_letters, Policy(broadcast_bytes=broadcast_bytes))
    rows = result.orderBy("doc_id").collect()
    assert rows[0].text.endswith(" Regards  [TERM] [EMAIL]")
    assert [span.kind for span in rows[0].spans] == ["term", "term", "email"]
    assert (rows[9].text, rows[9].spans) == ("Ask [TERM].", [("term", 4, 9)])
    assert not any(row.spans for row in rows[10:70])


def test_taxonomy_generalises_only_to_non_disclosive_terms(spark, signed_letters):
    taxonomy_rows = [("Marsh", "Quillon"), ("Marsh", "someone")]
    taxonomy = spark.createDataFrame(taxonomy_rows, "term string, broader string")
    result = sanitise(signed_letters, taxonomy=taxonomy)
    assert result.filter("doc_id = 9").first().text == "Ask someone."


def test_redacts_custom_entities_from_name_list(spark):
    notes = [
        f"{join_words(generate_words(n, 20))} Grey Pox needs zorvax" for n in range(3)
    ]
    policy = Policy(
        [*ENTITY_TYPES, EntityType.of_names("illness", ["grey pox", "c++ flu"])]
    )
    result = sanitise(
        make_documents_df(spark, list(enumerate([*notes, "grey poxes"]))), policy
    )
    texts = dict(result.select("doc_id", "text").collect())
    assert texts[0].endswith(" [ILLNESS]  ") and texts[3] == "grey poxes"


def test_handles_empty_table(spark):
    assert sanitise(make_documents_df(spark, [])).collect() == []
