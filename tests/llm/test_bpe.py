"""Test the streaming BPE transducer against the tokenizers library."""

from __future__ import annotations

import hashlib
import json
import random
from array import array
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barlane.llm import plans
from barlane.llm.bpe import decode_ids, encode_texts
from barlane.llm.transducer import Decoder, Encoder, required_lookahead
from barlane.llm.vocabulary import read_tokenizer, tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_table_rows,
    join_words,
    add_conflicting_columns,
)

TOKENIZER_FILES = [plans.WORD_TOKENIZER, plans.BYTE_TOKENIZER]
EDGE_CASE_FRAGMENTS = [
    *"ab 'l\n!1<|Σİ\u0301\u0327\u1100\u1161\u11a8\u00a0",
    "<|endoftext|>",
    "!" * 9,
    " " * 9,
]


@cache
def tools(name):
    spec = read_tokenizer(tokenizer_path(name))
    return Tokenizer.from_str(spec), Encoder(spec), Decoder(spec)


def reference_round_trip(name, text):
    reference = tools(name)[0]
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return array("I", ids).tobytes(), reference.decode(ids, skip_special_tokens=False)


def feed_in_chunks(transducer, data, size):
    outputs = [
        transducer.feed(data[start : start + size])
        for start in range(0, len(data), size)
    ]
    return [
        item
        for output in [*outputs, transducer.feed(data[:0], last=True)]
        for item in output
    ]


def test_stored_documents_match_reference_tokenizer(spark, medium_dir):
    expected = []
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        ids, decoded = reference_round_trip(plans.WORD_TOKENIZER, text)
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode())]
        expected.append((doc_id, len(ids) // 4, *digests))
    assert_same_rows(plans.token_round_trip(spark, medium_dir), expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_handles_edge_case_rows(spark, name):
    rng, path = random.Random(0), tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=30)) for _ in range(300)),
    ]
    texts += [
        join_words(generate_words(1, 30_000)),
        "".join(generate_words(2, 5000)),
        "a" * 9001,
        "é\u2003 " * 50,
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    result = decode_ids(
        encode_texts(
            add_conflicting_columns(make_documents_df(spark, rows), "IDS"), path
        ),
        path,
    )
    assert_same_rows(
        result.select("doc_id", "ids", "text", "`a.b`"),
        [(doc_id, *reference_round_trip(name, text), "a.b") for doc_id, text in rows],
    )
    assert (
        decode_ids(encode_texts(make_documents_df(spark, []), path), path).collect()
        == []
    )


@settings(deadline=None, max_examples=400)
@given(
    st.sampled_from(TOKENIZER_FILES),
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=40
    ).map("".join),
    st.integers(1, 20),
)
def test_encoding_is_independent_of_chunk_size(name, text, size):
    assert (
        array("I", feed_in_chunks(tools(name)[1], text, size)).tobytes()
        == reference_round_trip(name, text)[0]
    )


@settings(deadline=None)
@given(
    st.sampled_from(TOKENIZER_FILES),
    st.lists(st.integers(90, 260) | st.integers(0, 51_000)),
)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(name, ids):
    reference, _, decoder = tools(name)
    assert "".join(feed_in_chunks(decoder, ids, 1)) == reference.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoder_buffer_stays_bounded_for_very_long_word(name):
    encoder = tools(name)[1]
    word = "".join(generate_words(1, 4000))
    ids = []
    for start in range(0, len(word), 50):
        ids += encoder.feed(word[start : start + 50])
        assert encoder.held <= 2 * encoder.lookahead + 30
    assert (
        array("I", ids + encoder.feed("", last=True)).tobytes()
        == reference_round_trip(name, word)[0]
    )


def test_lookahead_covers_merge_chain_where_first_token_depends_on_last_letter():
    letters = "abcdefghijklmnopqrstuvwxyz"
    merges = [list(pair) for pair in zip(letters, letters[1:])][::-1]
    assert required_lookahead(merges) == 25 and required_lookahead(merges[::-1]) == 1
    spec = json.loads(read_tokenizer(tokenizer_path(plans.BYTE_TOKENIZER)))
    tokens = [*list(spec["model"]["vocab"])[:256], *map("".join, merges)]
    spec["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    spec_json = json.dumps(spec | {"added_tokens": []})
    text = "".join(letters[:size] for size in range(27)) * 3
    assert (
        feed_in_chunks(Encoder(spec_json), text, 1)
        == Tokenizer.from_str(spec_json).encode(text).ids
    )


def test_rejects_merge_ranked_before_its_dependency():
    with pytest.raises(ValueError, match="precedes"):
        required_lookahead([("ab", "c"), ("a", "b")])


def test_rejects_pre_tokenizer_that_matches_across_newlines():
    spec = json.loads(read_tokenizer(tokenizer_path(plans.WORD_TOKENIZER)))
    spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] += r"\n*"
    with pytest.raises(ValueError, match="plain words"):
        Encoder(json.dumps(spec))


def test_readable_decoding_reverses_byte_level_encoding():
    spec = read_tokenizer(tokenizer_path(plans.WORD_TOKENIZER))
    ids = list(Encoder(spec).encode("Grüße, 世界"))
    assert (
        "".join(feed_in_chunks(Decoder(spec, readable=True), ids, 1)) == "grüße , 世界 "
    )
