"""Tests for linking tool calls to their results. All conversations and tools are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barlane.llm.json_values import canonical, parse, require_supported, iter_violations
from barlane.llm.tool_calls import format_conversations
from tests.llm.corpora import read_table_rows, add_conflicting_columns

TURN_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "number"}},
        "required": ["x"],
    }
}


def make_tool_call_turn(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(calls), None


def result(turn, call_id, text="ok", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def make_add_call(call_id, uses=None):
    return call_id, "add", json.dumps({"x": {"$result": uses} if uses else 1})


def collect_formatted_rows(spark, turns, **options):
    turns_df = add_conflicting_columns(
        spark.createDataFrame(turns, TURN_SCHEMA), "json", "id", "calls"
    )
    formatted_df = format_conversations(turns_df, TOOLS, **options)
    return formatted_df.orderBy("conv_id", "first_turn", "part").collect()


def test_orders_calls_by_dependency_and_results_after_their_calls(spark):
    turns = [
        (1, 0, "user", 'Sum "é"\n', None, None),
        make_tool_call_turn(
            1,
            make_add_call("b", uses="a"),
            ("a", "add", '{ "y": [1.50, 1e2], "x": -0.0 }'),
        ),
        result(2, "b", "second"),
        (1, 3, "user", "Well?", None, None),
        result(4, "a", "first"),
        result(0, "a", conv_id=2),
    ]
    linked, orphaned = collect_formatted_rows(spark, turns[::-1])
    assert linked.json == (
        '{"messages":[{"content":"Sum \\"é\\"\\n","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"x":0,"y":[1.5,100]},"id":"a","name":"add"},'
        '{"arguments":{"x":{"$result":"a"}},"id":"b","name":"add"}]},'
        '{"content":"first","role":"tool","tool_call_id":"a"},'
        '{"content":"second","role":"tool","tool_call_id":"b"},'
        '{"content":"Well?","role":"user"}]}'
    )
    assert (linked.n_messages, linked.n_calls, linked.n_results, linked.faults) == (
        5,
        2,
        2,
        [],
    )
    assert (orphaned.n_results, orphaned.faults) == (0, ["orphan_result:a"])


def test_reports_all_validation_errors_without_dropping_messages(spark):
    turns = [
        make_tool_call_turn(
            0,
            ("a", "divide", "{}"),
            ("b", "add", "{'x': 1}"),
            ("c", "add", '{"x": true}'),
        ),
        make_tool_call_turn(
            1,
            make_add_call("d", "e"),
            make_add_call("e", "d"),
            make_add_call("f", "h"),
            make_add_call("g", "a"),
        ),
        make_tool_call_turn(
            2,
            make_add_call("a"),
            make_add_call("h"),
            make_add_call("i"),
            (None, None, None),
            None,
        ),
        *(result(3, call_id) for call_id in "abcdefgh"),
        result(4, "a", "again"),
        result(5, None),
    ]
    (row,) = collect_formatted_rows(spark, turns)
    assert sorted(row.faults) == sorted(
        [
            "unknown_tool:a",
            "bad_json:b",
            "bad_argument:c $.x type",
            "cycle:d",
            "cycle:e",
        ]
        + [
            "unknown_reference:f",
            "repeated_call:a",
            "unanswered:i",
            "repeated_result:a",
        ]
        + ["orphan_result:", *["unknown_tool:", "bad_json:", "unanswered:"] * 2]
    )
    assert len(json.loads(row.json)["messages"]) == row.n_messages == len(turns)


def test_handles_edge_case_rows_and_splits_long_conversations(spark):
    long_text = "word " * 500_000
    turns = [(1, turn, "user", str(turn), None, None) for turn in range(6)]
    turns += [(1, 5, "user", text, [], "x") for text in ("5", "", "tie", long_text)]
    turns += [(1, None, None, None, None, None)] * 2
    turns += [(None, 0, "user", text, None, None) for text in "ab"]
    rows = collect_formatted_rows(spark, turns, part_turns=4)
    expected_sizes = [(None, 1), (None, 1), (1, 4), (1, 4), (1, 2), (1, 1)]
    assert [(row.conv_id, row.n_messages) for row in rows] == expected_sizes
    assert rows[-1].json == '{"messages":[{"content":null,"role":null}]}'
    assert rows[2:] == collect_formatted_rows(spark, turns[::-1], part_turns=4)[2:]
    assert collect_formatted_rows(spark, []) == []


def test_partitioned_sort_of_skewed_turn_gives_same_result(spark):
    turns = [
        (1, turn, "user", str(n), None, None) for turn in (2, None) for n in range(90)
    ]
    turns += [
        make_tool_call_turn(1, make_add_call("a"), make_add_call("b")),
        make_tool_call_turn(2, make_add_call("c")),
        result(40, "c"),
    ]
    turns += [
        result(3, "a"),
        (2, 0, "user", "calm", None, None),
        (None, 2, "user", "", None, None),
    ]
    partitioned_rows = collect_formatted_rows(
        spark, turns, part_turns=16, lane_messages=5
    )
    assert partitioned_rows == collect_formatted_rows(spark, turns, part_turns=16)
    assert sum(row.n_messages for row in partitioned_rows) == len(turns)


def test_stored_conversations_without_tools_round_trip(spark, medium_dir):
    turns = sorted(
        read_table_rows(medium_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    formatted_df = format_conversations(
        spark.read.parquet(f"{medium_dir}/conversations.parquet"), {}
    )
    assert [
        (row.conv_id, message["role"], message["content"])
        for row in sorted(formatted_df.collect())
        for message in json.loads(row.json)["messages"]
    ] == [(conv_id, role, text) for conv_id, _, role, text in turns]


def test_canonical_numbers_and_key_order():
    numbers = [1e21, 1e20, 1e-6, 1.5e-7, -0.0, 0.1 + 0.2, 2**70]
    expected_numbers = (
        "1e+21,100000000000000000000,0.000001,1.5e-7,0,0.30000000000000004,"
        + str(2**70)
    )
    assert (
        canonical({"\ufb33": numbers, "😀": None})
        == f'{{"😀":null,"\ufb33":[{expected_numbers}]}}'
    )


@given(st.floats(allow_nan=False, allow_infinity=False), st.text())
def test_canonical_json_round_trips(number, text):
    assert json.loads(canonical({text: [number]}), parse_int=float) == {text: [number]}


@pytest.mark.parametrize(
    "text", ['{"a":1,"a":2}', "[NaN]", "1e999", '"\\ud800"', "{} {}"]
)
def test_rejects_non_strict_json(text):
    with pytest.raises(ValueError):
        parse(text)


@pytest.mark.parametrize(
    ("schema", "good", "bad", "violation"),
    [
        ({"type": ["integer", "null"]}, 2.0, 2.5, "$ type"),
        ({"enum": [1, "a"]}, 1.0, True, "$ enum"),
        ({"anyOf": [{"const": 1}, {"type": "string"}]}, "x", 2, "$ anyOf"),
        ({"items": {"exclusiveMaximum": 3}}, [2, "9"], [2, 3], "$[1] exclusiveMaximum"),
        ({"pattern": "^a", "maxLength": 2}, "a😀", "ba", "$ pattern"),
        ({"required": ["a"]}, {"a": None}, {}, "$ required"),
        (
            {"additionalProperties": False},
            {},
            {"b": {"$result": "c"}},
            "$.b unexpected",
        ),
    ],
)
def test_reports_schema_violations(schema, good, bad, violation):
    assert (
        list(iter_violations(good, schema)),
        list(iter_violations(bad, schema)),
    ) == ([], [violation])


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="multipleOf"):
        require_supported({"properties": {"a": {"items": {"multipleOf": 2}}}})
