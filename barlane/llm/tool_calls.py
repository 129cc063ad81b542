"""Serialisation of tool-use conversations to canonical JSON, with calls and results linked by id.

Logged results may be late, out of order, duplicated or missing. In the output, every call comes
after the calls it depends on, and results follow the calling message in call order. Invalid data
is retained, and validation errors are reported alongside each conversation.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlane.functions.sql import with_columns, to_aliased_columns
from barlane.llm.arrays import slice_batches
from barlane.llm.frames import VALID_TEXT, materialize
from barlane.llm.json_values import (
    Schema,
    canonical,
    parse,
    iter_references,
    require_supported,
    iter_violations,
)

TURNS_PER_PART = 1024
MESSAGES_PER_BUCKET = 50_000

_TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"
_MESSAGE_SCHEMA = (
    "conv_id long, turn long, tie long, is_result boolean, id string, json string, "
    "calls array<struct<id: string, needs: array<string>>>, faults array<string>"
)
_CALL_JOIN_KEY = ["conv_id", "id"]
_NO_TURN_SENTINEL = 2**63 - 1


def format_conversations(
    turns: DataFrame,
    tools: Mapping[str, Schema],
    part_turns: int = TURNS_PER_PART,
    lane_messages: int = MESSAGES_PER_BUCKET,
) -> DataFrame:
    """Serialise `turns` (`conv_id`, `turn`, `role`, `text`), validating calls against the `tools` schemas.

    A turn may have `tool_calls`, an array of (`id`, `name`, `arguments` as JSON text). A turn with the
    role `tool` has a `tool_call_id`. An argument `{"$result": id}` references another call's result.

    Returns `conv_id`, `first_turn`, `part`, `n_messages`, `n_calls`, `n_results` (linked results),
    `faults` and `json`. Each conversation is one row, except that very long ones are split into rows
    ordered by `first_turn` and `part`. A row covers at most `part_turns` turns and entries. Skewed
    turns are sorted in buckets of about `lane_messages` messages, which does not affect the output.

    Each error in `faults` has the form `<kind>:<call id>`. The kinds are `unknown_tool`, `bad_json`,
    `bad_argument` (with the path and keyword), `cycle` (in a cycle or dependent on one),
    `unknown_reference` (matches no earlier answered call), `repeated_call` (the first call with an id
    takes precedence), `unanswered`, `repeated_result` and `orphan_result`. Unlinked results stay at
    their original turn.

    Identical rows are deduplicated. Distinct rows with the same turn are all kept, in a deterministic
    order. A null role or text becomes JSON null, and a null turn sorts last. Null ids never match,
    and a turn with a null `conv_id` forms its own conversation. Other columns are ignored. Empty
    input returns an empty result.
    """
    for schema in tools.values():
        require_supported(schema)
    messages = materialize(_build_messages(turns, tools))
    turn_range_key = (
        "struct(conv_id, if(conv_id IS NULL, tie, 0) AS loner, "
        f"turn - pmod(turn, {part_turns}) AS first_turn)"
    )
    entries = with_columns(link_results(messages), turn="place.turn", tie="place.tie")
    skewed_turns = materialize(
        _find_skewed_turns(
            with_columns(messages, stretch=turn_range_key), lane_messages
        )
    )
    ranked = _with_rank(with_columns(entries, stretch=turn_range_key), skewed_turns)
    parts = with_columns(ranked, part=f"(rank - 1) DIV {part_turns}").groupBy(
        "stretch", "part"
    )
    aggregations = to_aliased_columns(
        n_messages="count(json)",
        n_calls="sum(n_calls)",
        n_results="count_if(place.step > 0 AND json IS NOT NULL)",
        entries="sort_array(collect_list(struct(place, fault, json)))",
    )
    return parts.agg(*aggregations).selectExpr(
        *(
            "stretch.conv_id",
            "stretch.first_turn",
            "part",
            "n_messages",
            "n_calls",
            "n_results",
        ),
        "array_compact(entries.fault) AS faults",
        """'{"messages":[' || concat_ws(',', entries.json) || ']}' AS json""",
    )


def link_results(messages: DataFrame) -> DataFrame:
    """Link results to calls, returning each message's `json` and each `fault` with its sort key `place`.

    Calls and results are deduplicated to the first occurrence of each id before the hash join, so
    a hot key cannot inflate the hash table.
    """
    positioned = with_columns(messages, place="struct(turn, tie, 0 AS step)")
    calls = positioned.selectExpr(
        "conv_id", "turn", "tie", "posexplode(calls) AS (nth, call)"
    )
    calls = calls.selectExpr(
        "conv_id", "call.*", "struct(turn, tie, nth + 1 AS step) AS place"
    )
    results = positioned.where("is_result")

    def get_first_positions(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.dropna(subset=_CALL_JOIN_KEY)
            .groupBy(*_CALL_JOIN_KEY)
            .agg(*to_aliased_columns(**{alias: "min(place)"}))
        )

    first_results = get_first_positions(results, "answered").hint("shuffle_hash")
    links = materialize(
        get_first_positions(calls, "called").join(first_results, _CALL_JOIN_KEY, "left")
    ).hint("shuffle_hash")

    def select_entries(df: DataFrame, **overrides: str) -> DataFrame:
        defaults = {
            "place": "place",
            "json": "string(NULL)",
            "fault": "string(NULL)",
            "n_calls": "0",
        }
        projected = df.select("conv_id", *to_aliased_columns(**(defaults | overrides)))
        return projected.where("json IS NOT NULL OR fault IS NOT NULL")

    dependencies = calls.selectExpr(
        "conv_id", "place", "id AS user", "explode(needs) AS id"
    )
    entry_dfs = [
        select_entries(
            positioned.where("NOT is_result"), json="json", n_calls="size(calls)"
        ),
        select_entries(
            positioned.selectExpr("*", "explode(faults) AS fault"), fault="fault"
        ),
        select_entries(
            results.join(links, _CALL_JOIN_KEY, "left"),
            place="if(answered = place, called, place)",
            json="json",
            fault="CASE WHEN called IS NULL THEN 'orphan_result:' "
            "WHEN answered <> place THEN 'repeated_result:' END || nvl(id, '')",
        ),
        select_entries(
            calls.join(links, _CALL_JOIN_KEY, "left"),
            fault="CASE WHEN called <> place THEN 'repeated_call:' "
            "WHEN answered IS NULL THEN 'unanswered:' END || nvl(id, '')",
        ),
        select_entries(
            dependencies.join(links, _CALL_JOIN_KEY, "left"),
            fault="if(answered IS NULL OR called > place, 'unknown_reference:', NULL) "
            "|| nvl(user, '')",
        ),
    ]
    return reduce(DataFrame.unionByName, entry_dfs)


def topological_order(dependencies: list[set[int]]) -> list[int]:
    """Topologically sort node indices, lowest first on ties. Omit nodes in or dependent on a cycle."""
    in_degree = [len(deps) for deps in dependencies]
    dependents = defaultdict(list)
    for node, deps in enumerate(dependencies):
        for dependency in deps:
            dependents[dependency].append(node)
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for dependent in dependents[order[-1]]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heapq.heappush(ready, dependent)
    return order


def _find_skewed_turns(messages: DataFrame, lane_messages: int) -> DataFrame:
    """Return a bit `shift` for each `turn` in a turn range (`stretch`) too large for one task.

    The `tie` tiebreaker is a hash, so its high bits split a turn into evenly sized, ordered buckets.
    """
    skewed_ranges = (
        messages.groupBy("stretch").count().where(f"count > {lane_messages}")
    )
    turns = messages.join(materialize(skewed_ranges), "stretch", "left_semi").groupBy(
        "stretch", "turn"
    )
    return turns.agg(
        *to_aliased_columns(shift=f"63 - int(log2(1 + count(*) DIV {lane_messages}))")
    )


def _with_rank(entries: DataFrame, skewed_turns: DataFrame) -> DataFrame:
    """Add each entry's `rank` within its `stretch`, offsetting each bucket by the preceding buckets' counts."""
    rank_template = "row_number() OVER (PARTITION BY {} ORDER BY place, fault)"
    if skewed_turns.isEmpty():
        return with_columns(entries, rank=rank_template.format("stretch"))
    bucketed = with_columns(
        entries.join(skewed_turns, ["stretch", "turn"], "left"),
        lane="struct(nvl2(shift, turn, NULL) AS turn, shiftright(tie, shift) AS ties)",
    )
    buckets = bucketed.where("shift IS NOT NULL").groupBy("stretch", "lane").count()
    buckets = with_columns(
        buckets, ahead="sum(count) OVER (PARTITION BY stretch ORDER BY lane) - count"
    )
    with_offsets = bucketed.join(materialize(buckets), ["stretch", "lane"], "left")
    return with_columns(
        with_offsets, rank=f"nvl(ahead, 0) + {rank_template.format('stretch, lane')}"
    )


def _build_messages(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    input_columns = {name.lower() for name in turns.columns}
    calls_expr = (
        "transform(tool_calls, call -> struct(call.id, call.name, call.arguments))"
    )
    calls_expr = (
        f"if(role <=> 'tool', NULL, {calls_expr})"
        if "tool_calls" in input_columns
        else "NULL"
    )
    call_id_expr = (
        "if(role <=> 'tool', tool_call_id, NULL)"
        if "tool_call_id" in input_columns
        else "NULL"
    )
    messages = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"nvl(bigint(turn), {_NO_TURN_SENTINEL}) AS turn",
        "string(role) AS role",
        VALID_TEXT,
        f"cast({calls_expr} AS {_TOOL_CALLS_TYPE}) AS calls",
        f"string({call_id_expr}) AS id",
    )
    messages = with_columns(
        messages.distinct(),
        tie="xxhash64(to_json(struct(turn, role, text, calls, id)))",
    )
    schema = StructType.fromDDL(_MESSAGE_SCHEMA)
    return messages.mapInArrow(
        partial(_serialise_batches, dict(tools), to_arrow_schema(schema)), schema
    )


def _serialise_batches(
    tools: Mapping[str, Schema], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        rows = [turn | _serialise_turn(turn, tools) for turn in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _serialise_turn(turn: dict, tools: Mapping[str, Schema]) -> dict:
    """Return a turn's JSON, its sorted calls with their cross-turn dependencies, and its validation errors."""
    message, errors = {"role": turn["role"], "content": turn["text"]}, []
    calls = [_validate_tool_call(call, tools, errors) for call in turn["calls"] or ()]
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    dependencies = [set(iter_references(call.get("arguments"))) for call in calls]
    order = topological_order(
        [set(map(index_by_id.get, deps)) - {None} for deps in dependencies]
    )
    blocked_by_cycle = sorted(set(range(len(calls))) - set(order))
    errors += [f"cycle:{calls[index]['id'] or ''}" for index in blocked_by_cycle]
    if calls:
        message["tool_calls"] = [calls[index] for index in order + blocked_by_cycle]
    if is_result := turn["role"] == "tool":
        message["tool_call_id"] = turn["id"]
    sorted_calls = [
        {
            "id": calls[index]["id"],
            "needs": sorted(dependencies[index].difference(index_by_id)),
        }
        for index in order + blocked_by_cycle
    ]
    return {
        "is_result": is_result,
        "json": canonical(message),
        "calls": sorted_calls,
        "faults": errors,
    }


def _validate_tool_call(
    call: dict, tools: Mapping[str, Schema], errors: list[str]
) -> dict:
    """Return `call` with parsed arguments, or `raw_arguments` if parsing fails. Append problems to `errors`."""
    call_id = call["id"] or ""
    base_fields = {"id": call["id"], "name": call["name"]}
    if call["name"] not in tools:
        errors.append(f"unknown_tool:{call_id}")
    try:
        arguments = parse(call["arguments"] or "")
    except (ValueError, RecursionError):
        errors.append(f"bad_json:{call_id}")
        return base_fields | {"raw_arguments": call["arguments"]}
    violations = iter_violations(arguments, tools.get(call["name"], True))
    errors.extend(f"bad_argument:{call_id} {violation}" for violation in violations)
    return base_fields | {"arguments": arguments}
