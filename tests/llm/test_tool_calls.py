"""Tests for linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, sort_array

from playrank.llm.json_schema import parse_json, find_violations
from playrank.llm.tool_calls import CALLS_TYPE, link_tool_calls
from playrank.sources.tables import create_literal_df
from tests.llm.samples import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "any": {},
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    },
}
SCHEMA = {
    "type": "object",
    "required": ["name"],
    "additionalProperties": False,
    "properties": {
        "name": {"type": ["string", "null"], "minLength": 2, "pattern": "^[a-z]+$"},
        "size": {"type": "integer", "minimum": 1, "exclusiveMaximum": 10},
        "mode": {"enum": ["on", 1, True]},
        "points": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["x"]},
        },
        "tags": {"additionalProperties": {"type": "boolean"}},
    },
}


def make_tool_call(call_id, name="any", arguments="{}", depends_on=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def make_assistant_message(turn, *calls, conv=1):
    return conv, turn, "assistant", None, list(calls), None


def make_tool_response(turn, call_id, text="done", conv=1):
    return conv, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, rows):
    messages_df = add_conflicting_columns(
        create_literal_df(spark, rows, MESSAGE_SCHEMA)
    )
    return (
        link_tool_calls(messages_df, TOOLS)
        .orderBy("conv_id", "turn", "tie", "step")
        .collect()
    )


def test_validates_arguments_against_nested_schemas(spark):
    cases = {
        '{"name": "ok", "size": 2.0, "mode": true, "points": [{"x": null}], "tags": {"a": false}}': [],
        '{"name": null, "mode": 1}': [],
        "[]": ["$: type"],
        '{"other": 1}': ["$.name: required", "$: additionalProperties"],
        '{"name": "A", "size": 10}': [
            "$.name: minLength",
            "$.name: pattern",
            "$.size: exclusiveMaximum",
        ],
        '{"name": 7, "size": "3", "mode": "1"}': [
            "$.mode: enum",
            "$.name: type",
            "$.size: type",
        ],
        '{"name": "ok", "size": 0.5, "tags": {"a": 1}}': [
            "$.size: minimum",
            "$.size: type",
            "$.tags.*: type",
        ],
        '{"name": "ok", "points": [{}, 1, {}]}': [
            "$.points: maxItems",
            "$.points[].x: required",
            "$.points[]: type",
        ],
    }
    texts_df = create_literal_df(spark, zip(cases), "text string")
    violations = sort_array(find_violations(parse_json(col("text")), SCHEMA))
    assert_same_rows(texts_df.select("text", violations), [*cases.items()])
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("text"), {"items": {"oneOf": []}})


def test_parse_json_accepts_only_a_single_complete_value(spark):
    invalid_texts = [
        None,
        "",
        "{",
        '{"a": 1} x',
        "{}{}",
        "1, 2",
        "1, 2]",
        '{"a": 1, "a": 2}',
    ]
    parsed_df = create_literal_df(
        spark, zip([*invalid_texts, " null "]), "text string"
    ).where(parse_json(col("text")).isNotNull())
    assert_same_rows(parsed_df, [(" null ",)])


def test_results_follow_calls_in_dependency_order_as_canonical_json(spark):
    non_canonical_json = '{ "z": [1.50, {"b": null, "a": "\\u00e9\\n"}],\n "n": 2.0 }'
    rows = [
        make_tool_response(9, "a", "first"),
        make_tool_response(2, "b", "second"),
        (1, 0, "user", 'say "hi"', None, None),
    ]
    rows += [
        make_assistant_message(
            1,
            make_tool_call("b", "add", non_canonical_json, ["a", "a"]),
            make_tool_call("a"),
        ),
        (1, 5, "assistant", "ok", [], None),
    ]
    arguments = {"n": 2, "z": [1.5, {"a": "é\n", "b": None}]}
    calls = [
        {"id": "a", "name": "any", "arguments": {}},
        make_tool_call("b", "add", arguments, ["a"]),
    ]
    expected = [
        {"role": "user", "content": 'say "hi"'},
        {"role": "assistant", "tool_calls": calls},
        {"role": "tool", "content": "first", "name": "any", "tool_call_id": "a"},
        {"role": "tool", "content": "second", "name": "add", "tool_call_id": "b"},
        {"role": "assistant", "content": "ok"},
    ]
    expected_json = [
        json.dumps(message, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        for message in expected
    ]
    assert [(row.json, row.faults) for row in run_link_tool_calls(spark, rows)] == [
        (text, []) for text in expected_json
    ]


def test_calls_are_topologically_sorted(cramped):
    rng, rows, dependencies = random.Random(1), [], {}
    for turn in range(40):
        ids = [f"{turn}/{i}" for i in range(12)]
        dependencies |= {
            call_id: rng.sample(ids[:i], min(i, rng.randrange(3)))
            for i, call_id in enumerate(ids)
        }
        rng.shuffle(ids)
        rows += [
            make_assistant_message(
                turn,
                *(
                    make_tool_call(call_id, depends_on=dependencies[call_id])
                    for call_id in ids
                ),
            ),
            *(make_tool_response(99, call_id) for call_id in ids),
        ]
    messages = [
        json.loads(row.json)
        for row in run_link_tool_calls(cramped, rows)
        if not row.faults
    ]
    call_order = [
        call["id"] for message in messages for call in message.get("tool_calls", [])
    ]
    assert call_order == [
        message["tool_call_id"] for message in messages if message["role"] == "tool"
    ]
    assert all(
        call_order.index(dependency) < call_order.index(call_id)
        for call_id in dependencies
        for dependency in dependencies[call_id]
    )


def test_flags_validation_errors_without_dropping_messages(spark):
    cases = [
        (
            make_assistant_message(
                0,
                make_tool_call("a", depends_on=["b"]),
                make_tool_call("b", depends_on=["a"]),
            ),
            ["a: dependency cycle", "b: dependency cycle"],
        ),
        (make_tool_response(1, "a"), []),
        (make_tool_response(1, "b"), []),
        (make_tool_response(2, "a", "again"), ["a: answered before"]),
        (make_tool_response(3, "nobody"), ["nobody: no call"]),
        (make_assistant_message(4, make_tool_call("a")), ["a: id used before"]),
        (
            make_assistant_message(
                5, make_tool_call("c", "add", depends_on=["a", "d"])
            ),
            ["c: $.n: required", "c: dependency is called later"],
        ),
        (make_tool_response(4, "c"), ["c: earlier than its call"]),
        (
            make_assistant_message(6, make_tool_call("d", "gone", depends_on=["?"])),
            ["d: no result", "d: unknown dependency", "d: unknown tool"],
        ),
        (
            make_assistant_message(7, None),
            ["malformed arguments", "no id", "no result", "unknown tool"],
        ),
        (make_tool_response(8, None), ["no call"]),
        (make_tool_response(0, "a", conv=2), ["a: no call"]),
    ]
    assert [
        row.faults for row in run_link_tool_calls(spark, [row for row, _ in cases])
    ] == [errors for _, errors in cases]


def test_edge_case_messages_without_tool_calls_pass_through_without_udfs(spark):
    rows = [(None, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(1, None, None, None), (1, 0, "user", "tie"), (1, 0, "user", "other tie")]
    messages_df = create_literal_df(
        spark, rows * 2, "conv_id long, turn long, role string, text string"
    )
    result_df = link_tool_calls(messages_df, {})
    decoded = [
        (row.conv_id, row.turn, row.role, json.loads(row.json).get("content"))
        for row in result_df.collect()
    ]
    assert_same_rows(decoded, rows)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
    assert run_link_tool_calls(spark, []) == []
