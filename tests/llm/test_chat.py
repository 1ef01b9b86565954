"""Tests for chat formatting. All turns, tool calls and tool results are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flagfall.errors import InputError
from flagfall.llm.chat import format_chats, link_tool_calls
from flagfall.llm.json_rules import (
    canonical,
    compile_schema,
    parse_json,
    iter_violations,
)
from flagfall.llm.tool_messages import parse_turn
from tests.llm.corpus import generate_text, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FARE_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "miles": {"type": "number", "exclusiveMinimum": 0},
        "tariff": {"enum": ["day", "night"]},
        "stops": {"type": "array", "items": {"type": "integer"}, "maxItems": 2},
    },
    "required": ["miles"],
    "additionalProperties": False,
}
TOOLS = {"fare": FARE_TOOL_SCHEMA, "now": {"type": "object"}}
values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


def format_tool_call(call_id, name="now", **fields):
    return (
        f"<tool_call>{json.dumps({'id': call_id, 'name': name, **fields})}</tool_call>"
    )


def result(call_id, content=0):
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def test_canonical_json_of_known_values():
    text = '{"b": [1.0, -0.0, 1e21, 1E-7, 0.00001, 2.50], "\\ufb33": "\\u00e9\\n", "😀": 1, "a": {}}'
    expected = '{"a":{},"b":[1,0,1e+21,1e-7,0.00001,2.5],"😀":1,"דּ":"é\\n"}'
    assert canonical(parse_json(text)) == expected


@given(values)
def test_canonical_json_round_trips(value):
    assert json.loads(canonical(value)) == value


@pytest.mark.parametrize(
    "text", ["NaN", "1e999", '"\\ud800"', "[" * 200 + "]" * 200, "[" * 10**5], ids=len
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


def test_validates_arguments_against_schema():
    assert list(iter_violations({"miles": 2, "stops": [1.0]}, FARE_TOOL_SCHEMA)) == []
    assert list(
        iter_violations(
            {"tariff": "free", "stops": [1, True, 3], "tip": 1}, FARE_TOOL_SCHEMA
        )
    ) == [
        "$.miles: required",
        "$.stops: maxItems",
        "$.stops[1]: type",
        "$.tariff: enum",
        "$.tip: not allowed",
    ]
    with pytest.raises(InputError, match="multipleOf"):
        compile_schema({"properties": {"miles": {"multipleOf": 2}}})


def test_rejects_duplicate_keys_in_nested_json():
    with pytest.raises(ValueError, match="twice"):
        parse_json('[{"miles": -1, "\\u006diles": 2}]')


def test_resolves_local_schema_refs():
    legs = {
        "type": "array",
        "items": {"$ref": "#/$defs/one~1fare", "required": ["tariff"]},
    }
    return_legs = {"anyOf": [{"$ref": "#/properties/legs"}, {"type": "null"}]}
    schema = compile_schema(
        {
            "$defs": {"one/fare": FARE_TOOL_SCHEMA},
            "properties": {"legs": legs, "back": return_legs},
        }
    )
    assert (
        list(
            iter_violations(
                {"legs": [{"miles": 1, "tariff": "day"}], "back": None}, schema
            )
        )
        == []
    )
    assert list(iter_violations({"legs": [{"miles": 0}], "back": [{}]}, schema)) == [
        "$.back: anyOf",
        "$.legs[0].miles: exclusiveMinimum",
        "$.legs[0].tariff: required",
    ]


@pytest.mark.parametrize(
    "reference", ["#", "#/$defs/missing", "#/type", "other.json#/items"]
)
def test_rejects_circular_missing_or_external_refs(reference):
    with pytest.raises(InputError, match="reference"):
        compile_schema({"type": "array", "items": {"$ref": reference}})


def test_ignores_closing_tag_inside_json_string():
    quoted = 'write "</tool_call>" or \\ </tool_result>'
    (message,) = parse_turn(
        "assistant",
        format_tool_call("a", arguments={"note": quoted}) + format_tool_call("b"),
        TOOLS,
    )
    assert (message["calls"], message["problems"]) == (["a", "b"], [])
    (message,) = parse_turn("tool", result("a", quoted), TOOLS)
    assert (json.loads(message["json"])["content"], message["problems"]) == (quoted, [])


def test_parses_valid_call_between_unterminated_strings():
    malformed_call = '<tool_call>{"cut</tool_call>'
    (message,) = parse_turn(
        "assistant", malformed_call + format_tool_call("a") + malformed_call, TOOLS
    )
    assert (message["calls"], message["problems"]) == (["a"], ["malformed_tool_call"])


def test_sorts_calls_topologically_with_cycles_last():
    dependencies = {
        "d": ["b", "c"],
        "x": ["y"],
        "y": ["x"],
        "c": ["a"],
        "b": ["a", "earlier"],
        "a": [],
    }
    text = "".join(
        format_tool_call(call_id, depends_on=upstream_ids)
        for call_id, upstream_ids in dependencies.items()
    )
    (message,) = parse_turn("assistant", text, TOOLS)
    assert (message["calls"], message["needs"]) == (list("acbdxy"), ["earlier"])
    assert message["problems"] == ["dependency_cycle: x", "dependency_cycle: y"]


@pytest.mark.parametrize(
    "block", ["<tool_call>{]</tool_call>", format_tool_call(7), "<tool_call>{}"]
)
def test_preserves_malformed_call_as_content(block):
    (message,) = parse_turn("assistant", block, TOOLS)
    assert json.loads(message["json"])["content"] == block
    assert message["problems"] == ["malformed_tool_call"]


def test_results_follow_calls_in_dependency_order(spark):
    calls = format_tool_call(
        "b", "fare", arguments='{"miles": 2.0}', depends_on=["a"]
    ) + format_tool_call("a")
    rows = [
        (1, 4, "tool", result("a", "noon")),
        (1, 0, "user", "How much?"),
        (1, 1, "assistant", f"Checking. {calls}"),
        (1, 2, "tool", result("b", {"total": 9.5, "currency": "USD"})),
        (1, 3, "user", "Well?"),
    ]
    (chat,) = format_chats(table(spark, rows, TURN_SCHEMA), TOOLS).collect()
    assert chat[:6] == (1, 0, 5, 2, 2, [])
    assert chat.json == (
        '{"messages":[{"content":"How much?","role":"user"},'
        '{"content":"Checking.","role":"assistant","tool_calls":['
        '{"arguments":{},"id":"a","name":"now"},'
        '{"arguments":{"miles":2},"depends_on":["a"],"id":"b","name":"fare"}]},'
        '{"content":"noon","role":"tool","tool_call_id":"a"},'
        '{"content":{"currency":"USD","total":9.5},"role":"tool","tool_call_id":"b"},'
        '{"content":"Well?","role":"user"}]}'
    )


def test_reports_all_problems_without_dropping_messages(spark):
    rows = [
        (
            1,
            0,
            "assistant",
            format_tool_call("a", "fare")
            + format_tool_call("b", "teleport", depends_on=["later"]),
        ),
        (1, 1, "tool", result("a") + result("a", 1) + result("z")),
        (
            1,
            2,
            "assistant",
            format_tool_call("a") + format_tool_call("later", depends_on=["b"]),
        ),
        (2, 0, "tool", result("b")),
        (None, None, "user", generate_text(1, 50_000)),
        (None, 5, "assistant", None),
        (None, 5, "assistant", None),
        (None, 5, "user", ""),
        (None, 6, None, "who"),
    ]
    turns_df = table(spark, rows, TURN_SCHEMA).withColumns(
        {"at": F.lit(1), "messages": F.lit(2)}
    )
    actual = link_tool_calls(turns_df, TOOLS).orderBy("conv_id", "position").collect()
    validation_problems = ["invalid_arguments: a $.miles: required", "unknown_tool: b"]
    assert [(row.conv_id, row.position, row.role, row.problems) for row in actual] == [
        (None, 0, "user", []),
        (None, 1, "assistant", []),
        (None, 2, None, ["unknown_role"]),
        (None, 3, "user", []),
        (
            1,
            0,
            "assistant",
            [*validation_problems, "unanswered_call: b", "unmet_dependency: later"],
        ),
        (1, 1, "tool", []),
        (1, 2, "tool", ["duplicate_result: a"]),
        (1, 3, "tool", ["orphan_result: z"]),
        (1, 4, "assistant", ["duplicate_call_id: a", "unanswered_call: later"]),
        (2, 0, "tool", ["orphan_result: b"]),
    ]


def test_orders_long_conversation_across_tasks_and_parts(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(1, i, "assistant", format_tool_call(str(i))) for i in range(300)]
    rows += [(1, 1000 - i, "tool", result(str(i), i)) for i in range(300)]
    parts = (
        format_chats(table(spark, rows, TURN_SCHEMA), TOOLS, 250)
        .orderBy("part")
        .collect()
    )
    messages = [
        message for part in parts for message in json.loads(part.json)["messages"]
    ]
    assert [part.n_messages for part in parts] == [250, 250, 100]
    assert [message["content"] for message in messages[1::2]] == list(range(300))


def test_handles_empty_input(spark):
    assert format_chats(table(spark, [], TURN_SCHEMA), TOOLS).collect() == []
