"""Tests for tool call linking and JSON validation. All chat turns are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from duewatch.llm.json_values import (
    canonical,
    check_schema,
    parse_json_object,
    iter_violations,
)
from duewatch.llm.tool_calls import link_tool_calls
from tests.building import make_df

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"terms": {"type": "array", "items": {"type": "integer"}}},
        "required": ["terms"],
        "additionalProperties": False,
    }
}


def call(name: str, *terms: object, tool: str = "add") -> str:
    terms = [{"$ref": term} if isinstance(term, str) else term for term in terms]
    payload = {"name": tool, "id": name, "arguments": {"terms": terms}}
    return f"<tool_call>{json.dumps(payload)}</tool_call>"


def result(name: str, content: object = 0) -> str:
    return f"<tool_result>{json.dumps({'id': name, 'content': content})}</tool_result>"


def run_call_linking(spark, turns: list[tuple]) -> list:
    turns_df = make_df(spark, TURNS_SCHEMA, turns).selectExpr(
        "*", "0 AS kind", "0 AS place"
    )
    messages = sorted(
        link_tool_calls(turns_df, TOOLS).collect(), key=lambda row: row.position
    )
    assert [row.position for row in messages] == list(range(1, len(messages) + 1))
    return messages


def test_orders_and_serialises_conversation(spark):
    turns = [
        (1, 2, "tool", result("b", {"z": 6.0, "é": 0.5}) + result("a", 3)),
        (1, 1, "assistant", f"Adding. {call('b', 'a', 3)} {call('a', 1, 2.0)}"),
        (1, 0, "user", "Sum\nup"),
        (1, 0, "user", "Sum\nup"),
        (1, None, None, None),
    ]
    rows = run_call_linking(spark, turns)
    assert [row.message for row in rows] == [
        r'{"content":"Sum\nup","role":"user"}',
        '{"content":"Adding.","role":"assistant"}',
        '{"role":"assistant","tool_call":{"arguments":{"terms":[1,2]},"id":"a","name":"add"}}',
        '{"content":3,"role":"tool","tool_call_id":"a"}',
        '{"role":"assistant","tool_call":{"arguments":{"terms":[{"$ref":"a"},3]},"id":"b","name":"add"}}',
        '{"content":{"z":6,"é":0.5},"role":"tool","tool_call_id":"b"}',
        '{"content":null,"role":null}',
    ]
    assert [row.turn for row in rows] == [0, 1, 1, 2, 1, 2, None]
    assert not any(row.problems for row in rows)


def test_reports_problems_without_dropping_messages(spark):
    turns = [
        (1, 0, "tool", result("early")),
        (1, 1, "user", call("forged")),
        (
            1,
            2,
            "assistant",
            call("x", "y") + call("y", "x") + call("early", 1.5, "later"),
        ),
        (1, 3, "assistant", call("later", "early", tool="divide") + "<tool_call>{oops"),
        (1, 4, "tool", result("later") + result("later") + result("x") + result("y")),
        (1, 5, "assistant", call("later")),
        (2, 0, "tool", result("later")),
        (None, 0, "assistant", call("alone")),
    ]
    assert [
        (row.kind, row.call_id, *row.problems) for row in run_call_linking(spark, turns)
    ] == [
        ("text", None),
        ("call", "early", "arguments.terms[0]:type", "unresolved_reference"),
        ("result", "early", "early_result"),
        ("call", "x", "cycle"),
        ("result", "x"),
        ("call", "y", "cycle"),
        ("result", "y"),
        ("text", None, "malformed"),
        ("call", "later", "unknown_tool"),
        ("result", "later"),
        ("result", "later", "repeated_id"),
        ("call", "later", "repeated_id"),
        ("result", "later", "no_call"),
        ("call", "alone", "no_result"),
    ]


def test_orders_calls_after_dependencies_in_large_conversation(spark):
    rng = random.Random(1)
    deps = {
        f"c{n}": [f"c{rng.randrange(n)}" for _ in range(min(n, 2))] for n in range(6000)
    }
    turns = []
    for turn in range(3):
        call_ids = rng.sample(list(deps)[2000 * turn : 2000 * (turn + 1)], 2000)
        turns.append(
            (
                1,
                turn,
                "assistant",
                "".join(call(call_id, *deps[call_id]) for call_id in call_ids),
            )
        )
        turns += [
            (1, 3 + rng.randrange(9), "tool", result(call_id)) for call_id in call_ids
        ]
    rows = run_call_linking(spark, turns)
    positions = {(row.kind, row.call_id): row.position for row in rows}
    assert len(rows) == 12_000 and not any(row.problems for row in rows)
    assert all(
        positions["result", call_id] == positions["call", call_id] + 1
        for call_id in deps
    )
    assert all(
        positions["result", dep] < positions["call", call_id]
        for call_id in deps
        for dep in deps[call_id]
    )


def test_preserves_all_fields_at_any_nesting_depth(spark):
    nested_json = '[{"a":' * 50_000 + '[[],0.5,"]"]' + "}]" * 50_000
    call_payload = {
        "id": 7,
        "name": "add",
        "arguments": {"terms": [1]},
        "note": "</tool_call> <tool_call>{}",
    }
    error_payload = {
        "id": "7",
        "is_error": True,
        "error": "disk full",
        "role": "system",
    }
    turns = [
        (
            1,
            0,
            "assistant",
            call("b", {"$ref": 7})
            + f"<tool_call>{json.dumps(call_payload)}</tool_call>",
        ),
        (1, 1, "tool", f"<tool_result>{json.dumps(error_payload)}</tool_result>"),
        (
            1,
            2,
            "tool",
            f'<tool_result>{{"id": "b", "content": {nested_json}}}</tool_result>',
        ),
    ]
    rows = run_call_linking(spark, turns)
    assert [(row.call_id, *row.problems) for row in rows] == [
        ("7",),
        ("7",),
        ("b",),
        ("b",),
    ]
    assert json.loads(rows[0].message)["tool_call"] == call_payload
    response = json.loads(rows[1].message)
    assert {
        "id": response["tool_call_id"],
        **response["details"],
    } == error_payload and response["role"] == "tool"
    assert (
        rows[3].message
        == f'{{"content":{nested_json},"role":"tool","tool_call_id":"b"}}'
    )


def compute_expected_links(turns: list[tuple[str, list]]) -> list[tuple]:
    """Return (kind, id, *problems) for each message in a conversation. Input calls are [id, *dependency_ids]."""
    events = []
    for role, blocks in turns:
        if role == "tool":
            events += [("result", call_id, [], []) for call_id in blocks]
            continue
        call_ids, pending = [block[0] for block in blocks], list(range(len(blocks)))
        while pending:
            ready = [
                i
                for i in pending
                if not any(
                    call_ids.index(dep) in pending
                    for dep in blocks[i][1:]
                    if dep in call_ids
                )
            ]
            for index in ready[:1] or list(pending):
                external_deps = [
                    dep for dep in blocks[index][1:] if dep not in call_ids
                ]
                events.append(
                    ("call", call_ids[index], external_deps, [] if ready else ["cycle"])
                )
                pending.remove(index)
    first_positions = {
        event[:2]: position for position, event in reversed(list(enumerate(events)))
    }
    keyed_messages = []
    for position, (kind, call_id, deps, problems) in enumerate(events):
        call_position = first_positions.get(("call", call_id))
        problem_flags = {
            "repeated_id": first_positions[kind, call_id] != position,
            "no_result": ("result", call_id) not in first_positions,
            "no_call": call_position is None,
            "early_result": position < (call_position or 0),
        }
        problems += [
            problem for problem, detected in problem_flags.items() if detected
        ][:1]
        if any(
            first_positions.get(("call", dep), len(events)) > position for dep in deps
        ):
            problems.append("unresolved_reference")
        sort_position = (
            call_position
            if kind == "result" and call_position is not None
            else position
        )
        keyed_messages.append(
            ((sort_position, kind, position), (kind, call_id, *sorted(problems)))
        )
    return [message for _, message in sorted(keyed_messages)]


def test_random_conversations_match_reference_implementation(spark):
    rng = random.Random(2)
    rows, expected = [], []
    for conv_id in range(150):
        turns = []
        for turn in range(rng.randint(1, 6)):
            if rng.random() < 0.5:
                blocks = [
                    rng.choices("abcdefg", k=rng.randint(1, 3))
                    for _ in range(rng.randint(1, 4))
                ]
                role = "assistant"
                text = "".join(call(*block) for block in blocks)
            else:
                blocks = rng.choices("abcdefg", k=rng.randint(1, 4))
                role, text = "tool", "".join(map(result, blocks))
            turns.append((role, blocks))
            rows.append((conv_id, turn, role, text))
        expected += compute_expected_links(turns)
    assert [
        (row.kind, row.call_id, *row.problems) for row in run_call_linking(spark, rows)
    ] == expected


def test_empty_input_returns_no_messages(spark):
    assert run_call_linking(spark, []) == []


@pytest.mark.parametrize(
    ("value", "schema", "broken"),
    [
        (True, {"type": "integer"}, ["x:type"]),
        (None, {"type": ["string", "null"]}, []),
        (True, {"enum": [1]}, ["x:enum"]),
        (3, {"type": "number", "minimum": 3, "maximum": 2}, ["x:maximum"]),
        (
            "ab",
            {"minLength": 3, "maxLength": 2, "pattern": "^b"},
            ["x:minLength", "x:pattern"],
        ),
        (
            [1, "a"],
            {"maxItems": 1, "items": {"type": "string"}},
            ["x:maxItems", "x[0]:type"],
        ),
        ({"b": 1}, TOOLS["add"], ["x.terms:required", "x.b:unexpected"]),
    ],
)
def test_schema_violations(value, schema, broken):
    assert list(iter_violations(value, schema, "x")) == broken


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})


@pytest.mark.parametrize(
    "text", ["[]", '{"a":NaN}', r'{"a":"\ud800"}', '{"a":1,"a":2}', "{} {}", '{"a":"}']
)
def test_invalid_json_object_parses_to_none(text):
    assert parse_json_object(text) is None


@pytest.mark.parametrize(
    "inner", ["1,]", "]]", "[", '"', "1 2", "{]", '{"a":NaN}', "{[]:1}"]
)
def test_detects_deeply_nested_syntax_errors(inner):
    assert (
        parse_json_object('{"a":' + "[" * 50_000 + inner + "]" * 50_000 + "}") is None
    )


@pytest.mark.parametrize(
    ("written", "exact"),
    [
        ("9007199254740993.0", "9007199254740993"),
        (
            "0.10000000000000000000000000000000000010",
            "0.1000000000000000000000000000000000001",
        ),
        ("-0.0", "0"),
        ("15E-9", "1.5e-8"),
        ("10e998", "1e+999"),
        ("7" * 5000 + "00", "7" * 5000 + "00"),
    ],
    ids=range(6),
)
def test_preserves_numeric_precision(written, exact):
    assert canonical(parse_json_object(f'{{"n": {written}}}')) == f'{{"n":{exact}}}'


def test_numeric_constraints_use_exact_comparison():
    schema = check_schema({"items": {"minimum": 0.1, "enum": [0.1, 2.0]}})
    values = parse_json_object('{"v": [0.1, 2, 0.09999999999999999999999]}')["v"]
    assert list(iter_violations(values, schema, "v")) == ["v[2]:enum", "v[2]:minimum"]


def test_serialises_json_to_canonical_form():
    assert (
        canonical(parse_json_object(r'{ "b": 1e2, "a": "\u00e9" }'))
        == '{"a":"é","b":100}'
    )
