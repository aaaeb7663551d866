"""Convert logged conversations with tool use into ordered, validated, canonical JSON messages.

An ``assistant`` turn may contain tool calls, and a ``tool`` turn may contain results::

    <tool_call>{"id": "b", "name": "summarise", "arguments": {"text": {"$ref": "a"}}}</tool_call>
    <tool_result>{"id": "b", "content": "..."}</tool_result>

``{"$ref": id}`` references the result of another call. An id is a string or a number, and 7 is
equivalent to "7". Tags in other turns or inside JSON strings are plain text, so a user cannot forge
a call. Conversations are never collected into a single task: turns are parsed independently, calls
are joined to their results, and messages are ordered with a range-partitioned sort.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from duewatch.functions.expressions import aliased_columns
from duewatch.llm.json_values import (
    TAG_FREE_PATTERN,
    Schema,
    canonical,
    check_schema,
    walk_values,
    parse_json_object,
    iter_violations,
)
from duewatch.operators.joins import lookup_join
from duewatch.operators.ordering import ascending, add_global_row_number
from duewatch.sources.files import materialize, materialize_narrow

TEXT, CALL, RESULT = "text", "call", "result"

_TAGS = {"assistant": "tool_call", "tool": "tool_result"}
_BLOCK_PATTERNS = {
    role: re.compile(f"<{tag}>({TAG_FREE_PATTERN})</{tag}>", re.DOTALL)
    for role, tag in _TAGS.items()
}
_CALL_KEY = ["conv_id", "call_id"]
_EVENT_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "message": pa.string(),
        "problems": pa.list_(pa.string()),
        "call_id": pa.string(),
        "needs": pa.list_(pa.string()),
    }
)


class _Event(NamedTuple):
    """A message parsed from a turn. ``needs`` lists the call ids from other turns that it depends on."""

    kind: str
    message: str
    problems: Sequence[str] = ()
    call_id: str | None = None
    needs: Sequence[str] = ()


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Split ``(conv_id, turn, role, text)`` into messages; ``tools`` maps names to JSON Schemas.

    Returns ``conv_id``, ``position``, ``turn``, ``kind``, ``call_id``, the JSON ``message`` and its
    sorted ``problems``. ``position`` is a global row number, ordered by conversation. A turn's text
    comes first, each call follows the calls it references, and each result directly follows its call.

    No data is dropped: calls keep all their fields, extra result fields go under ``details``, and
    unparseable blocks stay in the text. Problems are reported as ``malformed``, ``unknown_tool``, ``cycle``,
    ``unresolved_reference``, ``repeated_id``, ``no_result``, ``no_call``, ``early_result``, or the
    path and keyword of a schema violation. Rows are deduplicated, and other columns are ignored.
    Null texts and roles stay null, null turns sort last, and rows without a ``conv_id`` form one
    conversation. Distinct rows with the same turn are ordered by a hash of their content.
    """
    tools = {name: check_schema(schema) for name, schema in tools.items()}
    events = materialize(_parse_turns(turns, tools))
    tool_events = events.where("call_id IS NOT NULL")
    first_occurrences = materialize_narrow(
        tool_events.groupBy(*_CALL_KEY).agg(
            *aliased_columns(
                call_place=f"min(if(kind = '{CALL}', place, NULL))",
                result_place=f"min(if(kind = '{RESULT}', place, NULL))",
            )
        )
    ).hint("shuffle_hash")

    link_problem = (
        f"CASE WHEN place <> if(kind = '{CALL}', call_place, result_place) THEN 'repeated_id'"
        " WHEN result_place IS NULL THEN 'no_result' WHEN call_place IS NULL THEN 'no_call'"
        " WHEN place < call_place THEN 'early_result' END"
    )
    linked = lookup_join(tool_events, first_occurrences, _CALL_KEY)
    linked = lookup_join(
        linked,
        _find_unresolved_calls(tool_events, first_occurrences),
        ["conv_id", "place"],
    )
    common_columns = ("conv_id", "kind", "call_id", "message", "place")
    messages = linked.selectExpr(
        *common_columns,
        f"array_compact(problems || array({link_problem}, unresolved)) AS problems",
        f"if(kind = '{RESULT}', coalesce(call_place, place), place) AS slot",
    ).union(
        events.where("call_id IS NULL").select(*common_columns, "problems", "place")
    )

    sort_order = ascending("conv_id", "slot", "kind", "place")
    return add_global_row_number(messages, sort_order, "position").selectExpr(
        "conv_id",
        "position",
        "if(place.is_last, NULL, place.turn) AS turn",
        "kind",
        "call_id",
        "message",
        "sort_array(problems) AS problems",
    )


def _parse_turns(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Parse turns into one row per event, with ``place`` as its sort key within the conversation."""

    @F.arrow_udf(from_arrow_type(pa.list_(_EVENT_TYPE)))
    def parse_batch(roles: pa.Array, texts: pa.Array) -> pa.Array:
        rows = zip(roles.to_pylist(), texts.to_pylist(), strict=True)
        return pa.array(
            [list(_parse_events(role, text, tools)) for role, text in rows],
            pa.list_(_EVENT_TYPE),
        )

    sort_key = (
        "struct(turn IS NULL AS is_last, coalesce(turn, 0) AS turn, origin, step)"
    )
    return (
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .select(
            "conv_id",
            "turn",
            F.xxhash64("role", "text", F.isnull("text")).alias("origin"),
            F.posexplode(parse_batch("role", "text")).alias("step", "event"),
        )
        .selectExpr("conv_id", f"{sort_key} AS place", "event.*")
    )


def _find_unresolved_calls(
    tool_events: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the calls that reference an id not defined by any earlier call."""
    dependencies = tool_events.selectExpr(
        "conv_id", "place", "explode(needs) AS call_id"
    )
    return (
        lookup_join(dependencies, first_occurrences, _CALL_KEY)
        .where("call_place IS NULL OR call_place > place")
        .selectExpr("conv_id", "place", "'unresolved_reference' AS unresolved")
        .distinct()
    )


def _parse_events(
    role: str | None, text: str | None, tools: Mapping[str, Schema]
) -> Iterator[_Event]:
    """Yield a turn's remaining text, if any, then its calls in dependency order or its results."""
    blocks, problems = [], []
    if role in _TAGS and text:
        text_parts, last_end = [], 0
        for match in _BLOCK_PATTERNS[role].finditer(text):
            block = parse_json_object(match[1])
            if block and _normalize_id(block.get("id")) is not None:
                blocks.append(block)
                text_parts.append(text[last_end : match.start()])
                last_end = match.end()
        text = ("".join(text_parts) + text[last_end:]).strip() if blocks else text
        problems = ["malformed"] if f"<{_TAGS[role]}>" in text else []
    if text or not blocks:
        yield _Event(TEXT, canonical({"role": role, "content": text}), problems)
    if role == "assistant":
        yield from _toposort_calls(blocks, tools)
    else:
        yield from map(_parse_result, blocks)


def _parse_result(block: dict) -> _Event:
    message = {
        "role": "tool",
        "tool_call_id": block["id"],
        "content": block.get("content"),
    }
    if details := {
        key: value for key, value in block.items() if key not in ("id", "content")
    }:
        message["details"] = details
    return _Event(RESULT, canonical(message), call_id=_normalize_id(block["id"]))


def _toposort_calls(
    blocks: list[dict], tools: Mapping[str, Schema]
) -> Iterator[_Event]:
    """Yield a turn's calls in topological order (Kahn's algorithm), breaking ties by input order.

    Calls that are part of a cycle or depend on one come last.
    """
    calls = [_validate_call(block, tools) for block in blocks]
    first_index_by_id = {
        call.call_id: index for index, call in reversed(list(enumerate(calls)))
    }
    in_degrees = [0] * len(calls)
    dependants = defaultdict(list)
    for index, call in enumerate(calls):
        for dependency_id in first_index_by_id.keys() & call.needs:
            in_degrees[index] += 1
            dependants[first_index_by_id[dependency_id]].append(index)
        calls[index] = call._replace(
            needs=[
                call_id for call_id in call.needs if call_id not in first_index_by_id
            ]
        )

    ready = [index for index, in_degree in enumerate(in_degrees) if not in_degree]
    while ready:
        index = heapq.heappop(ready)
        yield calls[index]
        for dependant in dependants[index]:
            in_degrees[dependant] -= 1
            if not in_degrees[dependant]:
                heapq.heappush(ready, dependant)
    for call, in_degree in zip(calls, in_degrees, strict=True):
        if in_degree:
            yield call._replace(problems=[*call.problems, "cycle"])


def _validate_call(block: dict, tools: Mapping[str, Schema]) -> _Event:
    name, arguments = block.get("name"), block.get("arguments", {})
    if (
        isinstance(arguments, str)
        and (decoded := parse_json_object(arguments)) is not None
    ):
        arguments = decoded
    if isinstance(name, str) and name in tools:
        problems = list(
            iter_violations(arguments, tools[name], "arguments", _is_reference)
        )
    else:
        problems = ["unknown_tool"]
    message = canonical(
        {
            "role": "assistant",
            "tool_call": {**block, "name": name, "arguments": arguments},
        }
    )
    dependency_ids = {
        _normalize_id(value["$ref"])
        for value in walk_values(arguments)
        if _is_reference(value)
    }
    return _Event(
        CALL, message, problems, _normalize_id(block["id"]), sorted(dependency_ids)
    )


def _normalize_id(value: Any) -> str | None:
    """Return the id as a string join key, or None if the value is not a valid id."""
    if type(value) in (int, Decimal):
        return canonical(value)
    return value if isinstance(value, str) else None


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and _normalize_id(value.get("$ref")) is not None
    )
