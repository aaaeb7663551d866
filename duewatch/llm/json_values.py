"""Lossless parsing, canonical serialisation and schema validation for the JSON in tool calls.

Numbers keep full precision, and values may be nested to any depth. The standard library handles
everything except the rare value that exceeds its recursion limit or contains a decimal.
"""

from __future__ import annotations

import decimal
import json
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from decimal import Decimal
from functools import partial
from typing import Any

Schema = Mapping[str, Any] | bool

_EXACT_DECIMAL_CONTEXT = decimal.Context(
    decimal.MAX_PREC, Emin=decimal.MIN_EMIN, Emax=decimal.MAX_EMAX
)
# Integers with more trailing zeros than this are serialised in scientific notation.
_MAX_INT_DIGITS = 100
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = re.compile(
    rf'[\[\]{{}}]|(?:{_STRING_PATTERN}|[^\[\]{{}}"]++)++|"', re.DOTALL
)
# Matches text in which ``<`` occurs only inside JSON strings.
TAG_FREE_PATTERN = rf'(?:[^"<]++|{_STRING_PATTERN})*+'

_JSON_TYPES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    Decimal: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}
# Maps each constraint keyword to the JSON type it applies to and a ``(value, limit)`` predicate.
_LIMIT_CHECKS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", lambda text, min_length: len(text) >= min_length),
    "maxLength": ("string", lambda text, max_length: len(text) <= max_length),
    "pattern": ("string", lambda text, regex: re.search(regex, text)),
    "minItems": ("array", lambda items, min_items: len(items) >= min_items),
    "maxItems": ("array", lambda items, max_items: len(items) <= max_items),
}
_SUPPORTED_KEYWORDS = {
    *_LIMIT_CHECKS,
    *("type", "enum", "required", "properties", "additionalProperties", "items"),
    *("title", "description", "default", "examples"),
}


def _parse_number(text: str) -> int | Decimal:
    value = Decimal(text).normalize(_EXACT_DECIMAL_CONTEXT)
    return (
        int(value)
        if _is_integral(value) and value.adjusted() < _MAX_INT_DIGITS
        else value
    )


def _is_integral(number: Decimal) -> bool:
    return number.as_tuple().exponent >= 0


def _build_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(value := dict(pairs)) < len(pairs):
        raise ValueError("a key occurs twice")
    return value


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_read = partial(
    json.loads,
    parse_float=_parse_number,
    parse_int=_parse_number,
    parse_constant=_reject_constant,
    object_pairs_hook=_build_object,
)
_write = partial(
    json.dumps,
    sort_keys=True,
    separators=(",", ":"),
    ensure_ascii=False,
    allow_nan=False,
)


def canonical(value: Any) -> str:
    """Serialise a value as canonical JSON: sorted keys, no whitespace, and no redundant escapes or zeros."""
    try:
        return _write(value)
    except (TypeError, RecursionError):
        return "".join(_pieces(value))


def parse_json_object(text: str) -> dict | None:
    """Parse text as a JSON object. ``2.0`` is parsed as ``2``, and fractional numbers as ``Decimal``.

    Returns None if the text is not a JSON object, or contains NaN, lone surrogates or duplicate keys.
    """
    try:
        try:
            value = _read(text)
        except RecursionError:
            value = _parse_iteratively(text)
        if "\\u" in text:
            canonical(value).encode()
    except (ValueError, ArithmeticError):
        return None
    return value if isinstance(value, dict) else None


def walk_values(value: Any) -> Iterator[Any]:
    """Yield the value and all values nested in it."""
    stack = [value]
    while stack:
        yield (value := stack.pop())
        stack.extend(value[key] for key in _child_keys(value))


def check_schema(schema: Schema) -> Schema:
    """Return the schema with exact numbers, rejecting keywords that ``iter_violations`` does not support."""
    if isinstance(schema, bool):
        return schema
    if unsupported := sorted(set(schema) - _SUPPORTED_KEYWORDS):
        raise ValueError(f"unsupported schema keywords: {', '.join(unsupported)}")
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (*subschemas, *schema.get("properties", {}).values()):
        check_schema(subschema)
    return _read(json.dumps(schema, default=dict))


def iter_violations(
    value: Any,
    schema: Schema,
    path: str,
    is_placeholder: Callable[[Any], bool] = lambda _: False,
) -> Iterator[str]:
    """Yield each JSON Schema violation in the value as ``path:keyword``.

    A placeholder is valid wherever a value is allowed. Validation recurses no deeper than the schema.
    """
    if schema is False:
        yield f"{path}:unexpected"
    if isinstance(schema, bool) or is_placeholder(value):
        return
    actual_types = _JSON_TYPES[
        int if isinstance(value, Decimal) and _is_integral(value) else type(value)
    ]
    expected_type = schema.get("type")
    if expected_type and actual_types.isdisjoint(
        [expected_type] if isinstance(expected_type, str) else expected_type
    ):
        yield f"{path}:type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}:enum"
    for keyword, (json_type, predicate) in _LIMIT_CHECKS.items():
        if (
            keyword in schema
            and json_type in actual_types
            and not predicate(value, schema[keyword])
        ):
            yield f"{path}:{keyword}"
    if "object" in actual_types:
        yield from (
            f"{path}.{key}:required"
            for key in schema.get("required", ())
            if key not in value
        )
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for key, item in value.items():
            yield from iter_violations(
                item,
                properties.get(key, additional_schema),
                f"{path}.{key}",
                is_placeholder,
            )
    if "array" in actual_types:
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]", is_placeholder
            )


def _child_keys(value: Any) -> list[str] | range:
    return (
        list(value)
        if isinstance(value, dict)
        else range(len(value) if isinstance(value, list) else 0)
    )


def _parse_iteratively(text: str) -> Any:
    """Parse each array or object at its closing bracket, using ``[]`` as a placeholder for nested containers."""

    def parse_container(tokens: list[str], children: list) -> Any:
        value = _read("".join(tokens))
        placeholder_keys = [key for key in _child_keys(value) if value[key] == []]
        for key, child in zip(placeholder_keys, children, strict=True):
            value[key] = child
        return value

    stack: list[tuple[list[str], list]] = [(["["], [])]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack[-1][0].append("[]")
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = parse_container(*stack.pop())
            stack[-1][1].append(container)
    [(tokens, children)] = stack
    [value] = parse_container([*tokens, "]"], children)
    return value


def _pieces(value: Any) -> Iterator[str]:
    """Yield canonical JSON in chunks. Punctuation is pushed on the stack as bytes to distinguish it from strings."""
    stack = [value]
    while stack:
        match value := stack.pop():
            case bytes():
                yield value.decode()
            case Decimal():
                yield format(
                    value,
                    "f" if 0 <= value.as_tuple().exponent <= _MAX_INT_DIGITS else "g",
                )
            case dict():
                parts = [
                    part
                    for key in sorted(value)
                    for part in (b",", key, b":", value[key])
                ]
                stack += reversed([b"{", *parts[1:], b"}"])
            case list():
                parts = [part for item in value for part in (b",", item)]
                stack += reversed([b"[", *parts[1:], b"]"])
            case _:
                yield _write(value)
