"""SQL expression builders that find and edit text spans within a row using built-in functions.

A span is a struct of ``start``, ``stop`` and ``kind``. Offsets are zero-based code point indices,
and ``stop`` is exclusive. No step rescans the text per span, so long texts with many spans scale well.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from duewatch.functions.expressions import literal, sql_literals
from duewatch.llm.columns import let_bind, regex_matches

SPANS_TYPE = "ARRAY<STRUCT<start: INT, stop: INT, kind: STRING>>"
EMPTY_SPANS = f"CAST(array() AS {SPANS_TYPE})"


class Pattern(NamedTuple):
    """A span kind, defined by ``regex`` and a SQL condition on the matched text, ``found``.

    A match that fails the condition is dropped, and its text is not searched again.
    """

    kind: str
    regex: str
    condition: str = "true"


def pattern_spans(text: str, patterns: Sequence[Pattern]) -> str:
    """Find the spans of all patterns, sorted by start. Spans from different patterns may overlap."""
    spans_per_pattern = (
        matching_spans(text, regex, f"if({condition}, {literal(kind)}, NULL)")
        for kind, regex, condition in patterns
    )
    return f"sort_array(concat({', '.join([EMPTY_SPANS, *spans_per_pattern])}))"


def matching_spans(text: str, regex: str, kind: str) -> str:
    """Find the spans of regex matches for which ``kind``, an expression over ``found``, is not null.

    Offsets are prefix sums of the lengths of the matches and the gaps between them. They are
    computed only for texts with at least one qualifying match.
    """
    span = _span_struct(
        "passed[i] + length(gaps[i])", "passed[i] + strides[i]", "kinds[i]"
    )
    spans = let_bind(
        f"filter(transform(matches, (found, i) -> {span}), span -> span.kind IS NOT NULL)",
        gaps=f"split({text}, {literal(regex)})",
        strides="transform(matches, (found, i) -> length(gaps[i]) + length(found))",
        passed=_exclusive_prefix_sums("strides"),
    )
    return let_bind(
        f"if(exists(kinds, kind -> kind IS NOT NULL), {spans}, {EMPTY_SPANS})",
        matches=regex_matches(text, regex),
        kinds=f"transform(matches, found -> {kind})",
    )


def merge_spans(spans: str) -> str:
    """Sort spans by start and merge overlapping ones, keeping the kind of the first."""
    first_spans = (
        "filter(ordered, (span, i) -> coalesce(span.start >= get(stops, i - 1), true))"
    )
    last_stops = (
        "filter(stops, (stop, i) -> coalesce(get(ordered, i + 1).start >= stop, true))"
    )
    merged_span = _span_struct("span.start", "stop", "span.kind")
    return let_bind(
        f"zip_with({first_spans}, {last_stops}, (span, stop) -> {merged_span})",
        ordered=f"sort_array({spans})",
        stops="sort_array(ordered.stop)",
    )


def split_at_spans(text: str, disjoint_spans: str) -> str:
    """Split the text at span boundaries into alternating gaps and spans, starting with a gap."""
    # UTF-32 is fixed-width, so a segment can be sliced without scanning the text. Prepending a
    # byte-order mark stops the decoder from stripping one that is part of the text.
    segment = "decode(X'0000FEFF' || substr(fixed, 4 * cut + 1, 4 * (cuts[i + 1] - cut)), 'UTF-32')"
    boundaries = (
        f"flatten(transform({disjoint_spans}, span -> array(span.start, span.stop)))"
    )
    return let_bind(
        f"transform(slice(cuts, 1, size(cuts) - 1), (cut, i) -> {segment})",
        fixed=f"encode({text}, 'UTF-32')",
        cuts=f"array(0) || {boundaries} || array(length({text}))",
    )


def replaced(text: str, spans: str, replacement: str) -> str:
    """Replace each merged span with ``replacement``, an expression over ``kind`` and ``found``."""
    bound_replacement = let_bind(replacement, kind="disjoint[i DIV 2].kind")
    segments = split_at_spans(text, "disjoint")
    edited_text = let_bind(
        f"array_join(transform({segments}, (found, i) -> if(i % 2 = 0, found, {bound_replacement})), '')",
        disjoint=merge_spans(spans),
    )
    return f"if(size({spans}) = 0, {text}, {edited_text})"


def format_spans(spans: str, kinds: Sequence[str]) -> str:
    """Format spans of the given kinds as ``kind:start:stop,...``, sorted by start, then ``kinds`` order."""
    ranked = (
        f"transform({spans}, span -> struct(span.start AS start, "
        f"array_position(array({sql_literals(kinds)}), span.kind) AS rank, "
        "concat_ws(':', span.kind, span.start, span.stop) AS entry))"
    )
    return f"array_join(sort_array(filter({ranked}, span -> span.rank > 0)).entry, ',')"


def _span_struct(start: str, stop: str, kind: str) -> str:
    return f"named_struct('start', {start}, 'stop', {stop}, 'kind', {kind})"


def _exclusive_prefix_sums(numbers: str) -> str:
    """Compute the sum of all preceding elements for each element of an array.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n) elements.
    """

    def build_prefix_sums(values: str) -> str:
        append_sum = "(sums, value) -> sums || array(element_at(sums, -1) + value)"
        return f"aggregate({values}, array(0), {append_sum})"

    block_sums = build_prefix_sums(f"slice({numbers}, head + 1, width)")
    return let_bind(
        f"transform({numbers}, (value, i) -> bases[i DIV width] + blocks[i DIV width][i % width])",
        width=f"int(sqrt(size({numbers}))) + 1",
        blocks=f"transform(sequence(0, size({numbers}), width), head -> {block_sums})",
        bases=build_prefix_sums("transform(blocks, sums -> element_at(sums, -1))"),
    )
