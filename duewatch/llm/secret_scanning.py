"""Find credentials in texts: by known formats, and by the entropy of anything that could be a key.

Everything happens inside the row, in built-in functions, so a scan needs no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from duewatch.functions.expressions import literal, sql_literals
from duewatch.llm.columns import (
    let_bind,
    regex_matches,
    pack_passthrough_columns,
    unpack_with_results,
)
from duewatch.llm.spans import Pattern, pattern_spans, replaced

HIGH_ENTROPY = "entropy"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_FORMATS = (
    Pattern(
        "assign",
        _ASSIGNMENT,
        f"length(regexp_extract(found, {literal(_ASSIGNMENT)}, 2)) >= 6",
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)


class CharacterClass(NamedTuple):
    """An alphabet of keys, and the bits per character from which a window of it looks random."""

    alphabet: str
    window: int
    min_bits: float


# About 19 of 20 random windows reach these thresholds, and a longer key has several windows.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=16, min_bits=2.8),
    CharacterClass(string.ascii_uppercase + string.digits, window=16, min_bits=3.25),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.75
    ),
)

_SEPARATOR = "[/_+-]"
_PART_ENDS = "(?![A-Za-z0-9])"
_SHORT_NAME = r"(?:(?:[A-Z]?[a-z]++|[A-Z]++)[0-9]*+|[0-9]++[a-z]*+)"
_CAMEL_CASE_WORD = r"(?:[AEIOU]|[A-Z](?=[a-z]{0,2}[aeiouy]))[a-z]{2,}+"
_CAMEL_CASE_INFIX = (
    r"(?:[A-Z]{2,5}(?![a-z]))?[0-9]{0,4}+(?:[AIO][a-z](?![a-z])|[A-Z][eoy](?![a-z]))?"
)

# Varied strings that are no secrets. Each expression must match whole parts of a candidate, which
# lie between slashes, dashes, plus signs and underscores. It clears those parts and no others.
ALLOW_LIST = (
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"sha(?:256|384|512)-[A-Za-z0-9+/]++",  # integrity hashes of public files
    rf"{_SHORT_NAME}(?:{_SEPARATOR}++{_SHORT_NAME}{_PART_ENDS}){{2,}}+",  # paths and slugs
    r"[A-Z]?[a-z]{4,}+[0-9]*+|[A-Z]{6,}+|[0-9]{4,}+",  # words and numbers
    rf"(?:[a-z]{{2,}}+)?(?:{_CAMEL_CASE_INFIX}{_CAMEL_CASE_WORD})++{_CAMEL_CASE_INFIX}",  # names in camel case
    r"(?i)[a-z0-9]*?(?:example|placeholder|xxxxxx|abcdefgh|01234567)[a-z0-9]*+",  # samples in manuals
)


def find_secrets(
    docs: DataFrame,
    formats: Sequence[Pattern] = KNOWN_FORMATS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``spans``, the secrets in each row's ``text``, replacing any column of that name.

    Every match of a known format is a span. So is every candidate, a run of key characters without
    its allowed parts, that has a random-looking window in one of the character classes.
    Null and empty texts have no spans, and repeated rows stay repeated.
    """
    patterns = (
        [*formats, _high_entropy_pattern(classes, allow_list)] if classes else formats
    )
    found = pack_passthrough_columns(docs, "coalesce(text, '') AS text").selectExpr(
        "aside", f"{pattern_spans('text', patterns)} AS spans"
    )
    return unpack_with_results(found, "spans")


def redact_secrets(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Add ``redacted`` to the rows of ``find_secrets``: the text with a mask over each secret."""
    redacted = replaced("text", "spans", literal(mask))
    return unpack_with_results(
        pack_passthrough_columns(scanned, f"{redacted} AS redacted"), "redacted"
    )


def max_window_entropy(run: str, alphabet: str, window: int) -> str:
    """The greatest Shannon entropy, in bits per character, of any window of a run of the alphabet.

    A window's entropy is ``log2(window) - cost / window``, where ``cost`` sums ``c * log2(c)``
    over its character counts. Each slide changes two counts, and the cost by two table entries.
    A run that is shorter than the window gives null.
    """
    costs = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    rises = (
        f"array({sql_literals(after - before for before, after in pairwise(costs))})"
    )
    change = (
        f"if(slide.enters = slide.leaves, 0D, {rises}[state.counts[slide.enters]]"
        f" - if(slide.leaves IS NULL, 0D, {rises}[state.counts[slide.leaves] - 1]))"
    )
    counts = "transform(state.counts, (n, k) -> n + int(k = slide.enters) - int(k <=> slide.leaves))"
    lowest = "if(slide.is_full, least(state.lowest, cost), NULL)"
    step = let_bind(f"struct({counts}, cost, {lowest})", cost=f"state.cost + {change}")
    slides = let_bind(
        "transform(symbols, (symbol, i) -> struct("
        f"symbol AS enters, get(symbols, i - {window}) AS leaves, i >= {window - 1} AS is_full))",
        symbols=f"transform(split({run}, ''), sign -> instr({literal(alphabet)}, sign) - 1)",
    )
    empty = f"struct(array_repeat(0, {len(alphabet)}) AS counts, 0D AS cost, double(NULL) AS lowest)"
    entropy = f"{literal(math.log2(window))} - state.lowest / {window}"
    return f"aggregate({slides}, {empty}, (state, slide) -> {step}, state -> {entropy})"


def _high_entropy_pattern(
    classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Pattern:
    def runs(alphabet: str, length: int) -> str:
        return f"[{_character_ranges(alphabet)}]{{{length},}}"

    looks_random = " OR ".join(
        f"exists({regex_matches('found', runs(alphabet, window))}, "
        f"run -> {max_window_entropy('run', alphabet, window)} >= {min_bits})"
        for alphabet, window, min_bits in classes
    )
    characters = "".join(c.alphabet for c in classes)
    key_character = f"[{_character_ranges(characters)}]"
    choices = "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"
    allowed = f"(?:{choices}){_PART_ENDS}{_SEPARATOR}?"
    # Allowed parts are matched too, only to be dropped, so that the scan goes on behind them.
    up_to_allowed = f"(?:(?!{_SEPARATOR}{allowed}){key_character})++={{0,2}}"
    candidates = f"(?={key_character}{{{min(c.window for c in classes)}}})(?:{allowed}|{up_to_allowed})"
    is_allowed = f"found RLIKE {literal(f'^{allowed}$')}"
    return Pattern(HIGH_ENTROPY, candidates, f"NOT {is_allowed} AND ({looks_random})")


def _character_ranges(alphabet: str) -> str:
    codes = set(map(ord, alphabet))
    firsts = sorted(code for code in codes if code - 1 not in codes)
    lasts = sorted(code for code in codes if code + 1 not in codes)
    ranges = zip(map(chr, firsts), map(chr, lasts), strict=True)
    return "".join(f"{re.escape(first)}-{re.escape(last)}" for first, last in ranges)
