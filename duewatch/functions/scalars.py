"""Scalar expression helpers whose null handling differs from the usual Spark equivalents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.expressions import LiteralValue, literal, quoted


def first_match(
    rules: Iterable[tuple[str, LiteralValue]], default: LiteralValue = None
) -> Column:
    """Return the value of the first rule whose condition is true, skipping null conditions."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in rules
    )
    return F.expr(f"CASE {branches} ELSE {literal(default)} END")


def if_else(condition: str, if_true: LiteralValue, if_false: LiteralValue) -> Column:
    """Like SQL ``if``, but return null instead of ``if_false`` when the condition is null."""
    return first_match([(condition, if_true), (f"NOT ({condition})", if_false)])


def fill_null(column: str, value: LiteralValue) -> Column:
    """Replace nulls with ``value``."""
    return F.expr(f"coalesce({column}, {literal(value)})")


def fill_blank(column: str, value: str) -> Column:
    """Replace nulls and empty strings with ``value``."""
    return fill_null(f"nullif({column}, '')", value)


def cap_value(column: str, limit: int) -> Column:
    """Cap values at ``limit``, preserving nulls (``least`` would replace them with the limit)."""
    return F.expr(f"if({column} > {limit}, {limit}, {column})")


def days_since(start_date: str, as_of: str, shift: int = 0) -> Column:
    """Count days from ``start_date`` to ``as_of - shift``; negative if ``start_date`` is later."""
    return F.expr(f"datediff(date_sub({as_of}, {shift}), {start_date})")


def row_digest(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a SHA-256 hash of the full column values, for use as a row key.

    The separator and null sentinel are bytes that never occur in UTF-8, so nulls cannot collide
    with strings and column boundaries are unambiguous. ``-0.0`` is normalised to ``0.0``.
    """

    def serialise(column: str) -> str:
        is_negative_zero = (
            f"typeof({column}) IN ('double', 'float') AND string({column}) = '-0.0'"
        )
        return (
            f"coalesce(if({is_negative_zero}, '0.0', string({column})), string(X'FE'))"
        )

    values = map(serialise, map(quoted, columns))
    concat_args = ", ".join([literal(str(seed)), *values])
    return F.expr(f"unhex(sha2(concat_ws(string(X'FF'), {concat_args}), 256))")
