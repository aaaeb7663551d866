"""SQL expression builders and column helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from duewatch.functions.expressions import literal, quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let_bind(body: str, **bindings: str) -> str:
    """Wrap ``body`` so that each binding is evaluated once, in order, and available by name.

    A plain sub-expression inside a lambda would be re-evaluated for every array element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def regex_matches(text: str, regex: str) -> str:
    """Return SQL for the array of leftmost, non-overlapping matches of ``regex``."""
    return f"regexp_extract_all({text}, {literal(regex)}, 0)"


def lower_ascii(text: str) -> str:
    """Return SQL that lowercases ASCII letters and leaves all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def array_sum(array_expr: str) -> str:
    """Return SQL that sums an integer array, giving 0 for an empty array."""
    return f"aggregate({array_expr}, 0L, (subtotal, addend) -> subtotal + addend)"


def pack_passthrough_columns(df: DataFrame, *exprs: str) -> DataFrame:
    """Select ``exprs`` and pack all input columns into an ``aside`` struct to avoid name collisions."""
    return df.selectExpr(*exprs, "struct(*) AS aside")


def unpack_with_results(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the ``aside`` struct and append ``result_cols``, replacing columns of the same name."""
    passthrough_cols = (
        name
        for name in df.schema["aside"].dataType.names
        if name.lower() not in result_cols
    )
    return df.selectExpr(
        *(f"aside.{quoted(name)}" for name in passthrough_cols), *result_cols
    )
