"""Small helpers for writing column expressions in Spark SQL.

Parsing a SQL expression takes a single JVM call, whereas building the same tree from
``Column`` operators takes about a dozen per node. This saves seconds on the 54-column report.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

LiteralValue = str | int | float | bool | date | None


def literal(value: LiteralValue) -> str:
    """Format a Python value as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def sql_literals(values: Iterable[LiteralValue]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_in(column: str, values: Iterable[LiteralValue]) -> str:
    """Build an ``IN`` predicate (null for null input), or ``false`` if ``values`` is empty."""
    literals = sql_literals(values)
    return f"{column} IN ({literals})" if literals else "false"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from ``name="expression"`` pairs for ``agg`` and ``select``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
