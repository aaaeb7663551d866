"""Strict projections and unions that raise an error where Spark would silently coerce types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NullType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from duewatch.functions.expressions import quoted

_TYPE_FAMILIES = (NumericType, (DateType, TimestampType, TimestampNTZType))


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


def is_same_type_family(left: DataType, right: DataType) -> bool:
    """Return whether two types are compatible, such as numeric types of different widths."""
    if left == right or NullType() in (left, right):
        return True
    return any(
        isinstance(left, family) and isinstance(right, family)
        for family in _TYPE_FAMILIES
    )


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, or raise a ``SchemaError`` listing all missing ones."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    return df.selectExpr(*map(quoted, columns))


def move_columns_to_end(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move the given columns to the end, in the order listed."""
    return project(
        df, [*(name for name in df.columns if name not in columns), *columns]
    )


def append_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two DataFrames by column name, filling missing columns with null.

    Raises ``SchemaError`` if a shared column has incompatible types, such as string and numeric.
    """
    first_types = {field.name: field.dataType for field in first.schema}
    incompatible_columns = [
        f.name
        for f in second.schema
        if not is_same_type_family(first_types.get(f.name, f.dataType), f.dataType)
    ]
    if incompatible_columns:
        raise SchemaError(
            f"columns of different kinds: {', '.join(incompatible_columns)}"
        )
    return first.unionByName(second, allowMissingColumns=True)
