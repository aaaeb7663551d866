"""Order-dependent operators that never sort a whole table or a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from duewatch.functions.expressions import sql_literals
from duewatch.sources.files import materialize


class SortKey(NamedTuple):
    """A column to order by. Nulls come last in both directions."""

    column: str
    descending: bool = False


Order = Sequence[SortKey]


def ascending(*columns: str) -> list[SortKey]:
    """Return ascending sort keys for the given columns."""
    return [SortKey(column) for column in columns]


def descending(*columns: str) -> list[SortKey]:
    """Return descending sort keys for the given columns."""
    return [SortKey(column, descending=True) for column in columns]


def sort_key_struct(df: DataFrame, order: Order) -> str:
    """Build a struct expression whose ``min`` selects the first row in the given order.

    Unlike a window function, this aggregate supports map-side partial aggregation, can be
    merged across days and works on streams.
    """
    fields = []
    for column, is_descending in order:
        fields.append(f"{column} IS NULL AS {column}_missing")
        if is_descending:
            data_type = df.schema[column].dataType
            fields.append(f"{_reversed(column, data_type)} AS {column}_reversed")
        fields.append(column)
    return f"struct({', '.join(fields)})"


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to 1,000 Spark prunes every group before the shuffle, so a hot key
    shuffles at most ``limit`` rows per input task.
    """
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {_order_clause(order)}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked_df.filter(f"{rank_col} <= {limit}")


def add_global_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a consecutive global row number, starting at 1.

    Rows that tie on all sort keys share a partition, so end ``order`` with a tiebreaker to avoid skew.
    """
    partitioned_df = _range_partition_and_sort(df, order)
    [row_offset] = _partition_offsets(partitioned_df, ["1"])
    return partitioned_df.selectExpr(
        "*", f"{row_offset} + _place AS {output_col}"
    ).drop("_range", "_place")


def add_running_totals(df: DataFrame, order: Order, **weights: str) -> DataFrame:
    """Add a cumulative sum, including the current row, for each integer ``name="weight"``."""
    partitioned_df = _range_partition_and_sort(df, order)
    offsets = _partition_offsets(partitioned_df, list(weights.values()))
    total_exprs = (
        f"{offset} + sum({weight}) OVER (PARTITION BY _range ORDER BY _place) AS {name}"
        for offset, (name, weight) in zip(offsets, weights.items(), strict=True)
    )
    return partitioned_df.selectExpr("*", *total_exprs).drop("_range", "_place")


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    """Sort into balanced range partitions, splitting hot keys, and number each one's rows from 1.

    Range bounds come from sampling, so the result is materialized before it is read twice.
    """
    sort_cols = (
        F.desc_nulls_last(name) if is_desc else F.asc_nulls_last(name)
        for name, is_desc in order
    )
    row_number_expr = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) + 1"
    sorted_df = df.orderBy(*sort_cols)
    return materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _range", f"{row_number_expr} AS _place"
        )
    )


def _partition_offsets(partitioned_df: DataFrame, weights: Sequence[str]) -> list[str]:
    """Return an expression for each weight's sum over all preceding partitions.

    Collects one row per shuffle partition to the driver.
    """
    sums_df = partitioned_df.groupBy("_range").agg(
        *(F.expr(f"sum({weight})") for weight in weights)
    )
    sums_by_partition = {row[0]: row[1:] for row in sums_df.collect()}
    zeros = [0] * len(weights)
    ordered_sums = [
        sums_by_partition.get(index, zeros)
        for index in range(max(sums_by_partition, default=0) + 1)
    ]
    return [
        f"CAST(array({sql_literals(accumulate(totals, initial=0))}) AS ARRAY<BIGINT>)[_range]"
        for totals in zip(*ordered_sums, strict=True)
    ]


def _order_clause(order: Order) -> str:
    return ", ".join(
        f"{key.column} {'DESC' if key.descending else 'ASC'} NULLS LAST"
        for key in order
    )


def _reversed(column: str, data_type: DataType) -> str:
    """Return an expression that sorts in the opposite order to the column."""
    if isinstance(data_type, StringType):
        # Complement the UTF-8 bytes. The trailing G sorts a prefix after strings that start with it.
        return (
            f"translate(hex({column}), '0123456789ABCDEF', 'FEDCBA9876543210') || 'G'"
        )
    if isinstance(data_type, DateType):
        return f"-unix_date({column})"
    if isinstance(data_type, TimestampNTZType):
        return f"TIMESTAMP_NTZ '1970-01-01' - {column}"
    if isinstance(data_type, IntegralType):
        return f"~{column}"
    return f"-{column}"
