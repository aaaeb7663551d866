"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from duewatch.functions.expressions import literal, aliased_columns
from duewatch.operators.joins import with_group_aggregates
from duewatch.operators.ordering import ascending, add_running_totals


def cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's cumulative distribution, with one row per distinct non-null value.

    ``frequency`` counts rows equal to the value, ``cumulative`` counts rows at or below it, and
    ``group_rows`` counts all non-null rows in the group. Spark's built-in ``percentile`` would
    hold each group's entire distribution in the memory of a single task.
    """
    non_null_df = df.filter(f"{value_col} IS NOT NULL")
    counts_df = non_null_df.groupBy(*group_cols, value_col).agg(
        *aliased_columns(frequency="count(*)")
    )
    running_df = add_running_totals(
        counts_df, ascending(*group_cols, value_col), _running="frequency"
    )
    aggregates = {
        "_earlier_groups": "min(_running - frequency)",
        "group_rows": "sum(frequency)",
    }
    return with_group_aggregates(running_df, group_cols, **aggregates).selectExpr(
        *group_cols,
        value_col,
        "frequency",
        "_running - _earlier_groups AS cumulative",
        "group_rows",
    )


def quantiles(value_col: str, probabilities: Mapping[str, float]) -> dict[str, str]:
    """Build named aggregates for linearly interpolated quantiles over ``cumulative_counts``."""

    def value_at(position: str) -> str:
        return f"min({value_col}) FILTER (WHERE cumulative > {position})"

    def interpolate(probability: float) -> str:
        position = f"({literal(probability)} * (group_rows - 1))"
        lower = value_at(f"floor{position}")
        upper = value_at(f"ceil{position}")
        return f"{lower} + ({upper} - {lower}) * max({position} % 1)"

    return {
        name: interpolate(probability) for name, probability in probabilities.items()
    }
