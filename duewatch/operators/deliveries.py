"""Helpers for tables delivered as dated full snapshots, each superseding the previous one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.expressions import sql_literals, aliased_columns

IS_MONTH_END = "snapshot_date = last_day(snapshot_date)"


def latest_snapshot_date(df: DataFrame) -> Column:
    """Return the maximum ``snapshot_date`` as a scalar subquery that Spark pushes down to scans."""
    return df.selectExpr("max(snapshot_date)").scalar()


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return df.filter(F.col("snapshot_date") == latest_snapshot_date(df))


def get_previous_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows of the second-latest snapshot, or no rows if there is only one snapshot."""
    earlier_snapshots = df.filter(F.col("snapshot_date") < latest_snapshot_date(df))
    return df.filter(F.col("snapshot_date") == latest_snapshot_date(earlier_snapshots))


def list_snapshot_dates(df: DataFrame) -> list[date]:
    """Return the sorted snapshot dates. There is at most one per day, so collecting them is safe."""
    return sorted(row[0] for row in df.select("snapshot_date").distinct().collect())


def date_array(dates: Sequence[date]) -> str:
    """Build a SQL array literal of the dates, typed as ``ARRAY<DATE>`` even when empty."""
    return f"CAST(array({sql_literals(dates)}) AS ARRAY<DATE>)"


def explode_dates_from(start: str, dates: Sequence[date]) -> Column:
    """Generate one row per date on or after ``start``, or for every date if ``start`` is null."""
    return F.expr(
        f"explode(filter({date_array(dates)}, day -> {start} IS NULL OR day >= {start}))"
    )


def report_date_columns(df: DataFrame) -> list[str]:
    """Return ``["report_date"]`` if the DataFrame has that column, otherwise an empty list."""
    return [name for name in df.columns if name == "report_date"]


def get_snapshots_as_of(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the latest snapshot on or before each date, with that date as ``report_date``."""
    effective_snapshots = (
        df.select("snapshot_date")
        .distinct()
        .withColumn("report_date", explode_dates_from("snapshot_date", dates))
        .groupBy("report_date")
        .agg(*aliased_columns(snapshot_date="max(snapshot_date)"))
    )
    # Safe to broadcast: there is at most one row per requested date.
    return df.join(F.broadcast(effective_snapshots), "snapshot_date")
