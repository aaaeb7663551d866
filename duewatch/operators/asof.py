"""As-of joins between dated events and a member's snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame


def asof_join_backward(
    events: DataFrame, history: DataFrame, date_col: str, output_col: str
) -> DataFrame:
    """Add the member's latest ``history`` row on or before ``date_col`` as the struct ``output_col``."""
    return _asof_join(events, history, date_col, output_col, "_day, _is_event")


def asof_join_forward(
    events: DataFrame, history: DataFrame, date_col: str, output_col: str
) -> DataFrame:
    """Add the member's earliest ``history`` row after ``date_col`` as the struct ``output_col``."""
    return _asof_join(
        events, history, date_col, output_col, "_day DESC, _is_event DESC"
    )


def _asof_join(
    events: DataFrame, history: DataFrame, date_col: str, output_col: str, order_by: str
) -> DataFrame:
    """Union both sides into one timeline per member and forward-fill history rows in sort order.

    Each event matches at most one snapshot. ``history`` has one row per member and
    ``snapshot_date``, and callers aggregate events by day first, so the size of a window
    partition is bounded by the date range regardless of the member's raw row count.
    """
    timeline = events.selectExpr(
        "*", f"{date_col} AS _day", "true AS _is_event"
    ).unionByName(
        history.selectExpr(
            "member_id",
            "snapshot_date AS _day",
            "false AS _is_event",
            "struct(*) AS _entry",
        ),
        allowMissingColumns=True,
    )
    window = f"PARTITION BY member_id ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return (
        timeline.selectExpr("*", f"last(_entry, true) OVER ({window}) AS {output_col}")
        .filter("_is_event")
        .drop("_day", "_is_event", "_entry")
    )
