"""Aggregate views of the daily report for supervisors and collectors.

The report can contain several rows per member, so every view counts distinct members rather
than rows. Each transformation also accepts a published report read back from storage.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions import rules
from duewatch.functions.expressions import literal, aliased_columns, sql_in
from duewatch.functions.parsing import promise_date_value
from duewatch.operators.ordering import ascending, descending, top_n_per_group
from duewatch.plans.report import (
    build_partial_report,
    load_current_inputs,
    with_follow_up,
    with_movement,
    with_priority,
    with_profile,
    with_tenure,
)
from duewatch.sources.tables import Tables


def build_campaign_scorecard(report: DataFrame) -> DataFrame:
    """Count the members who reached each follow-up stage, per campaign and collector."""
    stage_conditions = {
        "worked": "worked_flag = 1",
        "worked_recently": f"recent_contact = {literal(rules.WORKED)}",
        "reached": "contacted = 1",
        "reached_directly": "direct_contact = 1",
        "agreed": "effective = 1",
        "kept": "promise_kept = 1",
        "cured": f"roll_state = {literal(rules.CURED)}",
    }
    return (
        report.filter("member_id IS NOT NULL")
        .groupBy("campaign", "assignee", "member_id")
        .agg(
            *aliased_columns(
                **{
                    stage: f"bool_or({condition})"
                    for stage, condition in stage_conditions.items()
                }
            )
        )
        .groupBy("campaign", "assignee")
        .agg(
            *aliased_columns(
                members="count(*)",
                **{stage: f"count_if({stage})" for stage in stage_conditions},
            )
        )
        .selectExpr(
            "*", "worked / members AS coverage", "try_divide(kept, agreed) AS kept_rate"
        )
    )


def build_call_worklist(
    report: DataFrame, settings: Settings, max_calls: int = 50
) -> DataFrame:
    """Return each collector's top calls, ranked by promise due today, priority and amount."""
    is_promise_due = sql_in(
        "promise_status", [rules.PROMISE_TODAY, rules.PROMISE_BROKEN]
    )
    call_candidates = (
        report.filter(f"""member_id IS NOT NULL
            AND overdue_today > {literal(settings.small_balance_limit)}
            AND (recent_contact = {literal(rules.NOT_WORKED)} OR {is_promise_due})""")
        .groupBy("assignee", "member_id")
        .agg(
            *aliased_columns(
                promise_today=f"bool_or(promise_status <=> {literal(rules.PROMISE_TODAY)})",
                work_priority="min(work_priority)",
                overdue_today="max(overdue_today)",
            )
        )
    )
    sort_order = [
        *descending("promise_today"),
        *ascending("work_priority"),
        *descending("overdue_today"),
        *ascending("member_id"),
    ]
    return top_n_per_group(
        call_candidates, ["assignee"], sort_order, max_calls, "call_order"
    ).selectExpr(
        "assignee",
        "call_order",
        "member_id",
        "promise_today",
        "work_priority",
        "overdue_today",
    )


def build_promise_agenda(report: DataFrame) -> DataFrame:
    """Aggregate open promises by campaign and due date, with daily and running overdue totals."""
    is_open = sql_in("promise_status", [rules.PROMISE_TODAY, rules.PROMISE_PENDING])
    running_total = "sum(overdue_total) OVER (PARTITION BY campaign ORDER BY due_on)"
    return (
        report.filter(f"member_id IS NOT NULL AND {is_open}")
        .groupBy(
            "campaign", promise_date_value("promise_date").alias("due_on"), "member_id"
        )
        .agg(*aliased_columns(at_stake="coalesce(max(overdue_today), 0)"))
        .groupBy("campaign", "due_on")
        .agg(*aliased_columns(members="count(*)", overdue_total="sum(at_stake)"))
        .selectExpr("*", f"{running_total} AS overdue_to_date")
    )


def build_outcome_cube(report: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Count cured and worsened members for every subset of the dimensions.

    ``omitted`` is the ``grouping_id`` bitmask: a bit is set for each dimension that is not
    grouped by, with the first dimension as the most significant bit.
    """
    subset_sizes = range(len(dimensions) + 1)
    grouping_sets = [
        ["member_id", *subset]
        for size in subset_sizes
        for subset in combinations(dimensions, size)
    ]
    return (
        report.filter("member_id IS NOT NULL")
        .groupingSets(grouping_sets, "member_id", *dimensions)
        .agg(
            *aliased_columns(
                omitted="int(grouping_id())",
                cured=f"bool_or(roll_state = {literal(rules.CURED)})",
                worsened=f"bool_or(roll_state = {literal(rules.WORSENED)})",
            )
        )
        .groupBy("omitted", *dimensions)
        .agg(
            *aliased_columns(
                members="count(*)",
                cured="count_if(cured)",
                worsened="count_if(worsened)",
            )
        )
        .selectExpr("*", "worsened / members AS worsened_share")
    )


def campaign_scorecard(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute today's coverage, contact and promise-kept metrics per campaign and collector."""
    inputs = load_current_inputs(Tables(spark, tables_dir), settings)
    return build_campaign_scorecard(
        build_partial_report(inputs, settings, with_movement, with_follow_up)
    )


def assignee_worklist(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each collector's top 50 members with no recent contact or a due or broken promise."""
    inputs = load_current_inputs(Tables(spark, tables_dir), settings)
    report = build_partial_report(
        inputs, settings, with_movement, with_priority, with_follow_up
    )
    return build_call_worklist(report, settings)


def promise_agenda(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize open payment promises by campaign and due date."""
    inputs = load_current_inputs(Tables(spark, tables_dir), settings)
    return build_promise_agenda(
        build_partial_report(inputs, settings, with_movement, with_follow_up)
    )


def tenure_profile_cube(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a cube of cured and worsened members by tenure band, profile and work priority."""
    inputs = load_current_inputs(Tables(spark, tables_dir), settings)
    report = build_partial_report(
        inputs, settings, with_movement, with_priority, with_tenure, with_profile
    )
    return build_outcome_cube(report, ("tenure_band", "profile_group", "work_priority"))
