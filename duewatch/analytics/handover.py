"""Changes since the previous report, and time to first contact for new ledger members."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import literal, aliased_columns
from duewatch.operators.deliveries import list_snapshot_dates
from duewatch.operators.joins import lookup_join
from duewatch.plans.attempts import flag_outcomes, add_parsed_columns
from duewatch.plans.backfill import inputs_by_day, aggregate_by_day
from duewatch.plans.ledger import (
    build_initial_entries,
    select_additions,
    select_first_cohorts,
)
from duewatch.plans.report import (
    ReportInputs,
    build_partial_report,
    with_follow_up,
    with_movement,
    with_priority,
)
from duewatch.sources.tables import Tables

# Report columns where a change affects the collector's next action.
TRACKED_REPORT_COLUMNS = (
    "campaign",
    "assignee",
    "roll_state",
    "work_priority",
    "promise_status",
    "recent_contact",
)


def compare_reports(reports: DataFrame, report_date: date) -> DataFrame:
    """Return the tracked values each member gained or lost between an earlier report and ``report_date``.

    A member may have several rows in a report, so this compares sets of values rather than rows.
    """
    is_current = f"report_date = {literal(report_date)}"
    return (
        reports.filter("member_id IS NOT NULL")
        .unpivot(
            ["member_id", "report_date"], list(TRACKED_REPORT_COLUMNS), "field", "label"
        )
        .filter("label IS NOT NULL")
        .groupBy("member_id", "field", "label")
        .agg(
            *aliased_columns(
                now=f"bool_or({is_current})", before=f"bool_or(NOT {is_current})"
            )
        )
        .filter("now <> before")
        .selectExpr(
            "member_id", "field", "label", "if(now, 'gained', 'lost') AS change_type"
        )
    )


def compute_time_to_first_contact(
    new_entries: DataFrame,
    contacts: DataFrame,
    response_map: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute each new ledger member's days to first attempt and to first direct contact."""
    members = (
        new_entries.filter("member_id IS NOT NULL")
        .selectExpr("member_id", "first_seen")
        .distinct()
    )
    contact_days = (
        flag_outcomes(
            add_parsed_columns(contacts, "member_id", "contact_day"), response_map
        )
        .filter(f"contact_day <= {literal(settings.run_date)}")
        .groupBy("member_id", "contact_day")
        .agg(*aliased_columns(is_direct="bool_or(is_direct)"))
    )
    days_to_contact = "min(datediff(contact_day, first_seen))"
    return (
        lookup_join(members, contact_days, ["member_id"])
        .groupBy("member_id", "first_seen")
        .agg(
            *aliased_columns(
                days_in_ledger=f"datediff({literal(settings.run_date)}, first_seen)",
                days_to_attempt=f"{days_to_contact} FILTER (WHERE contact_day >= first_seen)",
                days_to_direct=f"{days_to_contact} FILTER (WHERE contact_day >= first_seen AND is_direct)",
            )
        )
    )


def report_changes(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each member's changes between the reports for the last two snapshot dates."""
    inputs = ReportInputs.from_tables(Tables(spark, tables_dir))
    dates = list_snapshot_dates(inputs.portfolio)[-2:] or [settings.run_date]
    cohorts = select_first_cohorts(inputs.portfolio, settings)
    inputs = replace(inputs, ledger=build_initial_entries(cohorts, inputs.ledger))
    stages = with_movement, with_priority, with_follow_up
    daily_inputs = inputs_by_day(
        inputs, aggregate_by_day(inputs, dates, settings), dates, settings
    )
    reports = build_partial_report(daily_inputs, settings, *stages)
    return compare_reports(reports, dates[-1])


def ledger_response_times(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the time to first contact for each member added to the ledger from the snapshots."""
    tables = Tables(spark, tables_dir)
    cohorts = select_first_cohorts(tables.read("portfolio"), settings)
    new_entries = select_additions(cohorts, tables.opening_ledger())
    contacts = tables.read("contacts")
    response_map = tables.read("response_map")
    return compute_time_to_first_contact(new_entries, contacts, response_map, settings)
