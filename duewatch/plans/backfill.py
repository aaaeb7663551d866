"""Backfill historical reports using point-in-time inputs for each day.

Multiple days are built in one plan, with ``report_date`` as an extra join key. The contact log,
by far the largest input, is read and deduplicated once, regardless of the number of days or plans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import batched, dropwhile

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import literal, sql_in
from duewatch.functions.scalars import first_match
from duewatch.operators.deliveries import (
    explode_dates_from,
    list_snapshot_dates,
    get_snapshots_as_of,
)
from duewatch.plans.contacts import (
    accumulate_aggregates,
    finalize_aggregates,
    aggregate_contact_log,
)
from duewatch.plans.ledger import LedgerTable, select_first_cohorts
from duewatch.plans.report import (
    DELIVERED_LOOKUPS,
    ReportInputs,
    build_report,
    get_report_outputs,
    report_schema,
)
from duewatch.session import sized_shuffle_partitions
from duewatch.sources.files import materialize, new_scratch_path
from duewatch.sources.tables import Tables


def aggregate_by_day(
    inputs: ReportInputs, days: Sequence[date], settings: Settings
) -> DataFrame:
    """Return each debtor's running aggregates for the days on which they changed.

    ``days`` must be ascending. Each attempt is assigned to the first day on or after it was logged.
    Only the few aggregate rows per debtor, not the attempts, are then accumulated and materialized.
    """
    logged_contacts = inputs.contacts.filter(f"date(logged_at) <= {literal(days[-1])}")
    first_report_date = first_match(
        (f"date(logged_at) <= {literal(day)}", day) for day in days
    )
    increments = aggregate_contact_log(
        logged_contacts,
        inputs.response_map,
        settings.date_mode,
        report_date=first_report_date,
    )
    return materialize(accumulate_aggregates(increments))


def inputs_by_day(
    inputs: ReportInputs, tallies: DataFrame, days: Sequence[date], settings: Settings
) -> ReportInputs:
    """Build point-in-time inputs for the ascending snapshot ``days`` from the full input history.

    ``tallies`` is the output of ``aggregate_by_day`` for at least these days, and replaces the contact
    log. A ledger row is effective from its ``added_on`` date, or on every day if that is null.
    """
    daily_aggregates = tallies.withColumn(
        "report_date", explode_dates_from("report_date", days)
    )
    effective_aggregates = daily_aggregates.filter(
        "next_date IS NULL OR report_date < next_date"
    )
    snapshots = inputs.portfolio.filter(sql_in("snapshot_date", days))
    return replace(
        inputs,
        portfolio=snapshots.withColumnRenamed("snapshot_date", "report_date"),
        ledger=inputs.ledger.withColumn(
            "report_date", explode_dates_from("added_on", days)
        ),
        contacts=inputs.contacts.limit(0),
        contact_summary=finalize_aggregates(
            effective_aggregates, settings.date_mode, "report_date"
        ),
        **{
            name: get_snapshots_as_of(getattr(inputs, name), days)
            for name in DELIVERED_LOOKUPS
        },
    )


def run_backfill(
    inputs: ReportInputs, output_dir: str, settings: Settings, days_per_job: int = 31
) -> DataFrame:
    """Publish reports from the first snapshot day without one onwards, and return all reports.

    The ledger is backfilled first. A missed day's cohort appears in every later report, so
    those are marked as outdated and rebuilt too. After an interruption, the next run resumes
    with the missing and outdated days.
    """
    spark = inputs.portfolio.sparkSession
    reports = get_report_outputs(spark, output_dir, report_schema(inputs))
    ledger = LedgerTable(spark, output_dir, inputs.ledger)
    cohorts = materialize(select_first_cohorts(inputs.portfolio, settings))
    ledger.add(cohorts)
    inputs = replace(inputs, ledger=ledger.entries_in_date_order(cohorts))
    completed_days = reports.up_to_date()
    pending_days = list(
        dropwhile(
            lambda day: str(day) in completed_days,
            list_snapshot_dates(inputs.portfolio),
        )
    )
    if not pending_days:
        return reports.latest()
    reports.mark_outdated(pending_days)
    with sized_shuffle_partitions(
        spark, inputs.portfolio.filter(sql_in("snapshot_date", pending_days)).count()
    ):
        aggregates = aggregate_by_day(inputs, pending_days, settings)
        for days in batched(pending_days, days_per_job):
            # Each task writes one file per day. Reducing the file count would require shuffling the full reports.
            reports.publish(
                build_report(
                    inputs_by_day(inputs, aggregates, days, settings), settings
                ),
                days,
            )
    return reports.latest()


def report_backfill(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the daily reports for every snapshot day and return all reports."""
    inputs = ReportInputs.from_tables(Tables(spark, tables_dir))
    return run_backfill(
        inputs, output_dir or new_scratch_path(spark, "backfill"), settings
    )
