"""Bootstrap the daily job at a site with no existing ledger."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import aliased_columns
from duewatch.functions.scalars import fill_null
from duewatch.operators.deliveries import list_snapshot_dates
from duewatch.operators.joins import lookup_join
from duewatch.plans.ledger import LedgerTable
from duewatch.plans.report import ReportInputs, get_report_outputs, run_daily_job
from duewatch.sources.files import new_scratch_path
from duewatch.sources.tables import Tables


def first_run_without_ledger(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job for the last two snapshot dates, with no opening ledger.

    The second run starts only from the ledger saved by the first, so a new site can verify that
    state carries over between runs before scheduling the job. Returns the saved ledger, with each
    member's row count in the latest report as ``report_rows``.
    """
    output_dir = output_dir or new_scratch_path(spark, "daily")
    inputs = ReportInputs.from_tables(Tables(spark, tables_dir), ledger=None)
    for snapshot_date in list_snapshot_dates(inputs.portfolio)[-2:]:
        settings = replace(settings, run_date=snapshot_date)
        run_daily_job(inputs.as_of(snapshot_date), output_dir, settings)
    report = get_report_outputs(spark, output_dir).table(settings.run_date).latest()
    row_counts = report.groupBy("member_id").agg(
        *aliased_columns(report_rows="count(*)")
    )
    ledger_with_counts = lookup_join(
        LedgerTable(spark, output_dir).rows(), row_counts, ["member_id"]
    )
    return ledger_with_counts.withColumn("report_rows", fill_null("report_rows", 0))
