"""Steps that decode workbooks or write results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch import schemas
from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.operators.deliveries import list_snapshot_dates
from duewatch.plans.ingestion import load_feeds
from duewatch.plans.ledger import LedgerTable, select_first_cohorts
from duewatch.plans.population import select_workable
from duewatch.sources import workbooks
from duewatch.sources.files import new_scratch_path
from duewatch.sources.outputs import OutputSet, publish
from duewatch.sources.tables import Tables


def portfolio_sheet_rows(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish typed rows from all portfolio workbooks, including old ones, and log rejected files."""
    step_dir = f"{output_dir or new_scratch_path(spark, 'sheets')}/portfolio_sheet_rows"
    decoded = _load_all_workbooks(
        Tables(spark, tables_dir), "portfolio", step_dir, settings
    )
    df = workbooks.extract_typed_rows(
        decoded, schemas.PORTFOLIO_SHEET, "path", "sheet_row"
    )
    return publish(df, f"{step_dir}/rows")


def portfolio_sheet_texts(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish portfolio workbook rows as strings, showing the raw values that were cast to null."""
    step_dir = (
        f"{output_dir or new_scratch_path(spark, 'sheets')}/portfolio_sheet_texts"
    )
    decoded = _load_all_workbooks(
        Tables(spark, tables_dir), "portfolio", step_dir, settings
    )
    df = workbooks.extract_text_rows(
        decoded, schemas.PORTFOLIO_SHEET.names, "path", "sheet_row"
    )
    return publish(df, f"{step_dir}/rows")


def relief_sheet_cells(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the named sheet's cells from all relief workbooks, and log files missing the sheet."""
    step_dir = f"{output_dir or new_scratch_path(spark, 'sheets')}/relief_sheet_cells"
    decoded = _load_all_workbooks(
        Tables(spark, tables_dir), "relief", step_dir, settings
    )
    return publish(workbooks.explode_cells(decoded), f"{step_dir}/rows")


def saved_ledger_entries(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the saved ledger and return the date partition each member is stored in."""
    tables = Tables(spark, tables_dir)
    ledger = LedgerTable(
        spark, output_dir or new_scratch_path(spark, "ledger"), tables.opening_ledger()
    )
    ledger.add(select_first_cohorts(tables.read("portfolio"), settings))
    return ledger.entries().selectExpr("member_id", "first_seen", "added_on")


def published_workable_rows(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish workable rows partitioned by snapshot date, like the reports, and read them back."""
    portfolio = Tables(spark, tables_dir).read("portfolio")
    root = f"{output_dir or new_scratch_path(spark, 'workable')}/workable_rows"
    outputs = OutputSet(spark, root, portfolio.schema, "snapshot_date")
    outputs.publish(
        select_workable(portfolio, settings), list_snapshot_dates(portfolio)
    )
    return outputs.latest()


def _load_all_workbooks(
    tables: Tables, feed: str, step_dir: str, settings: Settings
) -> DataFrame:
    return load_feeds(
        tables.read("workbooks"), [feed], step_dir, settings, old_too=True
    )
