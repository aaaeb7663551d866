"""Build the working population for collectors: today's eligible accounts plus the full ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch import schemas
from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions.expressions import sql_in
from duewatch.functions.scalars import if_else, fill_null
from duewatch.operators.columns import append_by_name, project
from duewatch.operators.deliveries import report_date_columns
from duewatch.plans.ledger import extend_ledger
from duewatch.sources.tables import Tables


def select_workable(portfolio: DataFrame, settings: Settings) -> DataFrame:
    """Filter to rows whose client type, status and campaign are all on their allow-lists."""
    allowed_values = {
        "client_type": settings.client_types,
        "status": settings.statuses,
        "campaign": settings.working_campaigns,
    }
    return portfolio.filter(
        " AND ".join(sql_in(name, values) for name, values in allowed_values.items())
    )


def reassign_ledger(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Reassign ledger rows to the early-arrears campaigns. Null arrears ages default to 0."""
    has_one_overdue_bill = "age_today <=> 1"
    return ledger.withColumns(
        {
            "age_initial": fill_null("age_initial", 0),
            "age_today": fill_null("age_today", 0),
            "team": F.lit(settings.ledger_team),
            "campaign": if_else(
                has_one_overdue_bill,
                settings.one_bill_campaign,
                settings.other_bills_campaign,
            ),
            "assignee": if_else(
                has_one_overdue_bill,
                settings.one_bill_assignee,
                settings.other_bills_assignee,
            ),
        }
    )


def build_population(
    snapshot: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Union the eligible snapshot rows with all ledger rows, projected to the account columns.

    Ledger rows are not filtered and keep their first-seen values, so a member may appear twice.
    Multi-day inputs keep their ``report_date`` column.
    """
    columns = [*report_date_columns(snapshot), *schemas.ACCOUNT.names]
    return append_by_name(
        project(select_workable(snapshot, settings), columns),
        project(reassign_ledger(ledger, settings), columns),
    )


def working_population(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return today's working population, extending the ledger without saving it."""
    tables = Tables(spark, tables_dir)
    snapshot = tables.current("portfolio")
    ledger = extend_ledger(tables.opening_ledger(), snapshot, settings)
    return build_population(snapshot, ledger, settings)
