"""Steps that filter and union rows, or select, rename and reorder columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch import schemas
from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.operators.columns import append_by_name, move_columns_to_end, project
from duewatch.plans.accounts import add_roll_state, work_priorities
from duewatch.plans.ledger import cohort_condition, select_cohort
from duewatch.plans.population import reassign_ledger, select_workable
from duewatch.sources.tables import Tables

PII_COLUMNS = (
    "member_name",
    "phone_home",
    "phone_mail",
    "phone_family",
    "phone_mobile",
    "phone_office",
    "email",
)


def workable_rows(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter the portfolio by the allowlists for client type, status and campaign."""
    return select_workable(Tables(spark, tables_dir).read("portfolio"), settings)


def cohort_rows(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the portfolio rows that qualify for the first-seen ledger."""
    return (
        Tables(spark, tables_dir).read("portfolio").filter(cohort_condition(settings))
    )


def account_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project the portfolio to the 26 account columns that the report is built from."""
    return project(Tables(spark, tables_dir).read("portfolio"), schemas.ACCOUNT.names)


def without_personal_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the PII columns (names, phone numbers and email addresses) from the portfolio."""
    return Tables(spark, tables_dir).read("portfolio").drop(*PII_COLUMNS)


def headed_priorities(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return today's priorities with the three derived columns renamed to their report headers."""
    headers = schemas.sheet_headers(
        ["amount_band", "risk", "work_priority"], settings.organisation
    )
    return work_priorities(spark, tables_dir, settings).withColumnsRenamed(headers)


def arranged_accounts(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add roll states to accounts and put ``oldest_concept`` and ``fall_day`` last, as in the report."""
    calendar = Tables(spark, tables_dir).read("cut_calendar")
    accounts = add_roll_state(account_columns(spark, tables_dir), calendar, settings)
    return move_columns_to_end(accounts, ["oldest_concept", "fall_day"])


def ledger_teams(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ledger's members with their assigned team, which is the same for all of them."""
    ledger = reassign_ledger(Tables(spark, tables_dir).read("ledger"), settings)
    return ledger.selectExpr("member_id", "first_seen", "team")


def ledger_and_cohort(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union the ledger with today's full cohort, whose rows have a null ``first_seen``."""
    tables = Tables(spark, tables_dir)
    cohort = select_cohort(tables.current("portfolio"), settings).drop("first_seen")
    return append_by_name(tables.read("ledger"), cohort)


def distinct_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the contact log with duplicate rows removed."""
    return Tables(spark, tables_dir).read("contacts").distinct()
