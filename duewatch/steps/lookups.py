"""Steps that join accounts and attempts to the current deliveries of the other inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.plans import accounts
from duewatch.plans.attempts import rank_responses
from duewatch.plans.contacts import join_summary, materialize_summary
from duewatch.plans.ledger import select_additions, select_cohort
from duewatch.sources.tables import Tables

ROW_KEY = ("snapshot_date", "member_id")


def account_fall_days(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each account's billing cutoff day to its ``fall_day`` values in the calendar."""
    tables = Tables(spark, tables_dir)
    df = accounts.add_roll_state(
        tables.read("portfolio"), tables.read("cut_calendar"), settings
    )
    return df.selectExpr(*ROW_KEY, "cut_day", "fall_day")


def account_risks(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each account to this month's risk table on segment."""
    tables = Tables(spark, tables_dir)
    risks = tables.current("segment_risk")
    df = accounts.add_work_priority(tables.read("portfolio"), risks, settings)
    return df.selectExpr(*ROW_KEY, "segment", "risk")


def ranked_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each contact log row to the rank and flags of its response."""
    tables = Tables(spark, tables_dir)
    return rank_responses(tables.read("contacts"), tables.read("response_map"))


def account_contacts(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each account to its contact summaries, one per raw variant of its ID."""
    tables = Tables(spark, tables_dir)
    summary = materialize_summary(
        tables.read("contacts"), tables.read("response_map"), settings
    )
    return join_summary(tables.read("portfolio").selectExpr(*ROW_KEY), summary)


def account_joinings(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each account to its member's latest enrolment date."""
    tables = Tables(spark, tables_dir)
    df = accounts.add_tenure(
        tables.read("portfolio"), tables.read("enrolment"), settings
    )
    return df.selectExpr(*ROW_KEY, "joined_on")


def account_profiles(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each account to all of its member's current profile rows."""
    tables = Tables(spark, tables_dir)
    df = tables.read("portfolio").selectExpr(*ROW_KEY)
    return accounts.add_profile(df, tables.current("profiles"), settings)


def account_listings(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag whether each account's member is on each of the two current eligibility lists."""
    tables = Tables(spark, tables_dir)
    eligibility_lists = tables.current("list_revesta"), tables.current("list_acr")
    df = accounts.add_offers(tables.read("portfolio"), *eligibility_lists, settings)
    return df.selectExpr(*ROW_KEY, "in_revesta", "in_acr")


def new_ledger_rows(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows that today's run would append to the ledger."""
    tables = Tables(spark, tables_dir)
    cohort = select_cohort(tables.current("portfolio"), settings)
    return select_additions(cohort, tables.opening_ledger()).drop("added_on")
