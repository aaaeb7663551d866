"""Steps that each apply one rule of the collection policy.

Rules on portfolio rows are evaluated as of each row's snapshot date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.audits.portfolio import funnel_outcome
from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions import rules
from duewatch.functions.expressions import literal
from duewatch.plans import accounts
from duewatch.plans.contacts import add_promise_status, contact_summary
from duewatch.plans.ledger import extend_ledger, select_first_cohorts
from duewatch.plans.population import reassign_ledger
from duewatch.sources.tables import Tables
from duewatch.steps.lookups import ROW_KEY


def reassigned_ledger(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return today's extended ledger with early-arrears campaigns and assignees applied."""
    tables = Tables(spark, tables_dir)
    ledger = extend_ledger(
        tables.opening_ledger(), tables.current("portfolio"), settings
    )
    return reassign_ledger(ledger, settings)


def intake_assignments(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each member's first cohort rows to one of the two early-arrears campaigns."""
    first_cohorts = select_first_cohorts(
        Tables(spark, tables_dir).read("portfolio"), settings
    )
    df = reassign_ledger(first_cohorts, settings)
    return df.selectExpr("first_seen", "member_id", "age_today", "campaign", "assignee")


def row_outcomes(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each portfolio row with the first filter that excludes it from the report, if any."""
    df = (
        Tables(spark, tables_dir)
        .read("portfolio")
        .withColumn("outcome", funnel_outcome(settings))
    )
    return df.selectExpr(*ROW_KEY, "client_type", "status", "campaign", "outcome")


def passed_cuts(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag whether each account's billing cutoff had passed as of its snapshot date."""
    return _load_roll_states(Tables(spark, tables_dir), settings).selectExpr(
        *ROW_KEY, "fall_day", "cut_passed"
    )


def roll_state_history(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's roll state in every snapshot."""
    df = _load_roll_states(Tables(spark, tables_dir), settings)
    return df.selectExpr(
        *ROW_KEY, "cut_passed", "age_initial", "age_today", "roll_state"
    )


def amount_bands(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's amount to collect and its amount band."""
    df = (
        Tables(spark, tables_dir)
        .read("portfolio")
        .selectExpr(*ROW_KEY, "segment", "overdue_period")
    )
    band = rules.amount_band(
        "overdue_period", settings.low_amount, settings.high_amount
    )
    return df.withColumn("amount_band", band)


def priority_history(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's priority in every snapshot, using this month's segment risks."""
    risks = Tables(spark, tables_dir).current("segment_risk")
    df = accounts.add_risk(amount_bands(spark, tables_dir, settings), risks)
    return df.selectExpr(*ROW_KEY, "risk", "amount_band", "work_priority")


def promise_statuses(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the payment promise status of each logged attempt as of the run date."""
    df = (
        Tables(spark, tables_dir)
        .read("contacts")
        .selectExpr("debtor_id", "promise_date")
    )
    return add_promise_status(df, settings.date_mode, literal(settings.run_date))


def kept_promises(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the promise-kept flag for today's accounts, with the columns that determine it."""
    df = accounts.contact_follow_up(spark, tables_dir, settings)
    return df.selectExpr("member_id", "effective", "roll_state", "promise_kept")


def recent_contacts(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag whether each debtor's last contact is within the recent-contact window."""
    df = contact_summary(spark, tables_dir, settings).selectExpr(
        "debtor_id", "last_contact"
    )
    as_of = literal(settings.run_date)
    lookback_days = settings.recent_contact_days
    return df.withColumn(
        "recent_contact", rules.recent_contact("last_contact", as_of, lookback_days)
    )


def small_balances(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag whether each account's overdue balance is too small to collect."""
    df = (
        Tables(spark, tables_dir)
        .read("portfolio")
        .selectExpr(*ROW_KEY, "overdue_today")
    )
    is_small = rules.small_balance("overdue_today", settings.small_balance_limit)
    return df.withColumn("small_balance", is_small)


def worked_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each logged response would mark its account as worked."""
    df = Tables(spark, tables_dir).read("contacts").selectExpr("debtor_id", "response")
    return df.withColumn("worked_flag", rules.worked_flag("response"))


def tenure_history(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's enrolment date, tenure in months and tenure band."""
    tables = Tables(spark, tables_dir)
    df = accounts.add_tenure(
        _portfolio_with_report_date(tables), tables.read("enrolment"), settings
    )
    return df.selectExpr(*ROW_KEY, "joined_on", "tenure_months", "tenure_band")


def enrolment_months(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute tenure in months as of the run date for every enrolment, not just the latest."""
    months = rules.tenure_months("date(joined_at)", literal(settings.run_date))
    return (
        Tables(spark, tables_dir).read("enrolment").withColumn("tenure_months", months)
    )


def enrolment_bands(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the tenure band for every enrolment, not just the latest."""
    df = enrolment_months(spark, tables_dir, settings)
    return df.withColumn("tenure_band", rules.tenure_band("tenure_months"))


def _portfolio_with_report_date(tables: Tables) -> DataFrame:
    return tables.read("portfolio").selectExpr("*", "snapshot_date AS report_date")


def _load_roll_states(tables: Tables, settings: Settings) -> DataFrame:
    return accounts.add_roll_state(
        _portfolio_with_report_date(tables), tables.read("cut_calendar"), settings
    )
