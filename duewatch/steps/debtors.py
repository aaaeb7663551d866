"""Steps that aggregate or rank rows per debtor or member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.operators.joins import with_group_aggregates
from duewatch.plans import contacts
from duewatch.plans.attempts import deduplicate_attempts
from duewatch.plans.enrolment import get_latest_enrolment
from duewatch.sources.tables import Tables

_SORT_COLUMNS = [key.column for key in contacts.BEST_ATTEMPT_ORDER]


def attempts_with_last_contact(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the debtor's last contact date to each attempt; null if any of their attempts is undated."""
    df = _with_debtor_aggregates(
        _load_ranked_attempts(Tables(spark, tables_dir), settings)
    )
    return df.selectExpr(
        "debtor_id", "contact_date", f"{contacts.LAST_CONTACT} AS last_contact"
    )


def attempts_with_count(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the debtor's attempt count to each attempt. Duplicate response mappings inflate it."""
    df = _with_debtor_aggregates(
        _load_ranked_attempts(Tables(spark, tables_dir), settings)
    )
    return df.selectExpr("debtor_id", "response", "contact_count")


def best_attempts(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each debtor's best attempt, with the response rank and date used to select it."""
    tables = Tables(spark, tables_dir)
    aggregates = contacts.aggregate_contact_log(
        tables.read("contacts"), tables.read("response_map"), settings.date_mode
    )
    return aggregates.selectExpr(
        "debtor_id", *(f"best.{name}" for name in _SORT_COLUMNS)
    )


def sorted_attempts(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each attempt's position in the sort order used to select best attempts."""
    sorted_df = contacts.sort_attempts(
        _load_ranked_attempts(Tables(spark, tables_dir), settings)
    )
    return sorted_df.selectExpr("sort_position", "debtor_id", *_SORT_COLUMNS)


def latest_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each member's latest record from the enrolment table."""
    return get_latest_enrolment(Tables(spark, tables_dir).read("enrolment"))


def _load_ranked_attempts(tables: Tables, settings: Settings) -> DataFrame:
    attempts = deduplicate_attempts(tables.read("contacts"))
    return contacts.rank_attempts(
        attempts, tables.read("response_map"), settings.date_mode
    )


def _with_debtor_aggregates(ranked_attempts: DataFrame) -> DataFrame:
    return with_group_aggregates(
        ranked_attempts, ["debtor_id"], **contacts.DEBTOR_AGGREGATES
    )
