"""Steps that parse, fill or convert a single value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import DEFAULT_SETTINGS, Settings
from duewatch.functions import rules
from duewatch.functions.expressions import literal
from duewatch.functions.parsing import cut_day
from duewatch.functions.scalars import cap_value, days_since, fill_blank, fill_null
from duewatch.plans.attempts import add_parsed_columns
from duewatch.sources.tables import Tables
from duewatch.steps.lookups import ROW_KEY


def filled_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ledger's arrears ages, both raw and with nulls filled with 0."""
    age_columns = ("age_initial", "age_today")
    df = Tables(spark, tables_dir).read("ledger").selectExpr("member_id", *age_columns)
    return df.withColumns(
        {f"{name}_filled": fill_null(name, 0) for name in age_columns}
    )


def filled_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each logged response, both raw and with blanks filled as in the report."""
    df = Tables(spark, tables_dir).read("contacts").selectExpr("debtor_id", "response")
    return df.withColumn("shown_response", fill_blank("response", rules.NOT_WORKED))


def cut_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each billing cutoff's raw text and the day parsed from it."""
    df = Tables(spark, tables_dir).read("portfolio").selectExpr(*ROW_KEY, "cut_text")
    return df.withColumn("cut_day", cut_day("cut_text"))


def debtor_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each logged debtor ID and the member ID parsed from it."""
    df = add_parsed_columns(Tables(spark, tables_dir).read("contacts"), "member_id")
    return df.selectExpr("debtor_id", "member_id")


def contact_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each logged contact date and promise date, both raw and parsed."""
    df = add_parsed_columns(
        Tables(spark, tables_dir).read("contacts"), "contact_day", "promise_day"
    )
    return df.selectExpr(
        "debtor_id", "contact_date", "contact_day", "promise_date", "promise_day"
    )


def joining_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each enrolment timestamp and its date, which is independent of the time zone."""
    return (
        Tables(spark, tables_dir)
        .read("enrolment")
        .selectExpr("*", "date(joined_at) AS joined_on")
    )


def run_labels(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each ledger row with the day of month and export name of the run that added it."""
    ledger = Tables(spark, tables_dir).read("ledger")
    return ledger.selectExpr(
        "member_id",
        "first_seen",
        "dayofmonth(first_seen) AS day_of_month",
        "date_format(first_seen, 'dd-MM-yyyy') AS day_label",
        f"{literal(settings.export_prefix)} || day_label AS export_name",
    )


def contact_ages(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    shift: int = 0,
) -> DataFrame:
    """Compute the days from each logged attempt to the run date, minus ``shift`` days."""
    df = add_parsed_columns(Tables(spark, tables_dir).read("contacts"), "contact_day")
    days_ago = days_since("contact_day", literal(settings.run_date), shift)
    return df.select("debtor_id", "contact_day", days_ago.alias("days_ago"))


def capped_ages(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's arrears age at the start of the month, both raw and capped."""
    df = Tables(spark, tables_dir).read("portfolio").selectExpr(*ROW_KEY, "age_initial")
    return df.withColumn("age_capped", cap_value("age_initial", settings.age_cap))
